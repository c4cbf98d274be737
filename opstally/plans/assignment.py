"""Batch jobs for deal assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from opstally.functions.dates import is_on_days
from opstally.operators import payloads
from opstally.operators.assignment.candidates import AssignmentContext
from opstally.operators.assignment.deals import derive_terms, filter_requested_deals
from opstally.operators.assignment.in_order import SHARED_LEDGER_KEYS, assign_in_order
from opstally.operators.assignment.log import to_entries, with_log_day
from opstally.operators.assignment.managers import (
    first_entries,
    is_counted_renewal,
    workload_profiles,
)
from opstally.operators.assignment.records import (
    build_decision_records,
    build_duration_warnings,
)
from opstally.operators.assignment.rules import Policy
from opstally.scratch import materialize, scratch_scope
from opstally.sources.assignment_log import AssignmentLog
from opstally.sources.stored import StoredTable
from opstally.sources.tables import Source, read_table

DECISION_SCHEMA = """
    request_id bigint, deal_id string, pool string, ts timestamp_ntz, log_day date,
    reject_reason string, orgs_in_deal bigint, start_day date, duration_days bigint,
    was_floored boolean, manager_id bigint, today_orgs bigint, survivors bigint,
    unapplied_filters array<string>"""

_RECORD_SCHEMA = """
    request_id bigint, deal_id string, orgs_in_deal bigint, start_day date, end_day date,
    was_floored boolean, manager_id bigint, total_orgs bigint, start_month_orgs bigint,
    end_month_orgs bigint, today_orgs bigint, survivors bigint, unapplied_filters array<string>,
    replaced_by bigint, log_day date"""
_WARNING_SCHEMA = """
    request_id bigint, deal_id string, transaction_ids array<string>, warning string,
    log_day date"""
_QUARANTINE_SCHEMA = "txn_id string, payload string, problem string"


def read_renewals(spark: SparkSession, source: Source) -> DataFrame:
    """Read the planned renewals that count toward manager workload."""
    return read_table(spark, source, "renewal_plan").filter(is_counted_renewal())


def read_terms(
    spark: SparkSession, source: Source, requests: DataFrame | None = None
) -> DataFrame:
    """Read deal terms, optionally only for the deals in ``requests`` to decode fewer payloads."""
    deals = read_table(spark, source, "crm_deals")
    if requests is not None:
        deals = filter_requested_deals(deals, requests)
    return derive_terms(deals, read_table(spark, source, "billing_transactions"))


def read_managers(spark: SparkSession, source: Source) -> DataFrame:
    """Read each manager's workload profile and first-seen timestamp."""
    roster = read_table(spark, source, "manager_roster")
    first_seen = first_entries(read_table(spark, source, "activity_log"))
    profiles = workload_profiles(roster, read_renewals(spark, source))
    return profiles.join(first_seen, "account_id", "left")


def read_facts(
    spark: SparkSession, source: Source, requests: DataFrame | None = None
) -> AssignmentContext:
    """Read the assignment context for ``requests``, or for all deals if omitted."""
    log = read_table(spark, source, "assignment_log")
    return AssignmentContext(
        read_terms(spark, source, requests), read_managers(spark, source), log
    )


def run_assignment(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    policy: Policy = Policy(),
    ledger_keys: Sequence[str] = SHARED_LEDGER_KEYS,
) -> DataFrame:
    """Process all requests sequentially and return the decisions, including rejections.

    Decisions are written to ``<output_dir>/decisions``, partitioned by day, and upserted into
    ``<output_dir>/assignment_log``. Workloads come from the input log, never from the job's own
    output, so reruns are idempotent. The first run seeds the output log with the input log's other
    days; later runs read and write only the partitions for their request dates.
    """
    requests = read_table(spark, source, "deal_requests")
    context = read_facts(spark, source, requests)
    decisions_table = StoredTable(
        spark, f"{output_dir}/decisions", DECISION_SCHEMA, "log_day"
    )
    days = decisions_table.partitions_of(with_log_day(requests))
    with scratch_scope(spark):
        decisions_table.overwrite(
            assign_in_order(requests, context, policy, ledger_keys)
        )
        log = AssignmentLog(spark, f"{output_dir}/assignment_log")
        log.seed(context.log.filter(~is_on_days("ts", days)))
        log.overrule(to_entries(decisions_table.read(days)), context.log, days)
    return decisions_table.read(days)


def run_decision_records(
    spark: SparkSession, source: Source, output_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Call :func:`run_assignment` and return each assignment with its deal terms and workloads.

    Records are written to ``<output_dir>/decision_records``, partitioned by day. Decisions whose
    duration was clamped to the minimum also get a row in ``<output_dir>/duration_warnings``.
    """
    decisions = run_assignment(spark, source, output_dir, policy)
    records_table = StoredTable(
        spark, f"{output_dir}/decision_records", _RECORD_SCHEMA, "log_day"
    )
    warnings_table = StoredTable(
        spark, f"{output_dir}/duration_warnings", _WARNING_SCHEMA, "log_day"
    )
    days = records_table.partitions_of(decisions)
    with scratch_scope(spark):
        records_table.replace(
            build_decision_records(decisions, read_managers(spark, source)), days
        )
        warnings_table.replace(
            build_duration_warnings(decisions, read_table(spark, source, "crm_deals")),
            days,
        )
    return records_table.read(days).drop("log_day")


def run_payload_decoding(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Decode all billing payloads and append new invalid ones to ``<output_dir>/quarantine``."""
    transactions = read_table(spark, source, "billing_transactions")
    is_valid = isnull("problem")
    invalid_payload = when(~is_valid, col("payload")).alias("payload")
    decoded = payloads.with_typed_fields(transactions)
    decoded = decoded.select("txn_id", "problem", *payloads.FIELDS, invalid_payload)
    decoded = materialize(decoded, "payloads")
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA, "problem"
    )
    quarantine_table.append_new(
        decoded.filter(~is_valid).select("txn_id", "payload", "problem"),
        ["txn_id", "payload"],
    )
    return decoded.drop("payload")
