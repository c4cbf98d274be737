"""Reports on deals, managers and their assignment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from opstally.functions.numbers import zero_if_null
from opstally.operators.assignment import candidates, deals, log, managers
from opstally.operators.assignment.groups import build_request_groups
from opstally.operators.assignment.in_order import POOL_LEDGER_KEYS, assign_in_order
from opstally.operators.assignment.rules import Policy
from opstally.operators.payloads import OUT_OF_RANGE
from opstally.plans import assignment as jobs
from opstally.queries import AS_OF
from opstally.scratch import new_scratch_folder
from opstally.sources.tables import read_table

# Keying the draw on deal_id lets anyone verify the selection from a deal and its final candidates.
PUBLISHED_DRAW_POLICY = Policy(draw_by="deal_id")

OUTCOME_COLUMNS = ("reject_reason", "orgs_in_deal", "manager_id", "unapplied_filters")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deal_requests")


def assign_deals(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Assign or reject each request sequentially, using one shared assignment log."""
    decisions = jobs.run_assignment(
        spark, data_dir, new_scratch_folder(spark, "assignment"), policy
    )
    return log.with_joined_labels(decisions).select(
        "request_id", "deal_id", *OUTCOME_COLUMNS
    )


def assign_deals_by_pool(
    spark: SparkSession, data_dir: str, policy: Policy = PUBLISHED_DRAW_POLICY
) -> DataFrame:
    """Assign or reject each request, using a separate copy of the assignment log per pool."""
    requests = _read_requests(spark, data_dir)
    context = jobs.read_facts(spark, data_dir, requests)
    decisions = assign_in_order(requests, context, policy, POOL_LEDGER_KEYS)
    return log.with_joined_labels(decisions).select(
        "request_id", "deal_id", "pool", *OUTCOME_COLUMNS
    )


def choose_manager(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Suggest a manager for each request independently of the other requests."""
    requests = _read_requests(spark, data_dir)
    context = jobs.read_facts(spark, data_dir, requests)
    return log.with_joined_labels(
        candidates.suggest_managers(requests, context, policy)
    ).select(
        "request_id", "reject_reason", "survivors", "manager_id", "unapplied_filters"
    )


def soft_filter_cascade(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each request's remaining candidates after applying the soft workload filters."""
    requests = _read_requests(spark, data_dir)
    context = jobs.read_facts(spark, data_dir, requests)
    return log.with_joined_labels(candidates.survivors(requests, context, policy))


def validate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's deal and return the service start date and any rejection reason."""
    requests = _read_requests(spark, data_dir).drop("managers", "pool")
    screened_deals = deals.screen_deals(read_table(spark, data_dir, "crm_deals"))
    return deals.validate_requests(requests, screened_deals).select(
        "request_id", "deal_id", "start_day", "reject_reason"
    )


def deal_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and duration of every won deal that lists transactions."""
    return (
        jobs.read_terms(spark, data_dir)
        .withColumn("payload_ok", isnull("deal_problem"))
        .filter(
            col("payload_ok") | col("deal_problem").isin("bad_payload", OUT_OF_RANGE)
        )
        .select("deal_id", "payload_ok", "orgs_in_deal", "duration_days", "was_floored")
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every billing payload into typed columns; invalid payloads are also quarantined."""
    return jobs.run_payload_decoding(
        spark, data_dir, new_scratch_folder(spark, "billing")
    )


def deal_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction mismatches between won deals and billing."""
    transactions = read_table(spark, data_dir, "billing_transactions")
    return deals.find_billing_mismatches(
        read_table(spark, data_dir, "crm_deals"), transactions
    )


def manager_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's organization count and renewals in the deal's start and end months."""
    requests = _read_requests(spark, data_dir)
    validated_requests = deals.validate_requests(
        requests, jobs.read_terms(spark, data_dir, requests)
    )
    roster = read_table(spark, data_dir, "manager_roster")
    profiles = managers.workload_profiles(roster, jobs.read_renewals(spark, data_dir))
    return candidates.compute_candidate_loads(validated_requests, profiles).select(
        "request_id",
        "account_id",
        "start_day",
        "end_day",
        "total_orgs",
        "start_month_orgs",
        "end_month_orgs",
    )


def same_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organizations assigned to each candidate on the request date."""
    requests = _read_requests(spark, data_dir).drop("start_date", "pool")
    roster = read_table(spark, data_dir, "manager_roster").withColumnRenamed(
        "orgs", "total_orgs"
    )
    listed_candidates = candidates.get_listed_candidates(
        deals.deduplicate_requests(requests), roster
    )
    logged_orgs = candidates.logged_orgs(
        read_table(spark, data_dir, "assignment_log"), requests
    )
    return candidates.with_today_orgs(listed_candidates, logged_orgs).select(
        "request_id",
        "account_id",
        "today_orgs",
        (zero_if_null("total_orgs") + col("today_orgs")).alias("total_orgs_with_today"),
    )


def novice_managers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the managers who joined within the last six months."""
    first_seen = managers.first_entries(read_table(spark, data_dir, "activity_log"))
    return managers.novices(
        read_table(spark, data_dir, "manager_roster"), first_seen, as_of
    )


def monthly_renewal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organizations whose renewal starts or ends, per manager and month."""
    return managers.monthly_renewals(jobs.read_renewals(spark, data_dir))


def approx_renewal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the company-wide number of organizations starting a renewal each month."""
    return managers.estimate_starting_orgs(jobs.read_renewals(spark, data_dir))


def independent_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's requests into connected components linked by a shared manager or deal."""
    return build_request_groups(_read_requests(spark, data_dir))


def skipped_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each workload rule was skipped per day."""
    return log.count_skipped_rules(read_table(spark, data_dir, "assignment_log"))


def manager_daily_overload(
    spark: SparkSession, data_dir: str, daily_cap: int = Policy.daily_cap
) -> DataFrame:
    """Find the days on which a manager was assigned more organizations than the daily cap."""
    roster = read_table(spark, data_dir, "manager_roster")
    return log.find_overloaded_days(
        read_table(spark, data_dir, "assignment_log"), roster, daily_cap
    )


def stale_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals to reassign or withdraw because the deal or its manager has changed."""
    entries = read_table(spark, data_dir, "assignment_log")
    terms = jobs.read_terms(
        spark, data_dir, entries.withColumnRenamed("crm_deal_id", "deal_id")
    )
    return log.find_stale_entries(
        entries, terms, read_table(spark, data_dir, "manager_roster")
    )
