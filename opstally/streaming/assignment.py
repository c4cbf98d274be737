"""Streaming deal assignment.

Each micro-batch reads only the data for its own deals and candidates: terms and profiles from
snapshots, and log entries and decisions for its request dates. Past days therefore need no state
cleanup. Decisions and log entries are append-only, except that each day's log is compacted once
the stream has moved past that day. The assignment logic is shared with the batch job, so
independent groups of requests run in parallel here too.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull

from opstally.folders import Folder
from opstally.functions.dates import is_on_days
from opstally.operators.assignment.candidates import AssignmentContext
from opstally.operators.assignment.in_order import (
    POOL_LEDGER_KEYS,
    SHARED_LEDGER_KEYS,
    assign_in_order,
)
from opstally.operators.assignment.log import to_entries, with_log_day
from opstally.operators.assignment.rules import Policy
from opstally.operators.lookups import LookupKeys
from opstally.operators.skew import get_latest_rows
from opstally.plans.assignment import DECISION_SCHEMA, read_managers, read_terms
from opstally.scratch import materialize
from opstally.sources.assignment_log import AssignmentLog
from opstally.sources.stored import StoredTable
from opstally.sources.tables import read_table, table_path
from opstally.streaming.runner import RunningStream, start_foreach_batch
from opstally.streaming.snapshots import Snapshot


def _decide_batch(
    batch_df: DataFrame,
    days: Sequence[date],
    context: AssignmentContext,
    prior_decisions: DataFrame,
    policy: Policy,
    ledger_keys: Sequence[str],
) -> DataFrame:
    """Assign new requests, looking up only the relevant context rows and prior decisions.

    A candidate's load depends on the deals assigned to them that day and on who owns those now.
    """
    manager_keys = LookupKeys(batch_df.select(explode("managers")))
    deal_keys = LookupKeys(batch_df.select("deal_id"))
    entries = manager_keys.rows_of(
        context.log.filter(is_on_days("ts", days)), "manager_id"
    )
    terms = deal_keys.rows_of(context.terms, "deal_id")
    batch_context = AssignmentContext(
        terms, manager_keys.rows_of(context.managers, "account_id"), entries
    )
    if prior_decisions.isEmpty():
        return assign_in_order(batch_df, batch_context, policy, ledger_keys)

    accepted = prior_decisions.filter(isnull("reject_reason"))
    assigned_deals = manager_keys.rows_of(accepted, "manager_id").select("deal_id")
    assigned_deal_keys = LookupKeys(assigned_deals.union(entries.select("crm_deal_id")))
    latest_assignments = get_latest_rows(
        assigned_deal_keys.rows_of(accepted, "deal_id"),
        keys=[*ledger_keys, "deal_id"],
        order=["batch", "ts", "request_id"],
    )
    redelivered = LookupKeys(batch_df.select("request_id")).rows_of(
        prior_decisions, "request_id"
    )
    new_requests = batch_df.join(redelivered, "request_id", "left_anti")
    return assign_in_order(
        new_requests,
        batch_context,
        policy,
        ledger_keys,
        materialize(latest_assignments, "standing"),
    )


def _start_assignment_stream(
    requests: DataFrame,
    get_context: Callable[[], AssignmentContext],
    policy: Policy,
    ledger_keys: Sequence[str],
    output_dir: str,
    interval: str | None,
) -> RunningStream:
    spark = requests.sparkSession
    schema = f"{DECISION_SCHEMA}, batch bigint"
    decisions = StoredTable(
        spark, f"{output_dir}/decisions", schema, "log_day", ["deal_id"]
    )
    log = AssignmentLog(spark, f"{output_dir}/assignment_log")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = decisions.partitions_of(with_log_day(batch_df))
        if not days:
            return
        # Exclude rows from an interrupted attempt at this batch, so they cannot affect the retry.
        prior_decisions = decisions.read(days).filter(col("batch") < batch_id)
        new_decisions = _decide_batch(
            batch_df, days, get_context(), prior_decisions, policy, ledger_keys
        )
        decisions.append_batch(new_decisions, batch_id, ["request_id"], days)
        log.journal(
            to_entries(decisions.read(days).filter(col("batch") == batch_id)),
            batch_id,
            days,
        )
        log.compact(before=min(days))

    return RunningStream(
        start_foreach_batch(requests, process_batch, output_dir, interval), decisions
    )


def assign_by_pool(
    requests: DataFrame,
    context: AssignmentContext,
    output_dir: str,
    policy: Policy = Policy(),
    interval: str | None = None,
) -> RunningStream:
    """Assign each pool's requests using its own copy of the daily log and a static ``context``.

    If requests arrive in order, the result matches the batch job's. Every assignment and rejection
    is written exactly once to ``<output_dir>/decisions``, and the latest assignment per deal and
    day to ``<output_dir>/assignment_log``.
    """
    terms = Snapshot(lambda: context.terms, [], "deal_id")
    managers = Snapshot(lambda: context.managers, [], "account_id")

    def get_static_context() -> AssignmentContext:
        return AssignmentContext(terms.read(), managers.read(), context.log)

    return _start_assignment_stream(
        requests, get_static_context, policy, POOL_LEDGER_KEYS, output_dir, interval
    )


def assign_live(
    requests: DataFrame,
    data_dir: str,
    output_dir: str,
    policy: Policy = Policy(),
    interval: str | None = None,
) -> RunningStream:
    """Assign requests from all pools using one shared log and the current input tables.

    A late request is processed on arrival, against everything recorded for its day so far. The
    output layout matches :func:`assign_by_pool`. Terms and profiles are recomputed only when the
    files of their source tables change.
    """
    spark = requests.sparkSession

    def make_snapshot(
        read: Callable[..., DataFrame], tables: Sequence[str], key: str
    ) -> Snapshot:
        sources = [Folder(spark, table_path(data_dir, table)) for table in tables]
        return Snapshot(partial(read, spark, data_dir), sources, key)

    terms = make_snapshot(read_terms, ["crm_deals", "billing_transactions"], "deal_id")
    managers = make_snapshot(
        read_managers, ["manager_roster", "renewal_plan", "activity_log"], "account_id"
    )

    def get_current_context() -> AssignmentContext:
        return AssignmentContext(
            terms.read(), managers.read(), read_table(spark, data_dir, "assignment_log")
        )

    return _start_assignment_stream(
        requests, get_current_context, policy, SHARED_LEDGER_KEYS, output_dir, interval
    )
