"""Managers' daily loads and seniority, computed from streams that may arrive out of order.

Keeping the latest or earliest record per key is idempotent, so these streams need no state beyond
their stored tables.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, isnull, lit

from opstally.functions.dates import month_of
from opstally.operators.assignment.log import compute_daily_loads
from opstally.operators.assignment.managers import (
    NOVICE_DAYS,
    days_since_first,
    first_entries,
)
from opstally.operators.lookups import LookupKeys
from opstally.scratch import materialize
from opstally.sources.assignment_log import AssignmentLog
from opstally.sources.stored import StoredTable
from opstally.streaming.runner import RunningStream, start_foreach_batch

_LOAD_SCHEMA = "manager_id bigint, log_day date, deals bigint, today_orgs bigint"
_FIRST_SEEN_SCHEMA = "account_id bigint, first_seen timestamp_ntz, month_start date"


def maintain_daily_loads(
    entries: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain each manager's daily load in ``<output_dir>/daily_loads``.

    Only the latest entry per deal and day counts, so reassigning a deal moves its load to the new
    manager. Those entries are stored in ``<output_dir>/assignment_log``.
    """
    spark = entries.sparkSession
    log = AssignmentLog(spark, f"{output_dir}/assignment_log")
    loads = StoredTable(spark, f"{output_dir}/daily_loads", _LOAD_SCHEMA, "log_day")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = log.merge(batch_df)
        loads.overwrite(compute_daily_loads(log.read(days)))

    return RunningStream(
        start_foreach_batch(entries, process_batch, output_dir, interval), loads
    )


def maintain_first_seen(
    activity: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain each account's first-seen timestamp, partitioned by ``month_start``.

    New accounts rewrite only the current month's partition. Known accounts cause a rewrite only
    when an earlier entry arrives. Each batch looks up only its own accounts in the table.
    """
    spark = activity.sparkSession
    table = StoredTable(
        spark, output_dir, _FIRST_SEEN_SCHEMA, "month_start", ["account_id"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.recover()
        incoming_df = first_entries(batch_df)
        existing_df = LookupKeys(incoming_df.select("account_id")).rows_of(
            table.read(), "account_id"
        )
        existing_df = existing_df.select(
            "account_id", col("first_seen").alias("known_since")
        )
        is_earlier = isnull("known_since") | (col("first_seen") < col("known_since"))
        changed_df = materialize(
            incoming_df.join(existing_df, "account_id", "left").filter(is_earlier),
            "moved",
        )
        affected_months = array_compact(
            array(month_of("first_seen"), month_of("known_since"))
        )
        upserts_df = changed_df.select(
            "account_id", "first_seen", month_of("first_seen").alias("month_start")
        )
        table.rewrite(
            table.partitions_of(
                changed_df.select(explode(affected_months).alias("month_start"))
            ),
            lambda target_df: target_df.join(
                changed_df, "account_id", "left_anti"
            ).unionByName(upserts_df),
        )

    return RunningStream(
        start_foreach_batch(activity, process_batch, output_dir, interval), table
    )


def with_novice_flag(
    first_seen: DataFrame, as_of: date, novice_days: int = NOVICE_DAYS
) -> DataFrame:
    """Add ``is_novice`` to first-seen records. The flag depends on ``as_of`` and is not stored."""
    is_novice = days_since_first(lit(as_of)) < novice_days
    return first_seen.select("account_id", "first_seen", is_novice.alias("is_novice"))
