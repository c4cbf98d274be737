"""Audits of the combined ``view_rows`` table against the event log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from opstally.functions.dates import DayRange
from opstally.operators.reconcile import audit
from opstally.operators.reconcile.views import STANDARD_VIEWS, ViewSpec, derive_rows
from opstally.plans.reconcile import LOOKBACK_DAYS, notify
from opstally.queries import AS_OF, LAST_30_DAYS
from opstally.scratch import new_scratch_folder
from opstally.sources.outbox import Outbox
from opstally.sources.tables import read_table


def _read_expected_and_stored(
    spark: SparkSession, data_dir: str, days: DayRange
) -> DataFrame:
    events = read_table(spark, data_dir, "source_events")
    return audit.union_expected_and_stored(
        events, read_table(spark, data_dir, "view_rows"), STANDARD_VIEWS, days
    )


def _find_mismatched_days(
    spark: SparkSession, data_dir: str, days: DayRange
) -> DataFrame:
    return audit.find_mismatched_days(
        audit.count_by_hour(_read_expected_and_stored(spark, data_dir, days))
    )


def derive_tables(
    spark: SparkSession, data_dir: str, views: Sequence[ViewSpec] = STANDARD_VIEWS
) -> DataFrame:
    """Derive the expected rows of each view from the event log."""
    return derive_rows(read_table(spark, data_dir, "source_events"), views)


def audit_hourly_counts(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Return the hours where a view's row count differs from that expected from the event log."""
    return audit.find_mismatched_hours(
        _read_expected_and_stored(spark, data_dir, days)
    ).drop("mismatch")


def audit_hourly_counts_two_way(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Return the hours with mismatched row counts, including those that exist only in a view."""
    return audit.find_mismatched_hours(
        _read_expected_and_stored(spark, data_dir, days), two_way=True
    )


def problem_days(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Return the days that need reloading for each view."""
    findings = _find_mismatched_days(spark, data_dir, days)
    return audit.summarize_findings_by_view(findings, STANDARD_VIEWS).select(
        "view_name",
        size("days").cast("bigint").alias("day_count"),
        array_join(col("days").cast("array<string>"), ",").alias("day_list"),
    )


def audit_summary(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Post the audit notifications to a temporary outbox and return them."""
    findings = _find_mismatched_days(
        spark, data_dir, DayRange.before(run_date, LOOKBACK_DAYS)
    )
    outbox = Outbox(spark, new_scratch_folder(spark, "outbox"))
    notify(findings, STANDARD_VIEWS, {}, outbox, run_date)
    return outbox.read(run_date)


def audit_calendar(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Compute the daily completeness of each view."""
    return audit.compute_completeness(
        _read_expected_and_stored(spark, data_dir, days), STANDARD_VIEWS, days
    )


def audit_row_values(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Return row-level mismatches, including incorrect values that count checks miss."""
    return audit.find_mismatched_rows(_read_expected_and_stored(spark, data_dir, days))


def view_error_by_object(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Compute the error for each page whose statistics are affected by view mismatches."""
    return audit.count_errors_by_object(
        _read_expected_and_stored(spark, data_dir, days)
    )


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate daily event arrival delays to show whether the lookback window is long enough."""
    return audit.compute_arrival_delays(
        read_table(spark, data_dir, "source_events"), lookback_days
    )
