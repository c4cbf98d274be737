"""Comparison of each view's stored rows with its expected rows.

Both sides are unioned and counted in one aggregation, so each table is scanned once regardless of
the number of views and days audited, and only counts are shuffled. Neither side is deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    percentile_approx,
    sort_array,
    when,
)

from opstally.functions.dates import DayRange, day_of, hour_of, seconds_between
from opstally.functions.numbers import zero_if_null, percent_of
from opstally.operators.reconcile.views import ViewSpec, derive_rows, describe_views

# Maximum rank error of the approximate arrival delay quantiles, as a fraction of the row count.
_RANK_ERROR = 0.0005


def union_expected_and_stored(
    events: DataFrame,
    stored_df: DataFrame,
    views: Sequence[ViewSpec],
    days: DayRange | None = None,
) -> DataFrame:
    """Union the views' expected and stored rows, distinguished by an ``is_stored`` flag.

    The inputs must both be batch or both be streaming DataFrames.
    """
    expected_df = derive_rows(events, views)
    actual_df = stored_df.filter(col("view_name").isin([view.name for view in views]))
    combined_df = expected_df.withColumn("is_stored", lit(False)).unionByName(
        actual_df.select(*expected_df.columns, lit(True).alias("is_stored"))
    )
    return (
        combined_df if days is None else combined_df.filter(days.contains("event_date"))
    )


def count_source_and_stored(combined_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``source_rows`` and ``stored_rows``, grouped by view and ``keys``."""
    return combined_df.groupBy("view_name", *keys).agg(
        count_if(~col("is_stored")).alias("source_rows"),
        count_if("is_stored").alias("stored_rows"),
    )


def count_by_hour(combined_df: DataFrame) -> DataFrame:
    return count_source_and_stored(
        combined_df, "event_date", hour_of("event_time").alias("hour_start")
    )


def recount_stored(hourly_counts: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Recompute ``stored_rows`` in a :func:`count_by_hour` result, keeping its source counts."""
    keys = ["view_name", "event_date", "hour_start"]
    actual_df = stored_df.withColumn("hour_start", hour_of("event_time"))
    return (
        hourly_counts.select(*keys, "source_rows", lit(0).alias("stored_rows"))
        .union(actual_df.select(*keys, lit(0), lit(1)))
        .groupBy(keys)
        .agg(
            *(F.sum(column).alias(column) for column in ("source_rows", "stored_rows"))
        )
    )


def counts_differ(two_way: bool = True) -> Column:
    """Return a predicate that is true where the source and stored counts differ.

    A one-way check ignores groups with no source rows, since the log may have purged them.
    """
    is_mismatch = col("source_rows") != col("stored_rows")
    return is_mismatch if two_way else is_mismatch & (col("source_rows") > 0)


def find_mismatched_hours(combined_df: DataFrame, two_way: bool = False) -> DataFrame:
    """Return the hours whose counts differ, classified in a ``mismatch`` column."""
    source_count = col("source_rows")
    stored_count = col("stored_rows")
    mismatch_type = (
        when(stored_count == 0, "missing")
        .when(source_count == 0, "orphan")
        .when(stored_count < source_count, "short")
        .otherwise("surplus")
    )
    return (
        count_by_hour(combined_df)
        .filter(counts_differ(two_way))
        .withColumn("mismatch", mismatch_type)
    )


def find_mismatched_days(hourly_counts: DataFrame, two_way: bool = False) -> DataFrame:
    """Aggregate :func:`count_by_hour` output by view and day, keeping days with mismatched hours."""
    return (
        hourly_counts.groupBy("view_name", "event_date")
        .agg(
            count_if(counts_differ(two_way)).alias("bad_hours"),
            F.sum("source_rows").alias("source_rows"),
        )
        .filter(col("bad_hours") > 0)
    )


def summarize_findings_by_view(
    findings: DataFrame, views: Sequence[ViewSpec]
) -> DataFrame:
    """Summarize :func:`find_mismatched_days` as sorted ``days`` and ``bad_hours`` for every view."""
    findings_by_view = findings.groupBy("view_name").agg(
        sort_array(collect_set("event_date")).alias("days"),
        F.sum("bad_hours").alias("bad_hours"),
    )
    return (
        describe_views(findings.sparkSession, views)
        .join(findings_by_view, "view_name", "left")
        .select(
            "view_name",
            "alert_only",
            coalesce("days", array()).alias("days"),
            zero_if_null("bad_hours").alias("bad_hours"),
        )
    )


def build_inventory(combined_df: DataFrame, views: Sequence[ViewSpec]) -> DataFrame:
    """Return each view's definition with its stored and expected row counts."""
    definitions = describe_views(combined_df.sparkSession, views)
    return definitions.join(
        count_source_and_stored(combined_df), "view_name", "left"
    ).select(
        *definitions.columns,
        zero_if_null("stored_rows").alias("stored_rows"),
        zero_if_null("source_rows").alias("selected_rows"),
    )


def compute_completeness(
    combined_df: DataFrame, views: Sequence[ViewSpec], days: DayRange
) -> DataFrame:
    """Compare source and stored counts for every view and day, including days with no rows."""
    date_spine = describe_views(combined_df.sparkSession, views).select(
        "view_name", explode(days.as_array()).alias("event_date")
    )
    return (
        date_spine.join(
            count_source_and_stored(combined_df, "event_date"),
            ["view_name", "event_date"],
            "left",
        )
        .fillna(0, ["source_rows", "stored_rows"])
        .withColumn(
            "percent_present", percent_of(col("stored_rows"), col("source_rows"))
        )
    )


def find_mismatched_rows(combined_df: DataFrame) -> DataFrame:
    """Return rows whose source and stored counts differ. A modified row yields two mismatches."""
    value_cols = [
        column
        for column in combined_df.columns
        if column not in ("view_name", "is_stored")
    ]
    return (
        count_source_and_stored(combined_df, *value_cols)
        .filter(counts_differ())
        .withColumnsRenamed(
            {"source_rows": "source_copies", "stored_rows": "stored_copies"}
        )
    )


def count_errors_by_object(combined_df: DataFrame) -> DataFrame:
    """Return objects with any daily count mismatch, even if missing rows and duplicates net out."""
    source_count = col("source_rows")
    stored_count = col("stored_rows")
    return (
        count_source_and_stored(
            combined_df.filter(col("object_id").isNotNull()), "object_id", "event_date"
        )
        .groupBy("view_name", "object_id")
        .agg(
            F.sum(source_count).alias("source_rows"),
            F.sum(stored_count).alias("stored_rows"),
            count_if(counts_differ()).alias("days_off"),
        )
        .filter(col("days_off") > 0)
        .withColumn(
            "error_percent", percent_of(stored_count - source_count, source_count)
        )
    )


def compute_hourly_volume(events: DataFrame) -> DataFrame:
    """Count rows and distinct events per day and hour. A difference indicates duplicate loads."""
    return events.groupBy("event_date", hour_of("event_time").alias("hour_start")).agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
    )


def compute_arrival_delays(events: DataFrame, lookback_days: int) -> DataFrame:
    """Compute delay quantiles in seconds and the count of rows too late to audit, per load day."""
    load_day = day_of("loaded_at")
    delay = seconds_between("event_time", "loaded_at")
    quantiles = percentile_approx(delay, [0.5, 0.95, 0.99], round(1 / _RANK_ERROR))
    return events.groupBy(load_day.alias("load_day")).agg(
        count("*").alias("row_count"),
        count_if(datediff(load_day, "event_date") > lookback_days).alias(
            "beyond_lookback"
        ),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p95"),
        quantiles[2].alias("p99"),
    )
