"""Joins and running totals that stay parallel on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from opstally.functions.numbers import zero_if_null
from opstally.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

_PARTITION_COUNT_UPPER_BOUND = 2**24


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame with at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a ``summary_df`` that was aggregated by the join keys.

    AQE splits a skewed partition only if both sides read directly from the join's own shuffle. An
    aggregate is already partitioned by its keys and would skip that shuffle. Coalescing it to more
    partitions than it has moves no rows, but hides its partitioning from the planner. A summary
    that is small at runtime is still broadcast.
    """
    return df.join(summary_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), list(on), how)


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` into even buckets, adding their ID as ``stretch``."""
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(
        partitioned_df.withColumn("stretch", spark_partition_id()), "stretches"
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add the running sum of ``value_col`` per non-null ``keys``, including the current row.

    ``bucket`` must number consecutive ranges of ``order``, as :func:`with_range_buckets` does. Each
    bucket is summed independently and then offset by the totals of the preceding buckets.
    """
    bucket_keys = [*keys, "_stretch"]
    df = df.withColumn("_stretch", bucket)
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    prior_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = (
        df.groupBy(bucket_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *bucket_keys,
            zero_if_null(F.sum("_total").over(prior_window)).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(
            output_col,
            col("_carried") + zero_if_null(F.sum(value_col).over(running_window)),
        )
        .drop("_stretch", "_carried")
    )


def with_next_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_col: str,
) -> DataFrame:
    """Add the ``value`` of the next row with the same non-null ``keys``, or null for the last row.

    The next row is either in the same range bucket of ``order`` or first in the key's next bucket.
    """
    bucket_keys = [*keys, bucket_col]
    next_bucket_value = lead("_first").over(
        Window.partitionBy(*keys).orderBy(bucket_col)
    )
    boundary_values = (
        df.groupBy(bucket_keys)
        .agg(min_by(value, struct(*order)).alias("_first"))
        .select(*bucket_keys, next_bucket_value.alias(output_col))
    )
    next_in_bucket = lead(value).over(Window.partitionBy(bucket_keys).orderBy(*order))
    return df.join(boundary_values, bucket_keys).withColumn(
        output_col, coalesce(next_in_bucket, output_col)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task shuffles only its latest row per key."""
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked_df = df.withColumn("_rank", row_number().over(desc_window))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")
