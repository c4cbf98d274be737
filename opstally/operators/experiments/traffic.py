"""Approximate distinct visitors per page, using daily sketches that merge over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

# A theta sketch retains roughly the 2**12 smallest hashes. It is exact up to that cardinality and
# has a standard error of 1.6% above it. Unions are unaffected by row order or duplicates.
_SKETCH_BITS = 12


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size theta sketch of visitor IDs per page and day."""
    return (
        events.filter(col("object_id").isNotNull() & col("visitor_id").isNotNull())
        .groupBy("object_id", "event_date")
        .agg(theta_sketch_agg("visitor_id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Count each page's active days and merge its sketches to estimate distinct visitors."""
    return sketches.groupBy("object_id").agg(
        count("*").alias("active_days"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "visitors"
        ),
    )
