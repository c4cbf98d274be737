"""Significance tests for page dwell time.

Events from the same visitor are not independent, so each observation is a per-visitor mean.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, when

from opstally.functions.numbers import is_finite
from opstally.operators.experiments import statistics
from opstally.operators.experiments.conversion import (
    deduplicate_events,
    filter_compared_arms,
    is_control,
)
from opstally.operators.experiments.statistics import ALPHA

VISIT_COLUMNS = ("visitor_id", "dwell_seconds")


def _is_observed() -> Column:
    return col("visitor_id").isNotNull() & is_finite(col("dwell_seconds"))


def mean_dwell(condition: Column | None = None) -> Column:
    """Average the finite dwell times of events that have a visitor ID and match ``condition``."""
    is_included = _is_observed() if condition is None else _is_observed() & condition
    seconds = when(is_included, col("dwell_seconds"))
    # Clamp the mean so floating-point error cannot create variance between identical visitors.
    return least(greatest(avg(seconds), F.min(seconds)), F.max(seconds))


def dwell_by_arm() -> list[Column]:
    return [mean_dwell(is_control()).alias("a"), mean_dwell(~is_control()).alias("b")]


def dwell_by_period(change_date: date) -> list[Column]:
    is_before = col("event_date") < change_date
    return [
        mean_dwell(is_before).alias("before"),
        mean_dwell(~is_before).alias("after"),
    ]


def _with_t_significance(results: DataFrame, alpha: float) -> DataFrame:
    return statistics.with_significance(results, alpha).withColumnRenamed(
        "statistic", "t_stat"
    )


def compare_pages_with_target(
    events: DataFrame, target_seconds: float, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-sample t-test of mean dwell time against ``target_seconds`` for each page."""
    visits = events.filter(col("object_id").isNotNull() & _is_observed())
    results = (
        deduplicate_events(visits, "object_id", *VISIT_COLUMNS)
        .groupBy("object_id", "visitor_id")
        .agg(mean_dwell().alias("dwell"))
        .groupBy("object_id")
        .agg(
            avg("dwell").alias("mean_dwell"),
            statistics.one_sample_t(col("dwell"), target_seconds).alias("test"),
        )
    )
    return _with_t_significance(results, alpha)


def compare_arms(
    events: DataFrame, equal_variances: bool, alpha: float = ALPHA
) -> DataFrame:
    """Run a two-sample t-test of dwell time per experiment. Visitors in both arms count in each."""
    t_test = statistics.pooled_t if equal_variances else statistics.welch_t
    results = (
        deduplicate_events(
            filter_compared_arms(events), "experiment", "arm", *VISIT_COLUMNS
        )
        .groupBy("experiment", "visitor_id")
        .agg(*dwell_by_arm())
        .groupBy("experiment")
        .agg(
            count("a").alias("n_a"),
            count("b").alias("n_b"),
            avg("a").alias("mean_a"),
            avg("b").alias("mean_b"),
            t_test(col("a"), col("b")).alias("test"),
        )
    )
    return _with_t_significance(results, alpha).drop("n")


def compare_periods(
    events: DataFrame, change_date: date, alpha: float = ALPHA
) -> DataFrame:
    """Run a paired t-test of dwell time before and after ``change_date`` per experiment arm."""
    before, after = col("before"), col("after")
    visits = filter_compared_arms(events).filter(_is_observed())
    results = (
        deduplicate_events(visits, "experiment", "arm", "event_date", *VISIT_COLUMNS)
        .groupBy("experiment", "arm", "visitor_id")
        .agg(*dwell_by_period(change_date))
        .filter(before.isNotNull() & after.isNotNull())
        .groupBy("experiment", "arm")
        .agg(
            avg(before).alias("mean_before"),
            avg(after).alias("mean_after"),
            statistics.paired_t(before, after).alias("test"),
        )
    )
    return _with_t_significance(results, alpha)
