"""Conversion rates of experiment arms: the proportion of events that are bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from opstally.functions.numbers import ratio
from opstally.operators.experiments.statistics import (
    ALPHA,
    proportions_z,
    share_z,
    with_significance,
)

CONTROL, TREATMENT = "A", "B"
SUCCESS_EVENT = "booking"

ARM_COUNTS = ("trials_a", "successes_a", "trials_b", "successes_b")


def is_success() -> Column:
    return col("event_type").eqNullSafe(SUCCESS_EVENT)


def is_control() -> Column:
    return col("arm") == CONTROL


def filter_compared_arms(events: DataFrame) -> DataFrame:
    """Keep events from the control and treatment arms of all experiments."""
    return events.filter(
        col("experiment").isNotNull() & col("arm").isin(CONTROL, TREATMENT)
    )


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns``, dropping redelivered events (exact duplicates)."""
    return events.select("event_id", *columns).distinct()


def to_trials(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct event with its experiment, arm and ``is_success``."""
    return deduplicate_events(
        events, "experiment", "arm", is_success().alias("is_success"), *columns
    )


def arm_counts() -> list[Column]:
    """Return the ``ARM_COUNTS`` aggregate expressions for the output of :func:`to_trials`."""
    converted = col("is_success")
    conditions = (
        is_control(),
        is_control() & converted,
        ~is_control(),
        ~is_control() & converted,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(ARM_COUNTS, conditions)
    ]


def with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("rate", ratio(col("successes"), col("trials")))


def compute_arm_rates(distinct_trials: DataFrame) -> DataFrame:
    """Compute each arm's conversion rate as a ratio of sums over :func:`to_trials` output."""
    agg_exprs = count("*").alias("trials"), count_if("is_success").alias("successes")
    return with_rate(distinct_trials.groupBy("experiment", "arm").agg(*agg_exprs))


def _with_z_significance(counts: DataFrame, z_test: Column, alpha: float) -> DataFrame:
    results = with_significance(counts.withColumn("test", z_test), alpha)
    return results.withColumnRenamed("statistic", "z_stat").drop("n", "df")


def _with_z_test(counts: DataFrame, alpha: float) -> DataFrame:
    return _with_z_significance(counts, proportions_z(*map(col, ARM_COUNTS)), alpha)


def compare_conversion(events: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compare the arms' conversion rates in each experiment with a two-proportion z-test."""
    counts = (
        to_trials(filter_compared_arms(events)).groupBy("experiment").agg(*arm_counts())
    )
    return _with_z_test(counts, alpha)


def daily_readout(events: DataFrame) -> DataFrame:
    """Run each experiment's conversion test on the cumulative counts at the end of each day.

    ``reject_null`` is omitted because the p-values are not corrected for repeated testing.
    """
    group_keys = ["experiment", "event_date"]
    cumulative_window = Window.partitionBy("experiment").orderBy("event_date")
    counts = (
        to_trials(filter_compared_arms(events), "event_date")
        .groupBy(group_keys)
        .agg(*arm_counts())
        .select(
            *group_keys,
            *(F.sum(name).over(cumulative_window).alias(name) for name in ARM_COUNTS)
        )
    )
    return _with_z_test(counts, ALPHA).drop("reject_null")


def check_sample_ratio(
    events: DataFrame, control_share: float, alpha: float
) -> DataFrame:
    """Test each experiment for sample ratio mismatch and count visitors exposed to both arms.

    A mismatch indicates faulty randomization, which invalidates the other tests. Visitors exposed
    to both arms are excluded from the test.
    """
    in_a, in_b = col("in_a"), col("in_b")
    visitor_counts = (
        filter_compared_arms(events)
        .filter(isnotnull("visitor_id"))
        .groupBy("experiment", "visitor_id")
        .agg(bool_or(is_control()).alias("in_a"), bool_or(~is_control()).alias("in_b"))
        .groupBy("experiment")
        .agg(
            count_if(in_a & ~in_b).alias("only_a"),
            count_if(in_b & ~in_a).alias("only_b"),
            count_if(in_a & in_b).alias("in_both"),
        )
    )
    z_test = share_z(col("only_a"), col("only_a") + col("only_b"), control_share)
    return _with_z_significance(visitor_counts, z_test, alpha).withColumnRenamed(
        "reject_null", "is_uneven"
    )
