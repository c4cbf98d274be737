"""Run all significance tests for every experiment in a single pass over the events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from opstally.operators.experiments import conversion, dwell, statistics


def evaluate_experiments(
    events: DataFrame,
    target_dwell: float,
    change_date: date,
    alpha: float = statistics.ALPHA,
) -> DataFrame:
    """Return a p-value and significance flag per experiment and ``test_name``.

    Each experiment gets four tests: dwell time against ``target_dwell``, dwell time between arms,
    dwell time before and after ``change_date``, and conversion rate between arms.
    """
    visitor_metrics = (
        conversion.to_trials(
            conversion.filter_compared_arms(events), "event_date", *dwell.VISIT_COLUMNS
        )
        .groupBy("experiment", "visitor_id")
        .agg(
            dwell.mean_dwell().alias("dwell"),
            *dwell.dwell_by_arm(),
            *dwell.dwell_by_period(change_date),
            *conversion.arm_counts(),
        )
    )
    tests = {
        "one_sample": statistics.one_sample_t(col("dwell"), target_dwell),
        "independent": statistics.pooled_t(col("a"), col("b")),
        "paired": statistics.paired_t(col("before"), col("after")),
        "proportions": statistics.proportions_z(*map(F.sum, conversion.ARM_COUNTS)),
    }
    tests_by_name = map_from_arrays(lit(list(tests)), array(*tests.values()))
    results = (
        visitor_metrics.groupBy("experiment")
        .agg(tests_by_name.alias("tests"))
        .select("experiment", explode("tests").alias("test_name", "test"))
    )
    return statistics.with_significance(results, alpha)
