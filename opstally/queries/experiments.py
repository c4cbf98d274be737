"""A/B test reports: sample sizing, significance tests and traffic estimates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from opstally.functions.dates import DayRange
from opstally.functions.labels import format_percent
from opstally.operators.experiments import conversion, dwell, sizing
from opstally.operators.experiments.sizing import ABSOLUTE, RELATIVE, Design
from opstally.operators.experiments.statistics import ALPHA
from opstally.plans import experiments as jobs
from opstally.queries import AS_OF, AS_OF_MONTH, LAST_30_DAYS
from opstally.scratch import new_scratch_folder
from opstally.sources.tables import read_table

TARGET_DWELL_SECONDS = 31.0

ABSOLUTE_GRID = Design((0.01, 0.03, 0.05), ratios=(1, 3))
RELATIVE_GRID = Design((0.03, 0.10, 0.20), ratios=(1, 3))

_SAMPLE_SIZE_COLUMNS = (
    "baseline_rate",
    "exact_size",
    "group_a",
    "group_b",
    "total_size",
)
_TTEST_RESULT_COLUMNS = ("t_stat", "df", "p_value", "reject_null")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_events")


def _min_effect_as_decimal(effects: Sequence[float]) -> Column:
    """Cast ``min_effect`` to a decimal whose scale fits all ``effects`` (at least 2)."""
    scale = max(2, *(-Decimal(str(effect)).as_tuple().exponent for effect in effects))
    return col("min_effect").cast(f"decimal({scale + 2},{scale})")


def _compute_follow_up_sizes(
    spark: SparkSession, data_dir: str, design: Design, kind: str
) -> DataFrame:
    """Compute sample sizes from the control arm's rate; ``kind`` overrides ``design.kinds``."""
    design = replace(design, kinds=[kind])
    control_events = _read_events(spark, data_dir).filter(conversion.is_control())
    sample_sizes = sizing.with_group_sizes(
        sizing.compute_baseline_rates(control_events, "experiment"), design
    )
    return sample_sizes.select(
        "experiment",
        _min_effect_as_decimal(design.min_effects),
        "ratio",
        *_SAMPLE_SIZE_COLUMNS,
    )


def experiment_sizing_plan(
    spark: SparkSession,
    data_dir: str,
    min_effect: float = 0.03,
    alpha: float = ALPHA,
    power: float = Design.power,
    ratio: float = 3,
    run_date: date = AS_OF,
) -> DataFrame:
    """Compute the group sizes and duration required for a conversion test on each page."""
    design = Design([min_effect], [ratio], alpha=alpha, power=power)
    plan = jobs.run_sizing_plan(
        spark, data_dir, new_scratch_folder(spark, "sizing"), run_date, design
    )
    return plan.select(
        "object_id", "effect_kind", "month_size", *_SAMPLE_SIZE_COLUMNS, "duration_days"
    )


def significance_report(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, run_date: date = AS_OF
) -> DataFrame:
    """Run the one-sample, independent, paired and two-proportion tests for each experiment.

    The paired test compares the month of ``run_date`` with the period before it.
    """
    output_dir = new_scratch_folder(spark, "significance")
    month = run_date.replace(day=1)
    return jobs.run_significance_report(
        spark, data_dir, output_dir, run_date, TARGET_DWELL_SECONDS, month, alpha
    )


def sample_size_absolute(
    spark: SparkSession, data_dir: str, design: Design = ABSOLUTE_GRID
) -> DataFrame:
    """Compute follow-up test sample sizes per experiment for absolute effects."""
    return _compute_follow_up_sizes(spark, data_dir, design, ABSOLUTE)


def sample_size_relative(
    spark: SparkSession, data_dir: str, design: Design = RELATIVE_GRID
) -> DataFrame:
    """Compute follow-up test sample sizes per experiment for relative effects."""
    return _compute_follow_up_sizes(spark, data_dir, design, RELATIVE)


def experiment_duration(
    spark: SparkSession,
    data_dir: str,
    design: Design = ABSOLUTE_GRID,
    run_date: date = AS_OF,
    kind: str = ABSOLUTE,
) -> DataFrame:
    """Estimate follow-up test duration in days from each experiment's last month of traffic.

    Sample sizes are based on the control arm, while traffic includes visitors from all arms.
    """
    traffic = sizing.compute_monthly_traffic(
        _read_events(spark, data_dir), "experiment", run_date
    )
    sample_sizes = _compute_follow_up_sizes(spark, data_dir, design, kind).join(
        traffic, "experiment", "left"
    )
    return sizing.with_duration(sample_sizes.fillna(0, ["month_size"])).select(
        "experiment", "min_effect", "ratio", "month_size", "total_size", "duration_days"
    )


def experiment_progress(
    spark: SparkSession,
    data_dir: str,
    min_effects: Sequence[float] = (0.03, 0.10, 0.20),
) -> DataFrame:
    """Report if and when each experiment reached the sample size for each absolute effect."""
    return sizing.compute_sample_size_progress(
        _read_events(spark, data_dir), Design(min_effects, kinds=[ABSOLUTE])
    ).select(
        "experiment",
        _min_effect_as_decimal(min_effects),
        "visitors_a",
        "visitors_b",
        "baseline_rate",
        col("group_a").alias("needed_per_arm"),
        "reached_on",
    )


def ttest_one_sample(
    spark: SparkSession,
    data_dir: str,
    target: float = TARGET_DWELL_SECONDS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a one-sample t-test of each page's mean dwell time against ``target``."""
    results = dwell.compare_pages_with_target(
        _read_events(spark, data_dir), target, alpha
    )
    return results.select("object_id", "n", "mean_dwell", *_TTEST_RESULT_COLUMNS)


def ttest_independent(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Student's t-test (equal variances) on dwell time between each experiment's arms."""
    return dwell.compare_arms(
        _read_events(spark, data_dir), equal_variances=True, alpha=alpha
    )


def ttest_welch(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Run Welch's t-test (unequal variances) on dwell time between each experiment's arms."""
    return dwell.compare_arms(
        _read_events(spark, data_dir), equal_variances=False, alpha=alpha
    )


def ttest_paired(
    spark: SparkSession,
    data_dir: str,
    change_date: date = AS_OF_MONTH,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a paired t-test per arm on visitors' dwell time before and after ``change_date``."""
    results = dwell.compare_periods(_read_events(spark, data_dir), change_date, alpha)
    return results.select(
        "experiment", "arm", "n", "mean_before", "mean_after", *_TTEST_RESULT_COLUMNS
    )


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and its percentage label for every arm, not just A and B."""
    events = _read_events(spark, data_dir).filter(
        isnotnull("experiment") & isnotnull("arm")
    )
    rates = conversion.compute_arm_rates(conversion.to_trials(events))
    return rates.withColumn(
        "rate_label", format_percent(col("successes"), col("trials"))
    )


def ztest_proportions(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a two-proportion z-test on conversion between each experiment's arms."""
    return conversion.compare_conversion(_read_events(spark, data_dir), alpha)


def sample_ratio_check(
    spark: SparkSession, data_dir: str, control_share: float = 0.5, alpha: float = 0.001
) -> DataFrame:
    """Check each experiment for sample ratio mismatch; alpha is low to limit false positives."""
    return conversion.check_sample_ratio(
        _read_events(spark, data_dir), control_share, alpha
    )


def experiment_daily_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's cumulative conversion test results at the end of each day."""
    return conversion.daily_readout(_read_events(spark, data_dir))


def approx_monthly_traffic(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_30_DAYS
) -> DataFrame:
    """Estimate distinct visitors per page from stored daily sketches."""
    sketch_dir = new_scratch_folder(spark, "traffic")
    jobs.run_traffic_summaries(spark, data_dir, sketch_dir, days)
    return jobs.estimate_traffic_from_sketches(spark, sketch_dir, days)
