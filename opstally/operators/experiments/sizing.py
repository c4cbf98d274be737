"""Sample size and duration estimates for conversion tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    bool_or,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_add,
    try_multiply,
    when,
)

from opstally.functions.dates import DayRange
from opstally.functions.numbers import ratio
from opstally.operators.experiments.conversion import (
    filter_compared_arms,
    is_control,
    is_success,
)
from opstally.operators.experiments.statistics import ALPHA, require_probability

ABSOLUTE, RELATIVE = "absolute", "relative"

# Length of the lookback window used to measure monthly traffic.
DAYS_PER_MONTH = 30

# Floating-point tolerance for target rates slightly above 1.
_ROUNDING_NOISE = 1e-15


@dataclass(frozen=True)
class Design:
    """Power analysis grid of effect kinds, minimum detectable effects and allocation ratios.

    An absolute effect is added to the baseline rate; a relative effect is a fraction of it. The
    allocation ratio is the size of group B divided by the size of group A.
    """

    min_effects: Sequence[float]
    ratios: Sequence[float] = (1,)
    kinds: Sequence[str] = (ABSOLUTE, RELATIVE)
    alpha: float = ALPHA
    power: float = 0.8

    def __post_init__(self) -> None:
        require_probability("alpha", self.alpha)
        require_probability("power", self.power)
        if self.power <= self.alpha:
            raise ValueError(
                "power must exceed alpha, which a test reaches without any visitors"
            )
        if not (self.min_effects and self.ratios and self.kinds):
            raise ValueError(
                "give at least one effect, one ratio and one kind of effect"
            )
        if not all(group_ratio > 0 for group_ratio in self.ratios):
            raise ValueError(f"ratios must be positive, unlike {self.ratios}")
        if not set(self.kinds) <= {ABSOLUTE, RELATIVE}:
            raise ValueError(
                f"effects are {ABSOLUTE} or {RELATIVE}, unlike {self.kinds}"
            )

    def detectable_shift(self) -> float:
        """Return the true effect, in standard errors, required to reach the target power.

        Counts rejections in both tails, whereas the usual sum of two quantiles ignores the opposite
        tail. That sum serves as the upper bound of a bisection search for the exact value.
        """
        normal = NormalDist()
        z_critical = -normal.inv_cdf(self.alpha / 2)
        low = 0.0
        high = z_critical + normal.inv_cdf(self.power)
        while low < (shift := (low + high) / 2) < high:
            if (
                normal.cdf(shift - z_critical) + normal.cdf(-shift - z_critical)
                < self.power
            ):
                low = shift
            else:
                high = shift
        return high


def compute_baseline_rates(events: DataFrame, segment: str) -> DataFrame:
    """Return the distinct visitor count and booking conversion rate per ``segment``."""
    return (
        events.filter(col(segment).isNotNull() & col("visitor_id").isNotNull())
        .groupBy(segment, "visitor_id")
        .agg(bool_or(is_success()).alias("booked"))
        .groupBy(segment)
        .agg(
            count("*").alias("visitors"),
            ratio(count_if("booked"), count("*")).alias("baseline_rate"),
        )
    )


def with_group_sizes(baselines: DataFrame, design: Design) -> DataFrame:
    """Compute sample sizes from Cohen's h, with one row per baseline and design combination.

    The size of group A is truncated for absolute effects and rounded half to even for relative
    effects. Sizes are null if the target rate is outside [0, 1] or equals ``baseline_rate``.
    """
    grid = dict.fromkeys(product(design.kinds, design.min_effects, design.ratios))
    scenarios = [
        struct(
            lit(kind).alias("effect_kind"),
            lit(float(effect)).alias("min_effect"),
            lit(group_ratio).alias("ratio"),
        )
        for kind, effect, group_ratio in grid
    ]
    is_absolute = col("effect_kind") == ABSOLUTE
    baseline = col("baseline_rate")
    effect = col("min_effect")
    size = col("exact_size")
    target = when(is_absolute, baseline + effect).otherwise(baseline * (1 + effect))
    target = when(target.between(0, 1 + _ROUNDING_NOISE), least(target, lit(1.0)))
    cohens_h = 2 * asin(sqrt(target)) - 2 * asin(sqrt(baseline))
    exact_size = ratio(lit(design.detectable_shift()), cohens_h) ** 2 * (
        1 + 1 / col("ratio")
    )
    return (
        baselines.select("*", inline(array(*scenarios)))
        .withColumn("exact_size", exact_size)
        .withColumn(
            "group_a", when(is_absolute, size).otherwise(rint(size)).try_cast("bigint")
        )
        .withColumn("group_b", try_multiply("group_a", "ratio"))
        .withColumn("total_size", try_add("group_a", "group_b"))
    )


def with_duration(sample_sizes: DataFrame) -> DataFrame:
    """Add ``duration_days``, the time to reach ``total_size`` at ``month_size`` visitors a month."""
    days = ratio(col("total_size") * float(DAYS_PER_MONTH), col("month_size"))
    return sample_sizes.withColumn("duration_days", rint(days).try_cast("bigint"))


def compute_monthly_traffic(
    events: DataFrame, segment: str, run_date: date
) -> DataFrame:
    """Return each segment's visitor count and conversion rate for the month before ``run_date``."""
    recent_events = events.filter(
        DayRange.before(run_date, DAYS_PER_MONTH).contains("event_date")
    )
    return compute_baseline_rates(recent_events, segment).withColumnRenamed(
        "visitors", "month_size"
    )


def plan_tests(
    events: DataFrame, segment: str, run_date: date, design: Design
) -> DataFrame:
    """Estimate sample sizes and durations per ``segment`` from the month before ``run_date``."""
    return with_duration(
        with_group_sizes(compute_monthly_traffic(events, segment, run_date), design)
    )


def compute_sample_size_progress(events: DataFrame, design: Design) -> DataFrame:
    """Find the date both arms reached their sample size, per experiment and design combination.

    Visitors count towards an arm from their first event in it. The baseline rate comes from the
    control arm.
    """
    daily_enrollments = (
        filter_compared_arms(events)
        .filter(col("visitor_id").isNotNull())
        .groupBy("experiment", "arm", "visitor_id")
        .agg(F.min("event_date").alias("day"), bool_or(is_success()).alias("booked"))
        .groupBy("experiment", "day")
        .agg(
            count_if(is_control()).alias("a"),
            count_if(~is_control()).alias("b"),
            count_if(is_control() & col("booked")).alias("booked"),
        )
    )
    window = Window.partitionBy("experiment")
    cumulative_enrollments = daily_enrollments.select(
        "experiment",
        "day",
        F.sum("a").over(window.orderBy("day")).alias("visitors_a"),
        F.sum("b").over(window.orderBy("day")).alias("visitors_b"),
        ratio(F.sum("booked").over(window), F.sum("a").over(window)).alias(
            "baseline_rate"
        ),
    )
    is_size_reached = (col("visitors_a") >= col("group_a")) & (
        col("visitors_b") >= col("group_b")
    )
    summary_columns = (
        "visitors_a",
        "visitors_b",
        "baseline_rate",
        "group_a",
        "group_b",
    )
    return (
        with_group_sizes(cumulative_enrollments, design)
        .groupBy("experiment", "effect_kind", "min_effect", "ratio")
        .agg(
            *(F.max(name).alias(name) for name in summary_columns),
            F.min(when(is_size_reached, col("day"))).alias("reached_on"),
        )
    )
