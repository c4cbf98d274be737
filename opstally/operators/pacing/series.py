"""Revenue time series and detection of settled (fully loaded) rows."""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    dayofmonth,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    raise_error,
    struct,
    to_json,
    unix_date,
    weekday,
    when,
)

from opstally.functions.numbers import mean_amount

METRICS = ("total", "reputation")
SERIES = ("market_id", "metric")

# The feed is considered stalled if the latest value is below the series mean divided by this.
STALL_DIVISOR = 50

# Half-life of the exponential weights used to compute a series' level.
LEVEL_HALF_LIFE_DAYS = 120

# A report's sorts and aggregations together use up to 1 KB of memory per feed row.
FEED_ROWS_PER_TASK = 250_000


def in_month(month: date) -> Column:
    return (col("cal_year") == month.year) & (col("cal_month") == month.month)


def settled_value(column: str) -> Column:
    return when(col("is_settled"), col(column))


def mask_future_values(revenue: DataFrame, as_of_date: date) -> DataFrame:
    """Set metric values after ``as_of_date`` to null, keeping the rows."""
    value_cols = [*METRICS, *(f"cum_{metric}" for metric in METRICS)]
    is_known = col("revenue_date") <= as_of_date
    return revenue.withColumns({name: when(is_known, col(name)) for name in value_cols})


def _unpivot(revenue: DataFrame, **column_patterns: str) -> DataFrame:
    """Unpivot to one row per metric, with an output column for each source column name pattern."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *(
                col(pattern.format(metric)).alias(name)
                for name, pattern in column_patterns.items()
            ),
        )
        for metric in METRICS
    ]
    return revenue.select(
        "market_id",
        "revenue_date",
        "cal_year",
        "cal_month",
        col("new_work_day_num").alias("work_day"),
        weekday("revenue_date").alias("day_of_week"),
        "days_before_month_end",
        "days_in_data",
        inline(array(*metric_structs)),
    )


def to_series(revenue: DataFrame) -> DataFrame:
    """Unpivot the daily and cumulative columns into one series per market and metric."""
    return _unpivot(revenue, daily_value="{}", cum_value="cum_{}")


def is_settled(
    value_col: str, keys: Sequence[str], stall_divisor: int = STALL_DIVISOR
) -> Column:
    """Return a window expression that is true where ``value_col`` is non-null and final.

    The latest value of a series is always incomplete. If it is very small relative to the
    historical mean, the load has only just started and the previous value is also unsettled.
    Duplicate dates within a series raise an error, since the latest row would be ambiguous.
    """
    day = col("revenue_date")
    desc_window = Window.partitionBy(*keys).orderBy(day.desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest = first(value_col, ignorenulls=True).over(full_window)
    is_stalled = latest * (count(value_col).over(full_window) * stall_divisor) < F.sum(
        value_col
    ).over(full_window)
    recency_rank = count(value_col).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    settled = col(value_col).isNotNull() & (
        (recency_rank > 2) | ((recency_rank == 2) & ~is_stalled)
    )

    key_json = to_json(struct(*keys, day))
    duplicate_error = raise_error(
        concat(lit("the revenue feed has several rows for "), key_json)
    )
    return when(lag(day).over(desc_window) == day, duplicate_error).otherwise(settled)


def _level_stats(metric: str) -> Column:
    """Compute ``mean``, ``level`` and ``size`` of the settled values over a per-market window."""
    market_window = Window.partitionBy("market_id")
    day = unix_date("revenue_date")
    settled = col(f"{metric}_settled")
    value = when(settled, col(metric).cast("double"))
    settled_day = when(settled, day)
    # Clamp the exponent so that extreme dates still get finite weights.
    half_lives = greatest(least(day / LEVEL_HALF_LIFE_DAYS, lit(900)), lit(-900))
    weight = when(settled, F.pow(2.0, half_lives))

    def weighted_mean(column: Column) -> Column:
        return F.sum(column * weight).over(market_window) / F.sum(weight).over(
            market_window
        )

    mean = avg(value).over(market_window)
    mean_day = avg(settled_day).over(market_window)
    recency = least(
        (day - mean_day) / greatest(weighted_mean(day) - mean_day, lit(1.0)), lit(1.0)
    )
    level = mean + (weighted_mean(value) - mean) * recency
    mean_abs = avg(F.abs(value)).over(market_window)
    return struct(mean.alias("mean"), level.alias("level"), mean_abs.alias("size"))


def _repartition_by_market(revenue: DataFrame) -> DataFrame:
    """Repartition a large feed by market, deriving the partition count from its row count.

    All downstream per-series steps reuse this shuffle, so they run in the same task, each with its
    own copy of the rows. Spark would size that task by compressed bytes alone and never exceed
    ``spark.sql.shuffle.partitions`` tasks. A small feed is returned unchanged.
    """
    spark = revenue.sparkSession
    target_partitions = math.ceil(revenue.count() / FEED_ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if target_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return revenue
    return revenue.repartition(target_partitions, "market_id")


def _build_marked_series(
    revenue: DataFrame, settled_fn: Callable[[str], Column], with_level: bool
) -> DataFrame:
    """Flag settled values and unpivot. The windows run first, so each market is sorted only once."""
    column_patterns = {
        "daily_value": "{}",
        "cum_value": "cum_{}",
        "is_settled": "{}_settled",
    }
    revenue = _repartition_by_market(revenue)
    revenue = revenue.withColumns(
        {f"{metric}_settled": settled_fn(metric) for metric in METRICS}
    )
    if not with_level:
        return _unpivot(revenue, **column_patterns)

    level_cols = {f"{metric}_levels": _level_stats(metric) for metric in METRICS}
    level_patterns = {name: f"{{}}_levels.{name}" for name in ("mean", "level", "size")}
    return _unpivot(
        revenue.withColumns(level_cols), **column_patterns, **level_patterns
    )


def to_marked_series(
    revenue: DataFrame, stall_divisor: int = STALL_DIVISOR, with_level: bool = False
) -> DataFrame:
    """Unpivot like :func:`to_series`, adding ``is_settled`` and optional level statistics.

    ``mean`` is the mean of the settled values and ``size`` is their mean absolute value, which
    refunds cannot offset. ``level`` tracks the market's trend: it equals the mean at the midpoint
    of the history and moves linearly to an exponentially weighted mean. All three are null if the
    series has no settled values.
    """
    return _build_marked_series(
        revenue,
        lambda metric: is_settled(metric, ["market_id"], stall_divisor),
        with_level,
    )


def to_series_known_before(revenue: DataFrame, cutoff_date: date) -> DataFrame:
    """Build series with level statistics, marking only values before ``cutoff_date`` as settled."""
    is_before_cutoff = col("revenue_date") < cutoff_date
    return _build_marked_series(
        revenue, lambda metric: is_before_cutoff & isnotnull(metric), with_level=True
    )


def filter_report_rows(marked_series: DataFrame, month: date) -> DataFrame:
    """Filter the history to the rows needed for a report on ``month``.

    Keeps the same calendar month of every year, plus the unsettled rows. Every series has at least
    one unsettled row, so no series is dropped.
    """
    return marked_series.filter((col("cal_month") == month.month) | ~col("is_settled"))


def compute_cutoffs(marked_series: DataFrame, month: date) -> DataFrame:
    """Return each series' last settled day in ``month`` and its count of unsettled values."""
    is_settled_in_month = col("is_settled") & in_month(month)
    last_date = F.max(when(is_settled_in_month, col("revenue_date")))
    is_trimmed = ~col("is_settled") & col("daily_value").isNotNull()
    return marked_series.groupBy(*SERIES).agg(
        last_date.alias("last_date"),
        dayofmonth(last_date).alias("last_day"),
        F.max(when(is_settled_in_month, col("work_day"))).alias("last_work_day"),
        count_if(is_trimmed).cast("int").alias("rows_trimmed"),
    )


def pivot_years(revenue: DataFrame, metric: str, years: Sequence[int]) -> DataFrame:
    """Pivot daily values by market, month and workday into one column per year, e.g. ``y2024``.

    Rows that share a workday are averaged.
    """
    value, cal_year = col(metric), col("cal_year")
    return (
        revenue.filter(value.isNotNull() & cal_year.isin(*years))
        .groupBy("market_id", "cal_month", col("new_work_day_num").alias("work_day"))
        .agg(
            *(
                mean_amount(when(cal_year == year, value)).alias(f"y{year}")
                for year in years
            )
        )
    )
