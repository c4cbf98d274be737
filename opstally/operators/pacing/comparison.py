"""Compare a month, by workday, with the same month of the best prior year.

The best year has the highest peak month-to-date revenue. Ties go to the earliest year.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from opstally.functions.numbers import mean_amount, percent_change, round_half_even
from opstally.operators.pacing.series import SERIES, settled_value


def value_at_peak(value: Column, peak: Column) -> Column:
    """Aggregate to the ``value`` at the highest non-null ``peak``; ties go to the earliest year."""
    return max_by(value, when(peak.isNotNull(), struct(peak, -col("cal_year"))))


def _percent_deviation(current_column: str, best_column: str) -> Column:
    return round_half_even(percent_change(col(current_column), col(best_column)), 2)


def find_best_prior_years(series: DataFrame, year: int) -> DataFrame:
    """Return the best year before ``year``, its peak and row count per series and calendar month."""
    peaks = (
        series.filter(col("is_settled") & (col("cal_year") < year))
        .groupBy(*SERIES, "cal_month", "cal_year")
        .agg(F.max("cum_value").alias("peak"), count("*").alias("best_year_rows"))
        .filter(col("peak").isNotNull())
    )
    candidate = struct(col("cal_year").alias("best_year"), "peak", "best_year_rows")
    return (
        peaks.groupBy(*SERIES, "cal_month")
        .agg(value_at_peak(candidate, col("peak")).alias("best"))
        .select(*SERIES, "cal_month", "best.*")
    )


def select_current_and_best_rows(
    series: DataFrame, month: date, keys: Sequence[str]
) -> DataFrame:
    """Select rows for ``month`` and settled rows for its best prior year, adding ``best_year``."""
    year = col("cal_year")
    prior_total = when(year < month.year, settled_value("cum_value"))
    return (
        series.filter((col("cal_month") == month.month) & (year <= month.year))
        .withColumn(
            "best_year",
            value_at_peak(year, prior_total).over(Window.partitionBy(*keys)),
        )
        .filter((year == month.year) | ((year == col("best_year")) & col("is_settled")))
    )


def compare_with_best_year(series: DataFrame, month: date) -> DataFrame:
    """Compute daily and month-to-date percent deviation from the best year per series and workday.

    Only settled values are used, and rows that share a workday are averaged. Unsettled workdays in
    ``month`` still produce output rows; filter them out first to stop at the cutoff. Workdays
    missing from the best year are filled with its highest total and flagged with ``is_filled``.
    """
    is_current = col("cal_year") == month.year
    daily = settled_value("daily_value")
    cumulative = settled_value("cum_value")
    workday_values = (
        select_current_and_best_rows(series, month, SERIES)
        .groupBy(*SERIES, "work_day", "best_year")
        .agg(
            mean_amount(when(~is_current, daily)).alias("best_value"),
            mean_amount(when(is_current, daily)).alias("current_value"),
            mean_amount(when(~is_current, cumulative)).alias("best_year_total"),
            mean_amount(when(is_current, cumulative)).alias("current_total"),
        )
    )
    best_year_max = F.max("best_year_total").over(Window.partitionBy(*SERIES))
    return (
        workday_values.withColumn(
            "is_filled", col("best_year_total").isNull() & col("best_year").isNotNull()
        )
        .withColumn("best_year_total", coalesce("best_year_total", best_year_max))
        .withColumn("day_diff", _percent_deviation("current_value", "best_value"))
        .withColumn(
            "cumsum_diff", _percent_deviation("current_total", "best_year_total")
        )
    )


def compare_every_month(series: DataFrame) -> DataFrame:
    """Compare the month-to-date totals of every historical month with its best prior year.

    Each month is collapsed into one row holding a map of workday to total, so a single window over
    the years replaces a self-join.
    """
    monthly_totals = (
        series.filter(col("is_settled") & col("cum_value").isNotNull())
        .groupBy(*SERIES, "cal_month", "cal_year", "work_day")
        .agg(
            mean_amount(col("cum_value")).alias("total"),
            F.max("cum_value").alias("peak"),
        )
        .groupBy(*SERIES, "cal_month", "cal_year")
        .agg(
            map_from_entries(collect_list(struct("work_day", "total"))).alias("totals"),
            F.max("total").alias("highest"),
            F.max("peak").alias("peak"),
        )
    )
    prior_years_window = (
        Window.partitionBy(*SERIES, "cal_month")
        .orderBy("cal_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best_year = value_at_peak(
        struct("cal_year", "totals", "highest"), col("peak")
    ).over(prior_years_window)
    same_workday_total = try_element_at("best.totals", "work_day")
    return (
        monthly_totals.withColumn("best", best_year)
        .select("*", explode("totals").alias("work_day", "current_total"))
        .select(
            *SERIES,
            "cal_year",
            "cal_month",
            "work_day",
            "current_total",
            col("best.cal_year").alias("best_year"),
            coalesce(same_workday_total, "best.highest").alias("best_year_total"),
        )
        .withColumn(
            "cumsum_diff", _percent_deviation("current_total", "best_year_total")
        )
    )
