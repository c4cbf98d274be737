"""Compare revenue with monthly budgets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from opstally.functions.numbers import zero_if_null, percent_of, ratio, round_half_even
from opstally.operators.pacing.series import METRICS, SERIES, in_month, settled_value

_SERIES_MONTH_KEYS = [*SERIES, "cal_year", "cal_month"]

# Both today's and yesterday's values may be unsettled. A longer lag means the feed has stalled.
_MAX_WORK_DAYS_BEHIND = 1


def _percent_of_budget(column: str) -> Column:
    return round_half_even(percent_of(col(column), col("budget")), 1)


def get_series_budgets(budget_sheet: DataFrame) -> DataFrame:
    """Return one ``budget`` per series and month, keeping the highest of any duplicates."""
    market_month_keys = ["market_id", "cal_year", "cal_month"]
    return (
        budget_sheet.groupBy(market_month_keys)
        .agg(*(F.max(f"{metric}_budget").alias(metric) for metric in METRICS))
        .unpivot(market_month_keys, list(METRICS), "metric", "budget")
        .filter(col("budget").isNotNull())
    )


def with_budget_attainment(
    pacing: DataFrame, budgets: DataFrame, month: date
) -> DataFrame:
    """Add the best-year, current and projected totals as percentages of the month's budget."""
    month_budgets = budgets.filter(in_month(month)).select(*SERIES, "budget")
    return pacing.join(month_budgets, list(SERIES), "left").withColumns(
        {
            "best_year_percent_of_budget": _percent_of_budget("best_year_total"),
            "current_year_percent_of_budget": _percent_of_budget("current_total"),
            "predict_percent_of_budget": _percent_of_budget("predict_total_sum"),
        }
    )


def compute_budget_outlook(
    series: DataFrame,
    projection: DataFrame,
    budgets: DataFrame,
    month: date,
    work_days_elapsed: int,
    work_days_left: int,
) -> DataFrame:
    """Return the budget status and required run rate for each series budgeted for ``month``.

    ``needed_per_day`` is the shortfall divided by the calendar's remaining workdays. ``outlook`` is
    the first matching status of 'no_data' (no rows that month), 'met', 'stalled' (the latest
    settled total is stale), 'on_track' and 'at_risk'.
    """
    total = settled_value("cum_value")
    work_day = col("work_day")
    settled_date = when(total.isNotNull(), col("revenue_date"))
    actuals = (
        series.filter(in_month(month))
        .groupBy(*SERIES)
        .agg(
            zero_if_null(max_by(total, settled_date)).alias("earned"),
            (work_days_elapsed - zero_if_null(max_by(work_day, settled_date))).alias(
                "work_days_behind"
            ),
        )
    )
    final_forecasts = projection.groupBy(*SERIES).agg(
        max_by("predict_total_sum", work_day).alias("final_forecast")
    )
    shortfall = col("budget") - col("earned")
    is_stalled = col("work_days_behind") > _MAX_WORK_DAYS_BEHIND
    required_run_rate = when(
        (shortfall > 0) & ~is_stalled, ratio(shortfall, lit(work_days_left))
    )
    status = (
        when(shortfall.isNull(), "no_data")
        .when(shortfall <= 0, "met")
        .when(is_stalled, "stalled")
        .when(col("final_forecast") >= col("budget"), "on_track")
        .otherwise("at_risk")
    )
    return (
        budgets.filter(in_month(month))
        .select(*SERIES, "budget")
        .join(actuals, list(SERIES), "left")
        .join(final_forecasts, list(SERIES), "left")
        .withColumns(
            {"work_days_left": lit(work_days_left), "needed_per_day": required_run_rate}
        )
        .withColumn("outlook", status)
    )


def compute_closed_month_attainment(
    series: DataFrame, budgets: DataFrame, open_month: date
) -> DataFrame:
    """Return actual revenue and the date each budget was met, for months before ``open_month``.

    A budget counts as met on the first day the running total reaches it, even if refunds follow.
    """
    year = col("cal_year")
    month = col("cal_month")
    is_closed = (year < open_month.year) | (
        (year == open_month.year) & (month < open_month.month)
    )
    daily_actuals = series.filter(
        (col("revenue_date") < open_month) & col("daily_value").isNotNull()
    )
    running_total = F.sum("daily_value").over(
        Window.partitionBy(_SERIES_MONTH_KEYS).orderBy("revenue_date")
    )
    return (
        budgets.filter(is_closed)
        .join(daily_actuals, _SERIES_MONTH_KEYS, "left")
        .withColumn(
            "reached_on", when(running_total >= col("budget"), col("revenue_date"))
        )
        .groupBy(*_SERIES_MONTH_KEYS, "budget")
        .agg(
            F.sum("daily_value").alias("actual"),
            F.min("reached_on").alias("reached_on"),
        )
        .select(
            *_SERIES_MONTH_KEYS,
            "budget",
            "actual",
            _percent_of_budget("actual").alias("percent_of_budget"),
            "reached_on",
        )
    )
