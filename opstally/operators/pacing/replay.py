"""Point-in-time backtest of the month-end forecast for every past run date.

Running sums give the settled state of a series after each value, so all run dates share a single
scan and shuffle of the history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    make_date,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from opstally.functions.numbers import zero_if_null, percent_of, ratio
from opstally.operators.pacing.series import SERIES, STALL_DIVISOR

_REPORT_MONTH_KEYS = ["report_year", "report_month"]


def _with_settled_state(series: DataFrame) -> DataFrame:
    """Add ``settled`` as of each row's date: the cutoff date ``through`` and weekday ``means``."""
    value = F.col("daily_value")
    day = F.col("revenue_date")
    date_window = Window.partitionBy(*SERIES).orderBy(day)
    running_window, prior_window = (
        date_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    weekday_values = (
        when(F.col("day_of_week") == weekday, value) for weekday in range(7)
    )
    means = [
        ratio(F.sum(col).over(running_window), count(col).over(running_window))
        for col in weekday_values
    ]
    state = struct(day.alias("through"), array(*means).alias("means"))
    is_stalled = value * (count(value).over(running_window) * STALL_DIVISOR) < F.sum(
        value
    ).over(running_window)

    def get_previous_non_null(column: str) -> Column:
        return when(
            value.isNotNull(), last(column, ignorenulls=True).over(prior_window)
        )

    return (
        series.withColumns(
            {"own": when(value.isNotNull(), state), "stalled": is_stalled}
        )
        .withColumn("previous", get_previous_non_null("own"))
        .withColumn("before_previous", get_previous_non_null("previous"))
        .withColumn("settled", expr("if(stalled, before_previous, previous)"))
        .withColumn("settled", last("settled", ignorenulls=True).over(running_window))
    )


def _last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def _group_by_month(series: DataFrame) -> DataFrame:
    """Collect the daily rows of each series and month into a ``days`` array.

    ``around`` also includes the adjacent months, since a run date may fall outside its report month.
    """
    has_value = isnotnull("daily_value").alias("has_value")
    day_struct = struct(
        "revenue_date", "work_day", "day_of_week", has_value, "cum_value", "settled"
    )
    month_window = Window.partitionBy(*SERIES).orderBy(*_REPORT_MONTH_KEYS)
    adjacent_months = array(
        lag("days").over(month_window), "days", lead("days").over(month_window)
    )
    return (
        _with_settled_state(series)
        .withColumnsRenamed({"cal_year": "report_year", "cal_month": "report_month"})
        .groupBy(*SERIES, *_REPORT_MONTH_KEYS)
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .withColumn("around", flatten(array_compact(adjacent_months)))
    )


def _snapshot_as_of(run_date: Column) -> Column:
    latest_day = _last_element(
        F.filter("around", lambda day: day["revenue_date"] <= run_date)
    )
    return struct(run_date.alias("run_date"), latest_day["settled"].alias("settled"))


def _forecast_month_end(run: Column) -> Column:
    """Forecast the month as its last settled total plus the weekday mean of each later day."""

    def is_settled(day: Column) -> Column:
        return day["has_value"] & (day["revenue_date"] <= run["settled"]["through"])

    def accumulate_total(acc: Column, day: Column) -> Column:
        predicted_total = acc + zero_if_null(
            run["settled"]["means"][day["day_of_week"]]
        )
        return coalesce(
            when(is_settled(day), day["cum_value"].cast("double")), predicted_total
        )

    return struct(
        run["run_date"].alias("run_date"),
        array_max(F.filter("days", is_settled)["work_day"]).alias("last_work_day"),
        aggregate("days", lit(0.0), accumulate_total).alias("forecast"),
    )


def replay_forecasts(
    series: DataFrame, periods: DataFrame, last_run_date: date
) -> DataFrame:
    """Return the month-end ``forecast`` and ``actual`` per series and run date in ``periods``.

    ``actual`` is the month's latest cumulative value; it is null while the month is still open.
    """
    runs = periods.filter(F.col("should_run") & (F.col("run_date") <= last_run_date))
    # Small enough to broadcast: one row per calendar month.
    runs = broadcast(
        runs.groupBy(_REPORT_MONTH_KEYS).agg(
            collect_list("run_date").alias("run_dates")
        )
    )
    is_closed = make_date(*_REPORT_MONTH_KEYS, lit(1)) < last_run_date.replace(day=1)
    return (
        _group_by_month(series)
        .join(runs, _REPORT_MONTH_KEYS)
        .withColumn(
            "actual", when(is_closed, _last_element(array_compact("days.cum_value")))
        )
        .withColumn(
            "forecasts",
            transform(transform("run_dates", _snapshot_as_of), _forecast_month_end),
        )
        .select(*SERIES, *_REPORT_MONTH_KEYS, "actual", inline_outer("forecasts"))
        .select(
            *SERIES,
            "run_date",
            *_REPORT_MONTH_KEYS,
            "last_work_day",
            "forecast",
            "actual"
        )
        .withColumn("percent_of_actual", percent_of(F.col("forecast"), F.col("actual")))
    )
