"""One-line summaries of each series for stakeholder reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    format_string,
    initcap,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from opstally.functions.labels import format_millions, format_signed
from opstally.operators.pacing.series import SERIES

# Forecasts based on fewer settled workdays than this are too unreliable to display.
MIN_FORECAST_WORK_DAYS = 5


def _latest_non_null(column: str) -> Column:
    return max_by(column, when(col(column).isNotNull(), col("work_day")))


def build_headlines(
    pacing: DataFrame, cutoffs: DataFrame, month_work_days: int | None
) -> DataFrame:
    """Add the best-year deviation, peak total and final forecast to each series' cutoff row.

    ``pacing`` is the best-year comparison including its projection. The forecast line is hidden
    once the whole month is settled.
    """
    total = col("current_total")
    work_day = col("work_day")
    peak_sort_key = when(total.isNotNull(), struct(total, -work_day))
    summary = pacing.groupBy(*SERIES).agg(
        format_signed(_latest_non_null("cumsum_diff")).alias("headline"),
        F.max(total).alias("peak_total"),
        max_by(work_day, peak_sort_key).alias("peak_work_day"),
        _latest_non_null("predict_total_sum").alias("final_forecast"),
    )
    has_enough_data = col("last_work_day") >= MIN_FORECAST_WORK_DAYS
    is_month_open = col("last_work_day") < lit(month_work_days)
    formatted_peak = format_millions(col("peak_total"))
    return cutoffs.join(summary, list(SERIES), "left").select(
        *cutoffs.columns,
        "headline",
        "peak_total",
        "peak_work_day",
        concat(formatted_peak, lit(" ("), "headline", lit("%)")).alias("peak_label"),
        "final_forecast",
        when(has_enough_data, format_millions(col("final_forecast"))).alias(
            "forecast_label"
        ),
        coalesce(has_enough_data & is_month_open, lit(False)).alias(
            "show_forecast_line"
        ),
    )


def with_caption(summary: DataFrame) -> DataFrame:
    """Add a chart ``caption`` such as 'Total revenue for October from 1 to 22' to each cutoff."""
    caption = format_string(
        "%s revenue for %s from 1 to %d",
        initcap("metric"),
        date_format("last_date", "MMMM"),
        "last_day",
    )
    return summary.withColumn("caption", when(isnotnull("last_date"), caption))
