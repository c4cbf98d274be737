"""Company-wide revenue pacing, aggregated across all markets."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, struct, when

from opstally.functions.numbers import percent_change, percent_of
from opstally.operators.pacing.comparison import select_current_and_best_rows
from opstally.operators.pacing.series import in_month, is_settled

_METRIC_MONTH_KEYS = ["metric", "cal_year", "cal_month"]


def _aggregate_company_workdays(series: DataFrame) -> DataFrame:
    """Return settled month-to-date totals per metric and workday.

    Markets may assign different workday numbers to the same date, so per-workday subtotals are kept
    while settlement is evaluated on the date's total. After the first aggregation, the row count
    scales only with the number of dates.
    """
    daily_totals = (
        series.filter(col("daily_value").isNotNull())
        .groupBy(*_METRIC_MONTH_KEYS, "revenue_date", "work_day")
        .agg(F.sum("daily_value").alias("part"))
        .groupBy(*_METRIC_MONTH_KEYS, "revenue_date")
        .agg(
            F.sum("part").cast("decimal(28,2)").alias("daily_value"),
            collect_list(struct("work_day", "part")).alias("parts"),
        )
    )
    running_total = F.sum("part").over(
        Window.partitionBy(_METRIC_MONTH_KEYS).orderBy("work_day")
    )
    return (
        daily_totals.withColumn("is_settled", is_settled("daily_value", ["metric"]))
        .filter("is_settled")
        .select(*_METRIC_MONTH_KEYS, "is_settled", inline("parts"))
        .groupBy(*_METRIC_MONTH_KEYS, "is_settled", "work_day")
        .agg(F.sum("part").alias("part"))
        .withColumn("cum_value", running_total.cast("decimal(28,2)"))
    )


def compute_company_pacing(
    series: DataFrame, budgets: DataFrame, month: date
) -> DataFrame:
    """Compare company-wide month-to-date revenue with the best prior year and the total budget."""
    is_current = col("cal_year") == month.year
    best_total = col("best_year_total")
    current_total = col("current_total")
    total_budgets = (
        budgets.filter(in_month(month))
        .groupBy("metric")
        .agg(F.sum("budget").alias("budget"))
    )
    return (
        select_current_and_best_rows(
            _aggregate_company_workdays(series), month, ["metric"]
        )
        .groupBy("metric", "work_day", "best_year")
        .agg(
            F.max(when(is_current, col("cum_value"))).alias("current_total"),
            F.max(when(~is_current, col("cum_value"))).alias("best_year_total"),
        )
        .withColumn(
            "best_year_total",
            coalesce(best_total, F.max(best_total).over(Window.partitionBy("metric"))),
        )
        .filter(current_total.isNotNull())
        .join(total_budgets, "metric", "left")
        .withColumn("cumsum_diff", percent_change(current_total, best_total))
        .withColumn("percent_of_budget", percent_of(current_total, col("budget")))
        .drop("budget")
    )
