"""Jobs that publish the daily revenue pacing report and replay its past forecasts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from opstally.operators import forecast
from opstally.operators.pacing.budget import get_series_budgets, with_budget_attainment
from opstally.operators.pacing.comparison import compare_with_best_year
from opstally.operators.pacing.feed import extend_feed
from opstally.operators.pacing.headline import build_headlines, with_caption
from opstally.operators.pacing.periods import (
    get_reporting_period,
    build_reporting_periods,
)
from opstally.operators.pacing.projection import project_to_month_end, with_projection
from opstally.operators.pacing.replay import replay_forecasts
from opstally.operators.pacing.series import (
    compute_cutoffs,
    in_month,
    mask_future_values,
    filter_report_rows,
    to_series,
)
from opstally.plans.forecast import prepare_series_and_models
from opstally.scratch import materialize, scratch_scope
from opstally.sources.stored import publish_run, stored_table_like
from opstally.sources.tables import Source, literal_table, read_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    market_id bigint, metric string, work_day int, best_year int, day_diff double,
    best_year_total double, is_filled boolean, current_total double, cumsum_diff double,
    best_year_line_percent double, current_year_percent_of_budget double, predict_total_sum double,
    predict_percent_of_budget double"""


def _select_chart_columns(pacing: DataFrame) -> DataFrame:
    """Select the chart columns. The best year's line ends on that year's last workday."""
    best_year_line = when(~col("is_filled"), col("best_year_percent_of_budget"))
    chart = pacing.withColumn("best_year_line_percent", best_year_line)
    return chart.select(StructType.fromDDL(REPORT_SCHEMA).names)


def _publish_report(
    revenue: DataFrame, source: Source, output_dir: str, model_dir: str, run_date: date
) -> DataFrame:
    spark = revenue.sparkSession
    period = get_reporting_period(read_table(spark, source, "work_calendar"), run_date)
    if not period.should_run:
        log.info("%s is not a workday, so no report is published", run_date)
        return literal_table(spark, [], REPORT_SCHEMA)
    month = period.month
    budgets = get_series_budgets(read_table(spark, source, "revenue_budget"))

    with scratch_scope(spark):
        series, models = prepare_series_and_models(
            mask_future_values(revenue, run_date), model_dir
        )
        report_rows = materialize(filter_report_rows(series, month), "report-rows")
        month_series = report_rows.filter(in_month(month))
        factors = forecast.predict_day_factors(
            forecast.distinct_days(month_series), models
        )
        predictions = forecast.predict(month_series, factors)
        pacing = with_projection(
            compare_with_best_year(report_rows, month),
            project_to_month_end(report_rows, predictions, month),
        )
        chart = _select_chart_columns(with_budget_attainment(pacing, budgets, month))
        report = publish_run(chart, f"{output_dir}/pacing_report", run_date)
        summary = with_caption(
            build_headlines(
                report, compute_cutoffs(report_rows, month), period.month_work_days
            )
        )
        publish_run(
            summary.withColumn("report_month", lit(month)),
            f"{output_dir}/pacing_headlines",
            run_date,
        )
    return report


def run_pacing_report(
    spark: SparkSession, source: Source, output_dir: str, model_dir: str, run_date: date
) -> DataFrame:
    """Publish ``pacing_report`` and ``pacing_headlines`` to ``output_dir`` for the run date.

    Returns the report; on a non-working day it is empty and nothing is published. Values dated
    after the run date are ignored. Models missing from ``model_dir`` are trained first. A feed with
    duplicate rows for a market and date is rejected.
    """
    revenue = read_table(spark, source, "daily_revenue")
    return _publish_report(revenue, source, output_dir, model_dir, run_date)


def _overwrite_table(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    table = stored_table_like(df, path, partition_by)
    table.replace(df, table.partitions())
    return table.read()


def run_pacing_from_payments(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    run_date: date,
    cutover_date: date,
) -> DataFrame:
    """Like :func:`run_pacing_report`, but extend finance's revenue history with raw payments.

    The feed is rebuilt in ``<output_dir>/revenue_feed`` on every run to pick up late-arriving
    payments. It uses separate models, stored in ``<output_dir>/feed_models``.
    """
    table_names = "daily_revenue", "billing_transactions", "work_calendar"
    feed = extend_feed(
        *(read_table(spark, source, name) for name in table_names),
        cutover_date,
        run_date,
    )
    stored_feed = _overwrite_table(feed, f"{output_dir}/revenue_feed", "cal_year")
    return _publish_report(
        stored_feed, source, output_dir, f"{output_dir}/feed_models", run_date
    )


def run_forecast_replay(
    spark: SparkSession, source: Source, output_dir: str, last_run_date: date
) -> DataFrame:
    """Replay the forecast for every run date so far and write ``<output_dir>/forecast_replay``."""
    series = to_series(read_table(spark, source, "daily_revenue"))
    periods = build_reporting_periods(read_table(spark, source, "work_calendar"))
    forecasts = replay_forecasts(series, periods, last_run_date)
    return _overwrite_table(forecasts, f"{output_dir}/forecast_replay", "report_year")
