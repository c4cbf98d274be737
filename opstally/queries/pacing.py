"""Reports on revenue pacing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.operators.pacing import (
    budget,
    comparison,
    feed,
    periods,
    projection,
    series,
)
from opstally.operators.pacing.company import compute_company_pacing
from opstally.operators.pacing.headline import build_headlines
from opstally.operators.pacing.series import SERIES
from opstally.plans.pacing import (
    run_forecast_replay,
    run_pacing_from_payments,
    run_pacing_report,
)
from opstally.queries import AS_OF, AS_OF_MONTH
from opstally.scratch import materialize, new_scratch_folder
from opstally.sources.tables import read_table

# Billing has complete payment data from this date onward.
CUTOVER_DATE = date(2024, 7, 1)


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.to_series(read_table(spark, data_dir, "daily_revenue"))


def _read_marked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.to_marked_series(read_table(spark, data_dir, "daily_revenue"))


def _read_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.get_series_budgets(read_table(spark, data_dir, "revenue_budget"))


def _build_rows_and_projection(
    spark: SparkSession, data_dir: str, month: date, run_date: date = date.max
) -> tuple[DataFrame, DataFrame]:
    """Return the report rows, flagged with ``is_settled``, and their weekday-mean projection."""
    revenue = series.mask_future_values(
        read_table(spark, data_dir, "daily_revenue"), run_date
    )
    report_rows = series.filter_report_rows(series.to_marked_series(revenue), month)
    report_rows = materialize(report_rows, "report-rows")
    predictions = projection.predict_weekday_means(
        series.to_series(revenue), report_rows, month
    )
    return report_rows, projection.project_to_month_end(report_rows, predictions, month)


def _compare_settled_rows(marked_series: DataFrame, month: date) -> DataFrame:
    return comparison.compare_with_best_year(marked_series.filter("is_settled"), month)


def revenue_pacing_report(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Compare each series' monthly revenue with its best prior year, budget and model forecast."""
    output_dir = new_scratch_folder(spark, "pacing")
    return run_pacing_report(
        spark, data_dir, output_dir, f"{output_dir}/models", run_date
    )


def payments_to_pacing_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = AS_OF,
    changeover: date = CUTOVER_DATE,
) -> DataFrame:
    """Build the pacing report from finance history, switching to raw payments at ``changeover``."""
    output_dir = new_scratch_folder(spark, "pacing")
    return run_pacing_from_payments(spark, data_dir, output_dir, run_date, changeover)


def month_end_forecast_replay(
    spark: SparkSession, data_dir: str, last_run_date: date = AS_OF
) -> DataFrame:
    """Replay the month-end forecast for each past run date and compare it with actual revenue."""
    return run_forecast_replay(
        spark, data_dir, new_scratch_folder(spark, "replay"), last_run_date
    )


def workday_series(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build revenue series with calendar features from raw payments."""
    transactions = read_table(spark, data_dir, "billing_transactions")
    revenue = feed.build_feed(
        transactions, read_table(spark, data_dir, "work_calendar"), as_of
    )
    return series.to_series(revenue).select(
        *SERIES,
        "revenue_date",
        "work_day",
        "day_of_week",
        "days_before_month_end",
        "days_in_data",
        "daily_value",
        "cum_value",
    )


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the revenue feed to one row per market, date and metric."""
    return _read_series(spark, data_dir).select(
        *SERIES, "revenue_date", "work_day", "day_of_week", "daily_value", "cum_value"
    )


def workday_year_pivot(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = range(AS_OF.year - 3, AS_OF.year + 1),
) -> DataFrame:
    """Pivot daily total revenue by year, with one row per market, calendar month and workday."""
    return series.pivot_years(
        read_table(spark, data_dir, "daily_revenue"), "total", years
    )


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month for each run date and whether the report should run."""
    return periods.build_reporting_periods(read_table(spark, data_dir, "work_calendar"))


def trim_unsettled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the settled (fully loaded) revenue rows."""
    settled = _read_marked_series(spark, data_dir).filter("is_settled")
    return settled.select(
        *SERIES, "revenue_date", "work_day", "daily_value", "cum_value"
    )


def data_cutoff(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Return the last settled day in ``month`` for each series."""
    return series.compute_cutoffs(_read_marked_series(spark, data_dir), month)


def best_prior_period(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Find the prior year with the highest revenue for each series and calendar month."""
    return comparison.find_best_prior_years(_read_marked_series(spark, data_dir), year)


def daily_deviation(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Compare each workday's revenue with the same workday of the best prior year."""
    return _compare_settled_rows(_read_marked_series(spark, data_dir), month).select(
        *SERIES, "work_day", "best_year", "best_value", "current_value", "day_diff"
    )


def cumulative_deviation(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Compare month-to-date revenue with the best prior year for each workday."""
    return _compare_settled_rows(_read_marked_series(spark, data_dir), month).select(
        *SERIES,
        "work_day",
        "best_year",
        "best_year_total",
        "current_total",
        "is_filled",
        "cumsum_diff",
    )


def forecast_to_month_end(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Project each series' running total to month end, using weekday means for remaining days."""
    _, projected = _build_rows_and_projection(spark, data_dir, month)
    return projected


def budget_attainment(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Return best-year, current-year and projected revenue as percentages of budget."""
    report_rows, projected = _build_rows_and_projection(spark, data_dir, month)
    pacing = projection.with_projection(
        _compare_settled_rows(report_rows, month), projected
    )
    return budget.with_budget_attainment(
        pacing, _read_budgets(spark, data_dir), month
    ).select(
        *SERIES,
        "work_day",
        "budget",
        "best_year_percent_of_budget",
        "current_year_percent_of_budget",
        "predict_percent_of_budget",
    )


def budget_outlook(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Report which series are projected to miss budget and the revenue they need per workday."""
    month = run_date.replace(day=1)
    calendar = read_table(spark, data_dir, "work_calendar")
    workday_counts = periods.count_elapsed_and_remaining_workdays(
        calendar, month, run_date
    )
    report_rows, projected = _build_rows_and_projection(
        spark, data_dir, month, run_date
    )
    return budget.compute_budget_outlook(
        report_rows, projected, _read_budgets(spark, data_dir), month, *workday_counts
    )


def pacing_headline(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Summarize each series in one row: best-year deviation, peak to date and final forecast."""
    period = periods.get_reporting_period(
        read_table(spark, data_dir, "work_calendar"), run_date
    )
    month = period.month
    report_rows, projected = _build_rows_and_projection(spark, data_dir, month)
    pacing = projection.with_projection(
        _compare_settled_rows(report_rows, month), projected
    )
    cutoffs = series.compute_cutoffs(report_rows, month).select(
        *SERIES, "last_work_day"
    )
    return build_headlines(pacing, cutoffs, period.month_work_days)


def pacing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every historical month with its best prior year."""
    return comparison.compare_every_month(_read_marked_series(spark, data_dir))


def company_pacing(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Compare revenue across all markets with the company's best prior year and total budget."""
    return compute_company_pacing(
        _read_series(spark, data_dir), _read_budgets(spark, data_dir), month
    )


def budget_history(
    spark: SparkSession, data_dir: str, month: date = AS_OF_MONTH
) -> DataFrame:
    """Report each series' attainment and the date it met budget for months before ``month``."""
    budgets = _read_budgets(spark, data_dir)
    return budget.compute_closed_month_attainment(
        _read_series(spark, data_dir), budgets, month
    )


def revenue_feed_check(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Check the feed for missing workdays, non-workday rows, nulls and running total mismatches."""
    revenue = read_table(spark, data_dir, "daily_revenue")
    return feed.validate_feed(
        revenue, read_table(spark, data_dir, "work_calendar"), run_date
    )
