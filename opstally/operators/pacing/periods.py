"""Reporting periods for pacing reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, date_format, when, year

from opstally.operators.pacing.series import in_month

# On these workdays the new month has no settled data yet, so the report covers the previous month.
CLOSING_WORK_DAYS = (1, 2)


@dataclass(frozen=True)
class ReportingPeriod:
    month: date
    month_work_days: int | None
    should_run: bool


def build_reporting_periods(calendar: DataFrame) -> DataFrame:
    """Return the report month, its workday count and a ``should_run`` flag for each date."""
    run_date = col("cal_date")
    is_closing_day = col("work_day_num").isin(*CLOSING_WORK_DAYS)
    report_date = when(is_closing_day, add_months(run_date, -1)).otherwise(run_date)
    runs = calendar.select(
        run_date.alias("run_date"),
        year(report_date).alias("report_year"),
        F.month(report_date).alias("report_month"),
        date_format(report_date, "MMMM").alias("month_name"),
        col("work_day_flag").alias("should_run"),
    )
    workday_counts = calendar.groupBy(
        col("cal_year").alias("report_year"), col("cal_month").alias("report_month")
    ).agg(F.max("work_day_num").alias("month_work_days"))
    return runs.join(workday_counts, ["report_year", "report_month"], "left").select(
        "run_date",
        "report_year",
        "report_month",
        "month_name",
        "month_work_days",
        "should_run",
    )


def get_reporting_period(calendar: DataFrame, run_date: date) -> ReportingPeriod:
    row = build_reporting_periods(calendar).filter(col("run_date") == run_date).first()
    if row is None:
        raise ValueError(f"the work calendar does not cover {run_date}")
    month = date(row.report_year, row.report_month, 1)
    return ReportingPeriod(month, row.month_work_days, row.should_run)


def count_elapsed_and_remaining_workdays(
    calendar: DataFrame, month: date, run_date: date
) -> tuple[int, int]:
    """Count the month's elapsed and remaining workdays. The run date counts as remaining."""
    is_elapsed = col("cal_date") < run_date
    workdays = calendar.filter(in_month(month) & col("work_day_flag"))
    return tuple(workdays.agg(count_if(is_elapsed), count_if(~is_elapsed)).first())
