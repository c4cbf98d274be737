"""Streaming aggregation of payments into revenue per workday."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from opstally.operators.pacing.feed import aggregate_revenue_by_workday
from opstally.streaming.runner import RunningStream, start_upsert_stream


def start_daily_revenue_stream(
    payments: DataFrame,
    calendar: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Maintain payments and revenue per market, partitioned by ``workday`` (e.g. 2024-10-w17).

    There is no watermark, so arbitrarily late payments still update their workday. State grows by
    one row per market and workday, regardless of payment volume.
    """
    workday = format_string("%d-%02d-w%02d", "cal_year", "cal_month", "work_day")
    revenue = aggregate_revenue_by_workday(payments, calendar).withColumn(
        "workday", workday
    )
    return start_upsert_stream(revenue, ["market_id"], "workday", output_dir, interval)
