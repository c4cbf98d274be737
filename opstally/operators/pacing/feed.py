"""Build the revenue feed from raw payments and validate delivered feeds."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from opstally.functions.dates import day_of
from opstally.functions.numbers import zero_if_null
from opstally.operators.pacing.series import METRICS, mask_future_values
from opstally.operators.payloads import with_amounts

_MONTH_KEYS = ["cal_year", "cal_month"]
_MARKET_MONTH_KEYS = ["market_id", *_MONTH_KEYS]
_SUM_TYPE = "decimal(28,2)"


def aggregate_revenue_by_workday(
    transactions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count and sum payments per market and workday; ``transactions`` may be a streaming DataFrame.

    Payments on a non-working day are attributed to the workday with the same workday number.
    """
    days = calendar.select(
        "cal_date", *_MONTH_KEYS, col("work_day_num").alias("work_day")
    )
    payments = transactions.filter(col("market_id").isNotNull()).join(
        days, day_of("paid_at") == col("cal_date")
    )
    return (
        with_amounts(payments)
        .groupBy(*_MARKET_MONTH_KEYS, "work_day")
        .agg(
            count("*").alias("payments"),
            F.sum(col("day_sum") + col("reputation_sum"))
            .cast(_SUM_TYPE)
            .alias("total"),
            F.sum("reputation_sum").cast(_SUM_TYPE).alias("reputation"),
        )
    )


def _select_workdays(calendar: DataFrame) -> DataFrame:
    days_per_workday = count("*").over(Window.partitionBy(*_MONTH_KEYS, "work_day_num"))
    return (
        calendar.withColumn("days_in_data", days_per_workday.cast("int"))
        .filter("work_day_flag")
        .select(
            *_MONTH_KEYS,
            col("cal_date").alias("revenue_date"),
            col("work_day_num").alias("new_work_day_num"),
            datediff(last_day("cal_date"), "cal_date").alias("days_before_month_end"),
            "days_in_data",
        )
    )


def build_feed(transactions: DataFrame, calendar: DataFrame, as_of: date) -> DataFrame:
    """Build a revenue feed covering every workday of each month in which a market has payments.

    Workdays without payments are zero-filled. Values after ``as_of`` are null.
    """
    workday_revenue = aggregate_revenue_by_workday(
        transactions, calendar.filter(col("cal_date") <= as_of)
    )
    totals_by_workday = map_from_entries(
        collect_list(struct("work_day", struct(*METRICS)))
    )
    market_months = workday_revenue.groupBy(_MARKET_MONTH_KEYS).agg(
        totals_by_workday.alias("paid")
    )

    has_started = col("revenue_date") <= as_of
    totals = try_element_at("paid", "new_work_day_num")
    mtd_window = Window.partitionBy(_MARKET_MONTH_KEYS).orderBy("revenue_date")
    daily_columns = {
        metric: when(has_started, zero_if_null(totals[metric])) for metric in METRICS
    }
    cumulative_columns = {
        f"cum_{metric}": when(has_started, F.sum(metric).over(mtd_window)).cast(
            _SUM_TYPE
        )
        for metric in METRICS
    }
    feed = (
        market_months.join(_select_workdays(calendar), _MONTH_KEYS)
        .withColumns(daily_columns)
        .drop("paid")
    )
    return feed.withColumns(cumulative_columns)


def extend_feed(
    history: DataFrame,
    transactions: DataFrame,
    calendar: DataFrame,
    cutover_date: date,
    as_of: date,
) -> DataFrame:
    """Union ``history`` before ``cutover_date`` with the payment-based feed from that date on."""
    month_start = lit(cutover_date.replace(day=1)).cast("timestamp_ntz")
    new_feed = build_feed(
        transactions.filter(col("paid_at") >= month_start), calendar, as_of
    )
    is_history = col("revenue_date") < cutover_date
    feed = (
        mask_future_values(history, as_of)
        .filter(is_history)
        .unionByName(new_feed.filter(~is_history))
    )
    return feed.withColumn("day_of_week", weekday("revenue_date"))


def validate_feed(
    revenue: DataFrame, calendar: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return one row per market, date and data quality issue, for dates before ``cutoff_date``.

    Each row is expanded to cover its own date and any gap before the market's next row.
    """
    day = col("revenue_date")
    next_day = lead(day).over(Window.partitionBy("market_id").orderBy(day))
    running_total = F.sum("total").over(
        Window.partitionBy(_MARKET_MONTH_KEYS).orderBy(day)
    )
    flagged_df = revenue.select(
        "market_id",
        day,
        coalesce(date_sub(next_day, 1), day).alias("gap_end"),
        col("total").isNull().alias("is_empty"),
        (col("cum_total") != zero_if_null(running_total)).alias("is_off"),
    ).filter(day < cutoff_date)

    covered_dates = sequence(day, least("gap_end", date_sub(lit(cutoff_date), 1)))
    has_row = col("cal_date") == day
    is_workday = col("work_day_flag").eqNullSafe(True)
    problems = array(
        when(~has_row & is_workday, "missing_workday"),
        when(has_row & ~is_workday, "not_a_workday"),
        when(has_row & col("is_empty"), "no_value"),
        when(has_row & col("is_off"), "cumulative_mismatch"),
    )
    return (
        flagged_df.withColumn("cal_date", explode(covered_dates))
        .join(calendar.select("cal_date", "work_day_flag"), "cal_date", "left")
        .withColumn("problem", explode(problems))
        .select("market_id", col("cal_date").alias("revenue_date"), "problem")
        .filter(col("problem").isNotNull())
    )
