"""Month-end revenue projection for a month in progress."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from opstally.functions.numbers import zero_if_null, ratio
from opstally.operators.pacing.series import SERIES, in_month, settled_value


def predict_weekday_means(
    series: DataFrame, marked_series: DataFrame, month: date
) -> DataFrame:
    """Predict each day of ``month`` as the mean of the settled values for its day of the week.

    ``marked_series`` only needs that month's rows and the unsettled rows. The unsettled rows are
    subtracted from the sums over the unmarked ``series`` to avoid sorting the full history again.
    """
    weekday_keys = [*SERIES, "day_of_week"]

    def to_signed_amounts(df: DataFrame, sign: int) -> DataFrame:
        value = col("daily_value")
        return df.filter(value.isNotNull()).select(
            *weekday_keys,
            (value if sign > 0 else -value).alias("amount"),
            lit(sign).alias("days")
        )

    weekday_means = (
        to_signed_amounts(series, 1)
        .unionByName(to_signed_amounts(marked_series.filter(~col("is_settled")), -1))
        .groupBy(weekday_keys)
        .agg(ratio(F.sum("amount"), F.sum("days")).alias("weekday_mean"))
    )
    month_rows = marked_series.filter(in_month(month)).join(
        weekday_means, weekday_keys, "left"
    )
    return month_rows.select(
        *SERIES, "revenue_date", zero_if_null("weekday_mean").alias("prediction")
    )


def project_to_month_end(
    marked_series: DataFrame, predictions: DataFrame, month: date
) -> DataFrame:
    """Project ``predict_total_sum`` per series and workday from the month's last settled total.

    ``predictions`` has one ``prediction`` per series and ``revenue_date``, from any model. Missing
    predictions count as zero. A series with no settled total in the month starts from zero.
    """
    day_keys = [*SERIES, "revenue_date"]
    series_window = Window.partitionBy(*SERIES)
    settled_total = settled_value("cum_value").cast("double")
    anchor = when(
        settled_total.isNotNull(), struct("revenue_date", settled_total.alias("total"))
    )
    anchor_date = col("anchor.revenue_date")
    is_predicted = ~col("revenue_date").eqNullSafe(anchor_date)
    workday_totals = (
        marked_series.filter(in_month(month))
        .select(
            *day_keys, "work_day", F.max(anchor).over(series_window).alias("anchor")
        )
        .filter(anchor_date.isNull() | (col("revenue_date") >= anchor_date))
        .join(predictions.select(*day_keys, "prediction"), day_keys, "left")
        .groupBy(*SERIES, "work_day")
        .agg(
            zero_if_null(F.max("anchor.total")).alias("start"),
            zero_if_null(F.sum(when(is_predicted, col("prediction")))).alias("added"),
        )
    )
    cumulative_prediction = F.sum("added").over(series_window.orderBy("work_day"))
    return workday_totals.select(
        *SERIES,
        "work_day",
        (col("start") + cumulative_prediction).alias("predict_total_sum")
    )


def with_projection(comparison: DataFrame, projection: DataFrame) -> DataFrame:
    """Full outer join the comparison and the projection on series and workday."""
    return comparison.join(projection, [*SERIES, "work_day"], "full")
