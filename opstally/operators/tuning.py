"""Hyperparameter tuning by backtesting month-end forecasts on past months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    isnotnull,
    lit,
    row_number,
    when,
)

from opstally.concurrency import map_concurrently
from opstally.functions.numbers import percent_of
from opstally.operators import forecast
from opstally.operators.forecast import ModelSettings
from opstally.operators.pacing.series import SERIES, in_month, to_series_known_before
from opstally.operators.reshape import union_by_name
from opstally.scratch import materialize

CANDIDATE_SETTINGS = (
    ModelSettings(trees=20, depth=6),
    ModelSettings(trees=20, depth=10),
    ModelSettings(trees=10, depth=4, learning_rate=0.3),
)

# Backtests forecast as of the start of this day of the month, when about five workdays are known.
FORECAST_DAY = 8


def months_before(month: date, count: int) -> list[date]:
    """Return the ``count`` months that precede ``month``, oldest first."""
    month_index = month.year * 12 + month.month - 1
    return [
        date(i // 12, i % 12 + 1, 1) for i in range(month_index - count, month_index)
    ]


def _compute_month_end_errors(
    revenue: DataFrame, month: date, candidates: Sequence[ModelSettings]
) -> DataFrame:
    """Compute the month's revenue and absolute model and baseline errors per series and candidate."""
    series = to_series_known_before(revenue, month.replace(day=FORECAST_DAY))
    series = materialize(series, "leveled")
    training_examples = forecast.build_training_examples(series)
    days = forecast.distinct_days(series.filter(in_month(month)))

    def fit_and_predict(candidate_index: int) -> DataFrame:
        pipeline = candidates[candidate_index].pipeline()
        models = {
            metric: pipeline.fit(train_df)
            for metric, train_df in training_examples.items()
        }
        return forecast.predict_day_factors(days, models).withColumn(
            "candidate", lit(candidate_index)
        )

    factors = union_by_name(
        *map_concurrently(revenue.sparkSession, fit_and_predict, range(len(candidates)))
    )
    eval_df = series.filter(
        in_month(month) & isnotnull("daily_value") & isnotnull("level")
    )
    actual = col("daily_value")
    is_holdout = ~col("is_settled")
    return (
        forecast.predict(eval_df, factors)
        .filter(isnotnull("candidate"))
        .groupBy(*SERIES, "candidate")
        .agg(
            F.abs(F.sum(actual)).alias("revenue"),
            F.abs(F.sum(when(is_holdout, col("prediction") - actual))).alias(
                "model_miss"
            ),
            F.abs(F.sum(when(is_holdout, col("mean") - actual))).alias("baseline_miss"),
        )
    )


def rank_settings(
    revenue: DataFrame,
    months: Sequence[date],
    candidates: Sequence[ModelSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Return the month-end error per metric and candidate, flagging the lowest with ``is_best``.

    Each month's models are trained only on data before its forecast day. The error is the sum of
    the absolute errors in each series' monthly total, as a percentage of revenue (WAPE).
    """
    if not months or not candidates:
        raise ValueError("tuning needs at least one month and one candidate")
    monthly_errors = map_concurrently(
        revenue.sparkSession,
        lambda month: _compute_month_end_errors(revenue, month, candidates),
        months,
    )
    candidate_errors = (
        union_by_name(*monthly_errors)
        .groupBy("metric", "candidate")
        .agg(
            F.count("*").alias("series_months"),
            percent_of(F.sum("baseline_miss"), F.sum("revenue")).alias(
                "baseline_error_percent"
            ),
            percent_of(F.sum("model_miss"), F.sum("revenue")).alias("error_percent"),
        )
    )
    rank_window = Window.partitionBy("metric").orderBy(
        asc_nulls_last("error_percent"), "candidate"
    )
    return candidate_errors.withColumns(
        {
            "settings": get(
                lit([str(settings) for settings in candidates]), "candidate"
            ),
            "is_best": row_number().over(rank_window) == 1,
        }
    )
