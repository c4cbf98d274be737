"""Jobs that train, tune and apply the revenue models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import forecast, tuning
from opstally.operators.forecast import Models, ModelSettings
from opstally.operators.pacing.periods import get_reporting_period
from opstally.operators.pacing.series import (
    METRICS,
    SERIES,
    in_month,
    mask_future_values,
    settled_value,
    to_marked_series,
)
from opstally.scratch import materialize, scratch_scope
from opstally.sources.models import load_models, save_models
from opstally.sources.stored import publish_run
from opstally.sources.tables import Source, read_table


def prepare_series_and_models(
    revenue: DataFrame, model_dir: str
) -> tuple[DataFrame, Models]:
    """Return the revenue series with their levels, and the saved models.

    Missing models are first trained on these series and saved. History is sorted only once.
    """
    spark = revenue.sparkSession
    series = to_marked_series(revenue, with_level=True)
    saved_models = load_models(spark, model_dir, METRICS)
    missing_metrics = [metric for metric in METRICS if metric not in saved_models]
    if not missing_metrics:
        return series, saved_models
    series = materialize(series, "leveled")
    trained_models = forecast.fit_models(
        series.filter(series.metric.isin(missing_metrics))
    )
    save_models(spark, trained_models, model_dir)
    return series, {**saved_models, **trained_models}


def run_training(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    settings: Mapping[str, ModelSettings] | None = None,
) -> DataFrame:
    """Train and save one model per metric, then reload them and return their training errors."""
    revenue = read_table(spark, source, "daily_revenue")
    series = materialize(to_marked_series(revenue, with_level=True), "leveled")
    with scratch_scope(spark):
        models = forecast.fit_models(series, settings)
    save_models(spark, models, model_dir)
    days = forecast.distinct_days(series)
    factors = forecast.predict_day_factors(days, load_models(spark, model_dir, models))
    return forecast.compute_training_errors(forecast.predict(series, factors))


def run_prediction(
    spark: SparkSession, source: Source, output_dir: str, model_dir: str, run_date: date
) -> DataFrame:
    """Write daily predictions for the reporting month to ``<output_dir>/revenue_predictions``."""
    month = get_reporting_period(
        read_table(spark, source, "work_calendar"), run_date
    ).month
    revenue = mask_future_values(read_table(spark, source, "daily_revenue"), run_date)
    with scratch_scope(spark):
        series, models = prepare_series_and_models(revenue, model_dir)
        month_series = materialize(series.filter(in_month(month)), "month")
        factors = forecast.predict_day_factors(
            forecast.distinct_days(month_series), models
        )
        predictions = forecast.predict(month_series, factors).select(
            *SERIES,
            "revenue_date",
            "is_settled",
            settled_value("daily_value").alias("actual"),
            "prediction",
        )
        return publish_run(predictions, f"{output_dir}/revenue_predictions", run_date)


def run_tuning(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    run_date: date,
    backtest_months: int = 3,
    candidates: Sequence[ModelSettings] = tuning.CANDIDATE_SETTINGS,
) -> DataFrame:
    """Backtest candidate settings on the latest closed months and return their ranking.

    Each metric's model is retrained with its best settings and saved. The ranking is written to
    ``<model_dir>/tuning``.
    """
    revenue = mask_future_values(read_table(spark, source, "daily_revenue"), run_date)
    with scratch_scope(spark):
        ranking = tuning.rank_settings(
            revenue, tuning.months_before(run_date, backtest_months), candidates
        )
        ranking = publish_run(ranking, f"{model_dir}/tuning", run_date)
        best_settings = {
            row.metric: candidates[row.candidate]
            for row in ranking.filter("is_best").collect()
        }
        models = forecast.fit_models(
            to_marked_series(revenue, with_level=True), best_settings
        )
    save_models(spark, models, model_dir)
    return ranking
