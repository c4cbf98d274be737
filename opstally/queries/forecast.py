"""Reports for training, tuning and evaluating the revenue forecast models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.functions.dates import DayRange
from opstally.operators.forecast import backtest
from opstally.plans.forecast import run_prediction, run_training, run_tuning
from opstally.queries import AS_OF
from opstally.scratch import new_scratch_folder
from opstally.sources.tables import read_table

LAST_QUARTER = DayRange(date(2024, 7, 1), date(2024, 9, 30))


def train_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, and return their error alongside that of a mean baseline."""
    return run_training(spark, data_dir, new_scratch_folder(spark, "models"))


def predict_daily_revenue(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Return predicted revenue for each day of the month alongside the settled actuals."""
    output_dir = new_scratch_folder(spark, "predictions")
    return run_prediction(spark, data_dir, output_dir, f"{output_dir}/models", run_date)


def forecast_backtest(
    spark: SparkSession, data_dir: str, holdout: DayRange = LAST_QUARTER
) -> DataFrame:
    """Return predictions for the holdout period alongside actuals and a mean baseline."""
    return backtest(read_table(spark, data_dir, "daily_revenue"), holdout)


def tune_revenue_models(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Rank hyperparameters by month-end error over recent closed months and save the best."""
    return run_tuning(spark, data_dir, new_scratch_folder(spark, "models"), run_date)
