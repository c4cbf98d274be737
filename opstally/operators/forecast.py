"""Daily revenue forecasting with one model per metric.

Daily revenue is modelled as ``level + scale * factor``, where level and scale are specific to the
series and the factor depends only on calendar features. This lets one model cover markets of any
size and trend, and it falls back to the mean when the features have no signal. Rows are aggregated
to one weighted example per feature combination before training, and inference runs once per
combination.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, signum, when

from opstally.concurrency import map_concurrently
from opstally.functions.dates import DayRange
from opstally.functions.numbers import zero_if_null, ratio
from opstally.operators.pacing.series import SERIES, to_series_known_before
from opstally.operators.reshape import union_by_name
from opstally.scratch import materialize

FEATURES = [
    "cal_year",
    "cal_month",
    "work_day",
    "days_before_month_end",
    "day_of_week",
    "days_in_data",
]

# Minimum fraction of the total weight per leaf, to avoid overfitting to a few very small series.
_MIN_LEAF_WEIGHT = 0.0002

Models = Mapping[str, PipelineModel]


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for a random forest, or for gradient boosting if ``learning_rate`` is set."""

    trees: int = 20
    depth: int = 10
    learning_rate: float | None = None
    seed: int = 42

    def __str__(self) -> str:
        kind = (
            "forest"
            if self.learning_rate is None
            else f"boosting at {self.learning_rate}"
        )
        return f"{kind}, {self.trees} trees of depth {self.depth}"

    def pipeline(self) -> Pipeline:
        if self.learning_rate is None:
            regressor = RandomForestRegressor(
                numTrees=self.trees, featureSubsetStrategy="all"
            )
        else:
            regressor = GBTRegressor(maxIter=self.trees, stepSize=self.learning_rate)
        regressor.setParams(
            maxDepth=self.depth,
            minWeightFractionPerNode=_MIN_LEAF_WEIGHT,
            seed=self.seed,
            weightCol="weight",
            predictionCol="factor",
        )
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="features"),
                regressor,
            ]
        )


def _scale() -> Column:
    """Return a signed scale based on the level, with a floor in case refunds offset sales."""
    magnitude = greatest(F.abs("level"), col("size") / 2)
    return when(col("mean") < -col("size") / 2, -magnitude).otherwise(magnitude)


def build_training_examples(series: DataFrame) -> dict[str, DataFrame]:
    """Aggregate settled rows into one weighted example per metric and feature combination.

    The label is the residual from the level, normalized by scale. Metrics whose values are all zero
    need no model and are omitted.
    """
    weight = F.sum(F.abs(_scale()))
    residual = (col("daily_value") - col("level")) * signum(_scale())
    label = zero_if_null(ratio(F.sum(residual), weight))
    # The regressors sample by row position and their tie-breaking is sensitive to rounding error.
    # Write one sorted file of floats to make training deterministic; the calendar bounds its size.
    examples = materialize(
        series.filter("is_settled")
        .groupBy("metric", *FEATURES)
        .agg(label.cast("float").alias("label"), weight.cast("float").alias("weight"))
        .repartition(1)
        .sortWithinPartitions("metric", *FEATURES),
        "examples",
    )
    nonzero_metrics = examples.filter(col("weight") > 0).select("metric").distinct()
    metrics = sorted(row.metric for row in nonzero_metrics.collect())
    return {metric: examples.filter(col("metric") == metric) for metric in metrics}


def fit_models(
    series: DataFrame, settings: Mapping[str, ModelSettings] | None = None
) -> Models:
    """Train one model per metric on the settled rows, using per-metric settings if provided."""
    examples = build_training_examples(series)

    def fit(metric: str) -> PipelineModel:
        return (
            (settings or {})
            .get(metric, ModelSettings())
            .pipeline()
            .fit(examples[metric])
        )

    return dict(zip(examples, map_concurrently(series.sparkSession, fit, examples)))


def distinct_days(df: DataFrame) -> DataFrame:
    """Return the distinct combinations of calendar features, roughly one per date."""
    return materialize(df.select(FEATURES).distinct(), "days")


def predict_day_factors(days: DataFrame, models: Models) -> DataFrame:
    """Predict ``factor`` for each metric and each row from :func:`distinct_days`."""
    empty_df = days.limit(0).withColumns({"metric": lit(""), "factor": lit(1.0)})
    predictions = [
        model.transform(days).select(*FEATURES, lit(metric).alias("metric"), "factor")
        for metric, model in models.items()
    ]
    return materialize(union_by_name(empty_df, *predictions), "factors")


def predict(series: DataFrame, factors: DataFrame) -> DataFrame:
    """Add a finite ``prediction``: zero if there is no history, the level if there is no factor."""
    prediction = zero_if_null(col("level") + _scale() * zero_if_null("factor"))
    joined = series.join(factors, ["metric", *FEATURES], "left")
    return joined.withColumn("prediction", prediction).drop("factor")


def compute_training_errors(predictions: DataFrame) -> DataFrame:
    """Compute the MAE of the model and of the mean baseline on settled rows, per metric."""

    def sum_absolute_error(column: str) -> Column:
        return F.sum(F.abs(col("daily_value") - col(column))).alias(column)

    return (
        predictions.filter("is_settled")
        .groupBy(*SERIES)
        .agg(
            count("*").alias("rows"),
            sum_absolute_error("mean"),
            sum_absolute_error("prediction"),
        )
        .groupBy("metric")
        .agg(
            count("*").alias("series_count"),
            F.sum("rows").alias("train_rows"),
            (F.sum("mean") / F.sum("rows")).alias("baseline_mae"),
            (F.sum("prediction") / F.sum("rows")).alias("model_mae"),
        )
    )


def backtest(
    revenue: DataFrame,
    holdout: DayRange,
    settings: Mapping[str, ModelSettings] | None = None,
) -> DataFrame:
    """Predict the ``holdout`` period using models and levels fitted only on earlier dates."""
    is_holdout = holdout.contains("revenue_date")
    series = materialize(to_series_known_before(revenue, holdout.first), "leveled")
    days = distinct_days(series.filter(is_holdout))
    holdout_df = series.filter(
        is_holdout & isnotnull("daily_value") & isnotnull("level")
    )
    return predict(
        holdout_df, predict_day_factors(days, fit_models(series, settings))
    ).select(
        *SERIES,
        "revenue_date",
        col("daily_value").alias("actual"),
        col("mean").alias("baseline"),
        "prediction",
    )
