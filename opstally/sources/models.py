"""Versioned storage for forecast models.

Each save creates a new version under ``<model_dir>/<metric>/``, so reports can still load the
latest complete model while training is running or after it was interrupted.
"""

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from opstally.concurrency import map_concurrently
from opstally.folders import Folder
from opstally.operators.forecast import Models

# Bump the suffix when the meaning of a model's output changes, so that older models are retrained.
_COMPLETE_MARKER = "_COMPLETE_2"


def _versions(folder: Folder) -> list[int]:
    return sorted(int(name) for name in folder.names() if name.isdigit())


def save_models(spark: SparkSession, models: Models, model_dir: str) -> None:
    def save_model(metric: str) -> None:
        metric_dir = Folder(spark, model_dir) / metric
        version_dir = metric_dir / str(max(_versions(metric_dir), default=0) + 1)
        models[metric].save(version_dir.path)
        version_dir.write_marker(_COMPLETE_MARKER)

    map_concurrently(spark, save_model, models)


def load_models(spark: SparkSession, model_dir: str, metrics: Iterable[str]) -> Models:
    """Load the latest complete model for each metric, skipping metrics that have none."""
    paths = {}
    for metric in metrics:
        metric_dir = Folder(spark, model_dir) / metric
        for version_dir in (
            metric_dir / str(version) for version in reversed(_versions(metric_dir))
        ):
            if (version_dir / _COMPLETE_MARKER).exists():
                paths[metric] = version_dir.path
                break
    return dict(zip(paths, map_concurrently(spark, PipelineModel.load, paths.values())))
