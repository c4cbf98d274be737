"""Intermediate tables written to the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from opstally.folders import Folder, ManagedDirectory
from opstally.session import is_local, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Use concurrent writers, one per partition, so tasks don't have to sort their rows. Together, a
# task's writers buffer no more than one default-sized row group (128 MB).
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(8 * 2**20),
}

_current_scope: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _create_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="opstally-")).as_uri()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, _create_local_temp_folder())


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, deleted on scope exit or, outside a scope, on application exit."""
    scope = _current_scope.get()
    if scope is not None:
        return (scope / f"{label}-{uuid4().hex}").path
    folder = ManagedDirectory(get_shared_folder(spark), label)
    folder.remove_on_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block when it exits."""
    folder = ManagedDirectory(get_shared_folder(spark), "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, using ``spark`` if given.

    This truncates the lineage and gives the planner accurate size statistics. ``partition_by``
    should be a low-cardinality column; filters on it benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    path = f"{new_scratch_folder(spark, label)}/rows"
    with session_settings(
        rows.sparkSession, _UNSORTED_WRITE_SETTINGS if partition_by else {}
    ):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
