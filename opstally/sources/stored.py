"""Partitioned Parquet tables that jobs update incrementally.

Writes are idempotent and touch only the affected partitions. A table supports one writer at a
time.
"""

import json
import re
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from opstally.folders import Folder, ManagedDirectory
from opstally.sources.tables import literal_table

_STAGING = "_staging"
_STAGED_MARKER = "partitions.json"
_PUBLISHED_MARKER = "published"
# Name prefix of the placeholder file in a truncated partition.
_EMPTY_FILE = "empty"


def new_write_attempt_options() -> dict[str, str]:
    """Return options with a new attempt ID, so a commit ignores files left by a killed run."""
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(30) + 1)}


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``, partitioned by one low-cardinality column, such as a date.

    Files are sorted by ``sort_by``, so lookups on those columns benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = [self.path] if self._root.exists() else []
        else:
            paths = [folder.path for folder in self._existing(partitions)]
        if not paths:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.columns)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        prefix = f"{self.partition_by}="
        partition_dirs = (
            name for name in self._root.names() if name.startswith(prefix)
        )
        return [
            name.removeprefix(prefix)
            for name in partition_dirs
            if any(
                not file.startswith((_EMPTY_FILE, "_"))
                for file in (self._root / name).names()
            )
        ]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], partitions: Sequence | None = None
    ) -> None:
        """Append rows whose keys are not yet in their partition, leaving existing files untouched.

        Pass the ``partitions`` of ``df`` to avoid evaluating it twice.
        """
        self.recover()
        existing_df = self.read(
            self.partitions_of(df) if partitions is None else partitions
        )
        self._writer(self._match(df, existing_df, keys, "left_anti")).mode(
            "append"
        ).save()

    def append_batch(
        self, df: DataFrame, batch_id: int, keys: Sequence[str], partitions: Sequence
    ) -> None:
        """Append a micro-batch tagged with its ``batch`` ID, skipping rows a prior attempt wrote.

        Each file holds a single batch, so predicate pushdown skips the files of other batches.
        """
        self.recover()
        batch_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        existing_df = self.read(partitions).filter(col("batch") == batch_id)
        self._writer(self._match(batch_df, existing_df, keys, "left_anti")).mode(
            "append"
        ).save()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` using dynamic partition overwrite.

        An interruption can leave those partitions incomplete until the call is retried, so ``df``
        must not depend on this table. Use :meth:`rewrite` for rows derived from this table.
        """
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def replace(self, df: DataFrame, partitions: Sequence) -> None:
        """Call :meth:`overwrite`, then truncate any of ``partitions`` with no rows in ``df``."""
        files_before = {folder: folder.names() for folder in self._existing(partitions)}
        self.overwrite(df)
        for folder, files in files_before.items():
            # Spark never reuses file names, so an unchanged listing means no rows were written.
            if folder.names() == files:
                writer = self.read([]).drop(self.partition_by).write.mode("overwrite")
                writer.option("mapreduce.output.basename", _EMPTY_FILE).parquet(
                    folder.path
                )

    def rewrite(
        self, partitions: Sequence, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their contents.

        The result is fully staged before any existing row is replaced, so an interrupted rewrite
        loses no data: the next change to the table completes it first.
        """
        self.recover()
        if not partitions:
            return
        staging = ManagedDirectory(self._root / _STAGING, "rewrite")
        transform(self.read(partitions)).write.parquet((staging / "rows").path)
        staging.write_marker(_STAGED_MARKER, json.dumps(list(partitions), default=str))
        self._publish(staging)
        staging.remove(first=_STAGED_MARKER)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``, treating rows that do not satisfy ``keep`` as deletes.

        ``df`` is evaluated several times, so it should be cheap to read.
        """
        upserts_df = df if keep is None else df.filter(keep)
        self.rewrite(
            self.partitions_of(df),
            lambda target_df: self._match(target_df, df, keys, "left_anti").unionByName(
                upserts_df
            ),
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete rows that match a row of ``keys``, which must include the partition column."""
        self.recover()
        matches = self._match(
            self.read(self.partitions_of(keys)), keys, keys.columns, "left_semi"
        )
        self.rewrite(
            self.partitions_of(matches),
            lambda target_df: self._match(target_df, keys, keys.columns, "left_anti"),
        )

    def recover(self) -> None:
        """Complete any rewrite that a previous run staged but did not publish."""
        staging_root = self._root / _STAGING
        for staging in (staging_root / name for name in staging_root.names()):
            markers = staging.names()
            if _STAGED_MARKER in markers and _PUBLISHED_MARKER not in markers:
                self._publish(staging)
                staging.write_marker(_PUBLISHED_MARKER)

    def _publish(self, staging: Folder) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet((staging / "rows").path)
        self.replace(staged_df, json.loads(staging.read_marker(_STAGED_MARKER)))

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _existing(self, partitions: Sequence) -> list[Folder]:
        """Validate the partition values and return the directories of those that exist."""
        for partition in partitions:
            if partition is None or not re.fullmatch(r"[\w-]+", str(partition)):
                raise ValueError(
                    f"a partition is a date, a number or a word, not {partition!r}"
                )
        requested_dirs = {
            f"{self.partition_by}={partition}" for partition in partitions
        }
        return [
            self._root / name for name in self._root.names() if name in requested_dirs
        ]

    def _match(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        keys = list(dict.fromkeys([self.partition_by, *keys]))
        condition = [col(f"rows.{key}").eqNullSafe(col(f"other.{key}")) for key in keys]
        return left.alias("rows").join(
            right.select(keys).distinct().alias("other"), condition, how
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = df.select(self.columns).hint("rebalance", self.partition_by)
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, *self.sort_by)
        writer = sorted_df.write.format("parquet").options(
            **new_write_attempt_options()
        )
        return writer.option("path", self.path).partitionBy(self.partition_by)


def stored_table_like(df: DataFrame, path: str, partition_by: str) -> StoredTable:
    """Return a :class:`StoredTable` with the same schema as ``df``."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    return StoredTable(df.sparkSession, path, schema, partition_by)


def publish_run(df: DataFrame, path: str, run_date: date) -> DataFrame:
    """Write a job's result to its ``run_date`` partition and read it back.

    A rerun replaces only that partition, and only after the new result is complete.
    """
    dated_df = df.withColumn("run_date", lit(run_date))
    table = stored_table_like(dated_df, path, "run_date")
    table.replace(dated_df, [run_date])
    return table.read([run_date]).drop("run_date")
