"""Materialized snapshots of slowly changing tables, for point lookups from micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from opstally.folders import Folder, ManagedDirectory
from opstally.scratch import get_shared_folder

# Small row groups let a lookup skip nearly all of a sorted file.
_ROW_GROUP_BYTES = 4 * 2**20


class Snapshot:
    """The cached result of ``compute``, sorted by ``key`` and refreshed when ``sources`` change."""

    def __init__(
        self, compute: Callable[[], DataFrame], sources: Sequence[Folder], key: str
    ):
        self._compute = compute
        self._sources = sources
        self._key = key
        self._folder: ManagedDirectory | None = None
        self._rows: DataFrame | None = None
        self._versions: list | None = None

    def read(self) -> DataFrame:
        versions = [source.version() for source in self._sources]
        if versions != self._versions:
            self._store(self._compute())
            self._versions = versions
        return self._rows

    def _store(self, df: DataFrame) -> None:
        if self._folder is not None:
            self._folder.remove()
        self._folder = ManagedDirectory(get_shared_folder(df.sparkSession), "snapshot")
        self._folder.remove_on_exit()
        path = (self._folder / "rows").path
        sorted_df = df.sortWithinPartitions(self._key)
        sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        self._rows = df.sparkSession.read.schema(df.schema).parquet(path)
