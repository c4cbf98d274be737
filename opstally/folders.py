"""Directory utilities for any file system Spark can write to: local, HDFS or an object store."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory handle that supports listing and marker files, but not deletion."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

    def exists(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or [] if the directory does not exist."""
        fs, hadoop_path = self._open()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def version(self) -> tuple[int, ...]:
        """Return a fingerprint that changes when data files are added, replaced or removed."""
        fs, hadoop_path = self._open()
        summary = fs.getContentSummary(hadoop_path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        return modified_at, summary.getFileCount(), summary.getLength()

    def write_marker(self, name: str, text: str = "") -> None:
        """Write a small marker file atomically by renaming a temporary file."""
        fs, temp_path = (self / f".{name}.{uuid4().hex}")._open()
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._open()[1]):
            raise OSError(f"could not write {name} in {self.path}")

    def read_marker(self, name: str) -> str:
        fs, hadoop_path = (self / name)._open()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedDirectory(Folder):
    """A uniquely named directory created by this run. Only managed directories can be deleted."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, (parent / f"{label}-{uuid4().hex}").path)
        fs, hadoop_path = self._open()
        fs.mkdirs(hadoop_path)

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the commit marker ``first`` if given."""
        fs, hadoop_path = self._open()
        if first:
            fs.delete((self / first)._open()[1], False)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        fs, hadoop_path = self._open()
        fs.deleteOnExit(hadoop_path)
