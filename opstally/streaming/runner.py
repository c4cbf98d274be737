"""Helpers for starting ``foreachBatch`` queries that write to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opstally.folders import Folder
from opstally.scratch import materialize, scratch_scope
from opstally.session import local_settings, session_settings
from opstally.sources.stored import stored_table_like

_NAME_MARKER = "name"


class Readable(Protocol):
    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class RunningStream:
    query: StreamingQuery
    table: Readable

    def wait(self) -> DataFrame:
        """Wait for the query to terminate, then read its target table."""
        self.query.awaitTermination()
        return self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to ``handler``.

    The last batch can be replayed after a restart, so ``handler`` must be idempotent. The batch is
    materialized first, unless ``reads_once`` indicates that the handler evaluates it only once.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing lets the batch be reread without repeating state updates. It also moves the
        # batch to the caller's session, where adaptive query execution is not disabled.
        with scratch_scope(spark):
            handler(
                batch_df if reads_once else materialize(batch_df, "batch", spark),
                batch_id,
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.trigger(**trigger)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    # The number of state partitions is fixed when the query first starts.
    with session_settings(spark, local_settings(spark)):
        return writer.start(checkpointLocation=f"{output_dir}/_checkpoint")


def get_or_create_stream_name(spark: SparkSession, output_dir: str) -> str:
    """Return a unique name for the stream in ``output_dir`` that is stable across restarts."""
    checkpoint_dir = Folder(spark, output_dir) / "_checkpoint"
    if not (checkpoint_dir / _NAME_MARKER).exists():
        checkpoint_dir.write_marker(_NAME_MARKER, uuid4().hex)
    return checkpoint_dir.read_marker(_NAME_MARKER)


def get_last_started_batch_id(spark: SparkSession, output_dir: str) -> int:
    """Return the ID of the last batch started by the stream in ``output_dir``, or -1 if none.

    Spark writes the offset log before running a batch, so no later batch has written any data.
    """
    offset_files = (Folder(spark, output_dir) / "_checkpoint" / "offsets").names()
    return max((int(name) for name in offset_files if name.isdigit()), default=-1)


def start_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    output_dir: str,
    interval: str | None,
    keep: Column | None = None,
) -> RunningStream:
    """Upsert a streaming aggregate into ``output_dir``, deleting any rows that fail ``keep``."""
    table = stored_table_like(agg_df, output_dir, partition_by)
    query = start_foreach_batch(
        agg_df,
        lambda batch_df, _: table.upsert(batch_df, keys, keep),
        output_dir,
        interval,
    )
    return RunningStream(query, table)
