"""Streaming ingestion and auditing of derived tables.

Events can arrive weeks late and none may be dropped, so these queries use no watermark. State is
one row per view and hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from opstally.functions.dates import hour_of, month_of
from opstally.operators.reconcile import audit
from opstally.operators.reconcile.views import ViewSpec, derive_rows
from opstally.sources.catalog import ViewCatalog
from opstally.streaming.runner import (
    RunningStream,
    start_foreach_batch,
    start_upsert_stream,
    get_last_started_batch_id,
    get_or_create_stream_name,
)


def start_view_ingestion_stream(
    events: DataFrame,
    catalog: ViewCatalog,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Append each event to the catalog views it matches, checkpointing in ``output_dir``.

    View definitions are reloaded for every batch, so a new view receives all subsequent events.
    Reconciliation repairs the same tables: stop the stream, reconcile, then restart it. No rows are
    lost or duplicated, even if the stream was lagging behind the log or stopped mid-batch.
    """
    stream_name = get_or_create_stream_name(catalog.spark, output_dir)
    last_started_id = get_last_started_batch_id(catalog.spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        views, _ = catalog.usable_views(batch_df)
        if not views:
            # If ``events`` is stateful, its state advances only when the batch is consumed.
            batch_df.count()
        catalog.append_once(
            batch_df,
            views,
            f"fed-{stream_name}-{batch_id}",
            is_retry=batch_id <= last_started_id,
        )

    query = start_foreach_batch(
        events, process_batch, output_dir, interval, reads_once=True
    )
    return RunningStream(query, catalog)


def start_hourly_counts_stream(
    events: DataFrame,
    views: Sequence[ViewSpec],
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Maintain the expected row count per view and hour, partitioned by ``month_start``."""
    counts = (
        derive_rows(events, views)
        .groupBy("view_name", hour_of("event_time").alias("hour_start"))
        .agg(count("*").alias("row_count"))
        .withColumn("month_start", month_of("hour_start"))
    )
    return start_upsert_stream(
        counts, ["view_name", "hour_start"], "month_start", output_dir, interval
    )


def start_open_mismatches_stream(
    events: DataFrame,
    view_rows: DataFrame,
    views: Sequence[ViewSpec],
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Maintain hourly count mismatches between the two streams, partitioned by ``month_start``.

    A mismatch is deleted from the table once later rows resolve it.
    """
    counts = audit.count_by_hour(
        audit.union_expected_and_stored(events, view_rows, views)
    )
    return start_upsert_stream(
        counts.withColumn("month_start", month_of("event_date")),
        ["view_name", "event_date", "hour_start"],
        "month_start",
        output_dir,
        interval,
        keep=audit.counts_differ(two_way=False),
    )
