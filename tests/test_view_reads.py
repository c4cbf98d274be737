"""Tests that views share scans of the source events and each receives exactly its matching rows."""

from dataclasses import replace

import pytest

from opstally.operators.reconcile.views import STANDARD_VIEWS, ViewSpec
from opstally.sources.catalog import ViewCatalog
from opstally.streaming.views import start_view_ingestion_stream
from tests.support import (
    assert_rows_equal,
    make_df,
    write_landing_file,
    capture_stages,
    store_view,
)
from tests.test_streaming import (
    LONG_AGO,
    NOON,
    LandingFolder,
    make_call_event,
    run_until_crash,
)

EVENT_COUNT = 1_000
# Each view selects 1% of the events.
SPARSE_VIEWS = [
    replace(
        STANDARD_VIEWS[0],
        name=f"0{remainder}",
        predicate=f"event_id % 100 = {remainder}",
    )
    for remainder in range(4)
]
SELECTED_ROW_COUNT = len(SPARSE_VIEWS) * EVENT_COUNT // 100


def count_rows_read(spark, action):
    """Return the number of rows read from files by the tasks that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in capture_stages(spark, action))


def store_view_of_values(catalog, name, predicate, schema, **expressions):
    empty_df = make_df(
        catalog.spark, f"{schema}, event_time timestamp_ntz, event_date date"
    )
    catalog.create_table(name, empty_df)
    catalog.declare(ViewSpec(name, predicate, empty_df.columns, expressions))


def values(catalog, name):
    return catalog.spark.table(catalog.table(name)).drop("event_time", "event_date")


def run_view_ingestion(stream, catalog, base_dir):
    start_view_ingestion_stream(
        stream, catalog, f"{base_dir}/progress"
    ).query.awaitTermination()


def test_each_batch_is_scanned_once_across_restarts(spark, catalog, tmp_path):
    events = LandingFolder(spark, tmp_path, "source_events")
    for view in SPARSE_VIEWS:
        store_view(catalog, view)

    for _ in range(2):
        events.deliver(
            *(make_call_event(event_id, NOON) for event_id in range(EVENT_COUNT))
        )
        assert (
            count_rows_read(
                spark, lambda: run_view_ingestion(events.stream, catalog, tmp_path)
            )
            == EVENT_COUNT + SELECTED_ROW_COUNT
        )

    assert catalog.read().count() == 2 * SELECTED_ROW_COUNT


def test_ingestion_preserves_per_view_expressions_and_types(spark, catalog, tmp_path):
    events = LandingFolder(spark, tmp_path, "source_events")
    store_view_of_values(catalog, "texts", "true", "value string", value="object_id")
    store_view_of_values(
        catalog, "ints", "event_id = 1", "value int", value="INT(OBJECT_ID)"
    )
    store_view_of_values(
        catalog, "lists", "event_id = 2", "value array<int>", value="ARRAY(2)"
    )
    store_view_of_values(
        catalog, "blanks", "event_id = 2", "value string", value="NULL"
    )
    store_view_of_values(
        catalog, "chained", "true", "a bigint, b bigint", a="event_id", b="a + 1"
    )
    store_view_of_values(
        catalog, "negated", "true", "a bigint, b bigint", a="-event_id", b="a + 1"
    )
    events.deliver(
        make_call_event(1, NOON, object_id="007"),
        make_call_event(2, NOON, object_id="page"),
    )

    run_view_ingestion(events.stream, catalog, tmp_path)

    assert_rows_equal(values(catalog, "texts"), [("007",), ("page",)])
    assert_rows_equal(values(catalog, "ints"), [(7,)])
    assert_rows_equal(values(catalog, "lists"), [([2],)])
    assert_rows_equal(values(catalog, "blanks"), [(None,)])
    assert_rows_equal(values(catalog, "chained"), [(1, 2), (2, 3)])
    assert_rows_equal(values(catalog, "negated"), [(-1, 0), (-2, -1)])


def test_ingestion_handles_nulls_duplicates_and_unmatched_batches(
    spark, catalog, tmp_path
):
    events = LandingFolder(spark, tmp_path, "source_events")
    for view in STANDARD_VIEWS:
        store_view(catalog, view)

    def run_stream():
        run_view_ingestion(events.stream, catalog, tmp_path)

    for batch in (
        [],
        [make_call_event(1, NOON, event_type=None)],
        [make_call_event(2, NOON, event_date=None)],
    ):
        events.deliver(*batch)
        run_stream()
    events.deliver(
        *[make_call_event(None, LONG_AGO, loaded_at=None)] * 2,
        make_call_event(3, NOON, object_type="corp"),
    )
    run_until_crash(run_stream, ViewCatalog, "append_once", after=True)
    catalog.drop_days("stat_calls", [NOON.date()])
    run_stream()

    assert_rows_equal(
        catalog.read().select("view_name", "event_id", "event_date"),
        [
            ("stat_calls", 2, None),
            ("stat_calls", 3, NOON.date()),
            ("stat_corp", 3, NOON.date()),
        ]
        + [("stat_calls", None, LONG_AGO.date())] * 2,
    )


def test_stateful_stream_advances_when_no_view_is_valid(spark, catalog, tmp_path):
    events = LandingFolder(spark, tmp_path, "source_events")
    calls_view = STANDARD_VIEWS[0]
    deduplicated_stream = events.stream.dropDuplicates(["event_id"])
    store_view(catalog, replace(calls_view, predicate="no_such_column = 1"))
    events.deliver(make_call_event(1, NOON))
    run_view_ingestion(deduplicated_stream, catalog, tmp_path)

    catalog.declare(calls_view)
    events.deliver(make_call_event(1, NOON), make_call_event(2, NOON))
    run_view_ingestion(deduplicated_stream, catalog, tmp_path)

    assert_rows_equal(catalog.read().select("event_id"), [(2,)])


@pytest.mark.parametrize(
    "damaged, rows_stored", [(SPARSE_VIEWS[:1], 0), (SPARSE_VIEWS, SELECTED_ROW_COUNT)]
)
def test_source_scan_count_is_independent_of_damaged_view_count(
    spark, catalog, tmp_path, damaged, rows_stored
):
    write_landing_file(
        tmp_path / "log",
        "source_events",
        [make_call_event(event_id, NOON) for event_id in range(EVENT_COUNT)],
    )
    events_df = spark.read.parquet(f"{tmp_path}/log")
    for view in damaged:
        store_view(catalog, view)
    days_by_view = {view.name: [NOON.date()] for view in damaged}

    rows_read = count_rows_read(
        spark, lambda: catalog.reload_days(events_df, damaged, days_by_view)
    )

    # One scan finds each day's load-time high-water mark; the other selects the rows.
    assert rows_read == 2 * EVENT_COUNT + rows_stored
    assert catalog.read().count() == len(damaged) * EVENT_COUNT // 100


def test_multi_view_reload_changes_only_days_requested_for_each_view(spark, catalog):
    calls_view = STANDARD_VIEWS[0]
    prof_view = STANDARD_VIEWS[3]
    for view in calls_view, prof_view:
        store_view(
            catalog, view, [make_call_event(-1, LONG_AGO), make_call_event(-2, NOON)]
        )
    source_events = [
        *[make_call_event(None, NOON, object_type="prof", loaded_at=None)] * 2,
        make_call_event(1, LONG_AGO),
        make_call_event(2, NOON, event_date=None),
        make_call_event(3, NOON, event_type=None, loaded_at=NOON.replace(hour=15)),
    ]
    days_by_view = {calls_view.name: [NOON.date()], prof_view.name: [LONG_AGO.date()]}

    for days_to_reload in {}, days_by_view:
        catalog.reload_days(
            make_df(spark, "source_events", source_events),
            [calls_view, prof_view],
            days_to_reload,
        )

    assert_rows_equal(
        catalog.read().select("view_name", "event_id"),
        [
            (calls_view.name, -1),
            *[(calls_view.name, None)] * 2,
            (prof_view.name, -1),
            (prof_view.name, -2),
        ],
    )
    assert [view.reloaded for view in catalog.views()] == [
        {"2024-10-23": "2024-10-23 15:00:00"},
        {"2024-08-01": "2024-10-23 12:00:00"},
    ]
