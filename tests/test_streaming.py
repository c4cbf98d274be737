"""Streaming tests covering restarts between input files and recovery from mid-batch crashes."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from opstally.operators.assignment.log import with_joined_labels
from opstally.operators.reconcile.views import STANDARD_VIEWS
from opstally.plans.assignment import read_facts
from opstally.plans.reconcile import run_repair
from opstally.sources.assignment_log import AssignmentLog
from opstally.sources.catalog import ViewCatalog
from opstally.sources.stored import StoredTable
from opstally.sources.tables import stream_table
from opstally.streaming import assignment, experiments, managers, revenue, views
from tests.assignment_by_hand import (
    COLUMNS,
    make_high_contention_tables,
    compute_reference_assignments,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    write_landing_file,
    inject_crash,
    store_view,
    write_tables,
)

NOON = datetime(2024, 10, 23, 12)
LONG_AGO = datetime(2024, 8, 1, 12)


class LandingFolder:
    """A landing directory for one input table, exposed as a streaming file source."""

    def __init__(self, spark, root, table):
        self.folder, self.table = root / table, table
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table)

    def deliver(self, *rows):
        write_landing_file(self.folder, self.table, rows)


def run_until_crash(run_stream, target, method_name, after=False):
    with pytest.raises(StreamingQueryException), inject_crash(
        target, method_name, after
    ):
        run_stream()


def make_call_event(event_number, timestamp, **overrides):
    time_fields = {
        "event_date": timestamp.date(),
        "event_time": timestamp,
        "loaded_at": NOON,
    }
    return {
        "event_id": event_number,
        "event_type": "call",
        "view_name": "stat_calls",
        **time_fields,
        **overrides,
    }


def test_late_payments_update_workday_revenue_exactly_once(spark, tmp_path):
    payments = LandingFolder(spark, tmp_path, "billing_transactions")
    calendar_rows = [
        (LONG_AGO.date(), 2024, 8, 1, True),
        (NOON.date(), 2024, 10, 17, True),
    ]
    calendar_df = make_df(spark, "work_calendar", calendar_rows)

    def run_stream():
        return revenue.start_daily_revenue_stream(
            payments.stream, calendar_df, f"{tmp_path}/out"
        ).wait()

    payments.deliver(("a", '{"day_sum": 10}', 1, LONG_AGO), ("b", None, 1, NOON))
    run_stream()
    payments.deliver(
        ("c", '{"reputation_sum": -4}', 1, LONG_AGO), ("d", "{}", None, NOON)
    )
    run_until_crash(run_stream, StoredTable, "overwrite", after=True)

    assert_rows_equal(
        run_stream().select("cal_month", "payments", "total", "reputation"),
        [
            (8, 2, Decimal("6.00"), Decimal("-4.00")),
            (10, 1, Decimal("0.00"), Decimal("0.00")),
        ],
    )


def test_views_and_hourly_counts_keep_duplicates_and_late_events(
    spark, catalog, tmp_path
):
    events = LandingFolder(spark, tmp_path, "source_events")
    for view in STANDARD_VIEWS:
        store_view(catalog, view)
    for batch in [make_call_event(1, NOON, object_type="corp")], [
        make_call_event(2, LONG_AGO)
    ] * 2 + [make_call_event(3, NOON)]:
        events.deliver(*batch)
        ingested_df = views.start_view_ingestion_stream(
            events.stream, catalog, f"{tmp_path}/progress"
        ).wait()
        counts_df = views.start_hourly_counts_stream(
            events.stream, STANDARD_VIEWS, f"{tmp_path}/out"
        ).wait()

    assert_rows_equal(
        ingested_df.select("view_name", "event_id"),
        [("stat_corp", 1), *(("stat_calls", event_id) for event_id in (1, 2, 2, 3))],
    )
    assert_rows_equal(
        counts_df.drop("month_start"),
        [("stat_calls", NOON, 2), ("stat_calls", LONG_AGO, 2), ("stat_corp", NOON, 1)],
    )


def test_view_ingestion_resumes_after_repair_without_losing_or_duplicating_rows(
    spark, catalog, tmp_path
):
    events = LandingFolder(spark, tmp_path, "source_events")
    calls_view = STANDARD_VIEWS[0]
    monday = NOON - timedelta(2)
    tuesday = NOON - timedelta(1)
    store_view(catalog, calls_view)

    def deliver_calls(offset_minutes, *calls):
        loaded_at = NOON + timedelta(minutes=offset_minutes)
        events.deliver(
            *(
                make_call_event(event_id, event_time, loaded_at=loaded_at)
                for event_id, event_time in calls
            )
        )

    def run_stream():
        return views.start_view_ingestion_stream(
            events.stream, catalog, f"{tmp_path}/progress"
        ).wait()

    deliver_calls(0, (1, monday), (2, tuesday))
    run_stream()
    catalog.drop_days(calls_view.name, [monday.date()])
    deliver_calls(1, (3, monday), (4, tuesday), (4, tuesday))
    run_until_crash(run_stream, ViewCatalog, "append_once", after=True)
    deliver_calls(2, (5, monday))
    run_repair(spark.read.parquet(str(events.folder)), catalog, NOON.date())
    store_view(catalog, replace(calls_view, name="newcomer", predicate="event_id > 5"))
    deliver_calls(3, (6, monday))

    assert_rows_equal(
        run_stream().select("view_name", "event_id"),
        [
            ("newcomer", 6),
            *((calls_view.name, event_id) for event_id in (1, 2, 3, 4, 4, 5, 6)),
        ],
    )


def test_mismatch_closes_when_missing_rows_arrive(spark, tmp_path):
    events = LandingFolder(spark, tmp_path, "source_events")
    view_rows = LandingFolder(spark, tmp_path, "view_rows")

    def run_stream():
        output_dir = f"{tmp_path}/out"
        stream = views.start_open_mismatches_stream(
            events.stream, view_rows.stream, STANDARD_VIEWS, output_dir
        )
        return stream.wait().select("hour_start", "source_rows", "stored_rows")

    events.deliver(make_call_event(1, LONG_AGO))
    view_rows.deliver(make_call_event(2, NOON), make_call_event(2, NOON))
    assert_rows_equal(run_stream(), [(LONG_AGO, 1, 0)])
    events.deliver(make_call_event(2, NOON))
    view_rows.deliver(make_call_event(1, LONG_AGO))
    assert_rows_equal(run_stream(), [(NOON, 1, 2)])


@pytest.mark.parametrize("step", ["append_batch", "rewrite"])
def test_conversion_rates_deduplicate_out_of_order_events_across_restarts(
    spark, tmp_path, step
):
    events = LandingFolder(spark, tmp_path, "source_events")
    booking = make_call_event(1, NOON, experiment="x", arm="A", event_type="booking")
    late_events = [
        make_call_event(event_id, LONG_AGO, experiment="x", arm="A", loaded_at=LONG_AGO)
        for event_id in (2, 3, 4)
    ]

    def run_stream():
        return experiments.maintain_conversion_rates(
            events.stream, f"{tmp_path}/out"
        ).wait()

    events.deliver(
        booking, make_call_event(5, NOON, experiment="y", arm="B", event_type=None)
    )
    run_stream()
    events.deliver(
        booking, *late_events[:2], make_call_event(6, NOON, experiment="x", arm="a")
    )
    run_until_crash(run_stream, StoredTable, step, after=True)
    events.deliver(*late_events, *late_events)
    run_stream()
    events.deliver(make_call_event(7, NOON))

    assert_rows_equal(
        run_stream().drop("batch"), [("x", "A", 4, 1, 0.25), ("y", "B", 1, 0, 0.0)]
    )


def test_daily_loads_follow_reassignments_and_ignore_older_entries(spark, tmp_path):
    entries = LandingFolder(spark, tmp_path, "assignment_log")

    def run_stream():
        return managers.maintain_daily_loads(entries.stream, f"{tmp_path}/out").wait()

    entries.deliver(("e2", "a", NOON, 1, 5, []), ("e4", "b", NOON, 2, 1, []))
    run_stream()
    entries.deliver(
        ("e3", "a", NOON, 2, 3, []), ("e9", "b", NOON - timedelta(hours=1), 3, 1, [])
    )
    run_until_crash(run_stream, AssignmentLog, "merge", after=True)
    assert_rows_equal(run_stream(), [(2, NOON.date(), 2, 4)])


def test_late_arriving_earlier_activity_clears_novice_flag(spark, tmp_path):
    activity = LandingFolder(spark, tmp_path, "activity_log")
    experienced_start = NOON - timedelta(183)
    novice_start = NOON - timedelta(182)
    for batch in (
        [(1, "user", NOON), (2, "user_data", novice_start), (None, "user", NOON)],
        [
            (1, "user", experienced_start),
            (2, "user", NOON),
            (2, "User", experienced_start),
        ],
    ):
        activity.deliver(*batch)
        first_seen_df = managers.maintain_first_seen(
            activity.stream, f"{tmp_path}/out"
        ).wait()
    flagged_df = managers.with_novice_flag(first_seen_df, NOON.date())
    assert_rows_equal(
        flagged_df, [(1, experienced_start, False), (2, novice_start, True)]
    )


def test_assignment_by_pool_matches_reference_across_restarts(spark, tmp_path):
    tables = make_high_contention_tables(seed=3, hot_deal=True)
    data_dir = write_tables(tmp_path / "in", **tables)
    sorted_requests = sorted(
        tables["deal_requests"], key=lambda request: (request[2], request[0])
    )
    requests = LandingFolder(spark, tmp_path, "deal_requests")

    def run_stream():
        facts = read_facts(spark, data_dir)
        return assignment.assign_by_pool(
            requests.stream, facts, f"{tmp_path}/out"
        ).wait()

    requests.deliver(*sorted_requests[:70])
    run_stream()
    requests.deliver(*sorted_requests[50:])
    run_until_crash(run_stream, AssignmentLog, "journal")
    decisions_df = run_stream()

    expected = compute_reference_assignments(data_dir, "ts::DATE, pool")
    assert_rows_equal(with_joined_labels(decisions_df).select(*COLUMNS), expected)
    manager_by_request = {
        request_id: manager_id
        for request_id, reason, _, manager_id, _ in expected
        if reason is None
    }
    latest_assignments = {
        (ts.date(), deal_id): manager_by_request[request_id]
        for request_id, deal_id, ts, *_ in sorted_requests
        if request_id in manager_by_request
    }
    log_df = AssignmentLog(spark, f"{tmp_path}/out/assignment_log").read()
    assert_rows_equal(
        log_df.select("log_day", "crm_deal_id", "manager_id"),
        [(*key, manager_id) for key, manager_id in latest_assignments.items()],
    )


def test_live_assignment_processes_late_requests_after_existing_decisions(
    spark, tmp_path
):
    tables = make_high_contention_tables(seed=4)
    data_dir = write_tables(tmp_path / "in", **tables)
    requests = LandingFolder(spark, tmp_path, "deal_requests")
    for is_late in False, True:
        requests.deliver(
            *(row for row in tables["deal_requests"] if (row[0] >= 100) == is_late)
        )
        decisions_df = assignment.assign_live(
            requests.stream, data_dir, f"{tmp_path}/out"
        ).wait()
    assert_rows_equal(
        with_joined_labels(decisions_df).select(*COLUMNS),
        compute_reference_assignments(
            data_dir, order="request_id >= 100, ts, request_id"
        ),
    )


def test_live_assignment_picks_up_table_updates_while_running(spark, tmp_path):
    def write_input_tables(roster):
        deals = [("a", "won", None, ["unbilled"])]
        return write_tables(tmp_path / "in", crm_deals=deals, manager_roster=roster)

    requests = LandingFolder(spark, tmp_path, "deal_requests")
    output_dir = f"{tmp_path}/out"
    stream = assignment.assign_live(
        requests.stream, write_input_tables([]), output_dir, interval="1 second"
    )
    try:
        for request_id, roster in enumerate([[(1, 0), (2, 141)], [(1, 141), (2, 0)]]):
            write_input_tables(roster)
            requests.deliver((request_id, "a", NOON, [1, 2], None, "team"))
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert_rows_equal(
        stream.table.read().select("request_id", "manager_id"), [(0, 1), (1, 2)]
    )
