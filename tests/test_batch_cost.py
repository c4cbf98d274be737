"""Tests that the I/O of a small micro-batch stays roughly constant as history grows."""

from datetime import datetime, timedelta

import pytest

from opstally.plans.assignment import read_facts
from opstally.session import session_settings
from opstally.sources.tables import stream_table
from opstally.streaming import assignment, experiments, managers, revenue
from tests.feeds import OCTOBER, make_weekday_calendar
from tests.support import make_df, write_landing_file, write_tables

START = datetime(2024, 10, 1, 12)
TODAY = datetime(2024, 10, 23, 12)
ROWS_PER_DAY = 20_000
SHORT, LONG = 2, 20
ZERO_TRIGGER_INTERVAL = "0 seconds"


def get_row_timestamp(row_id):
    return START + timedelta(row_id // ROWS_PER_DAY)


def payments(spark, base_dir, days):
    calendar = make_weekday_calendar(OCTOBER, TODAY.date())
    calendar = make_df(spark, "work_calendar", calendar)
    row_ids = range(0, days * ROWS_PER_DAY, 20)
    history = [
        (str(n), f'{{"day_sum": {n}}}', n % 999, get_row_timestamp(n)) for n in row_ids
    ]

    def start_stream(stream_df, output_dir):
        return revenue.start_daily_revenue_stream(
            stream_df, calendar, output_dir, ZERO_TRIGGER_INTERVAL
        )

    return "billing_transactions", history, ("new", "{}", 1, TODAY), start_stream


def accounts(spark, base_dir, days):
    def start_stream(stream_df, output_dir):
        return managers.maintain_first_seen(
            stream_df, output_dir, ZERO_TRIGGER_INTERVAL
        )

    history = [
        (n, "user", START - timedelta(1, n))
        for n in range(10 * days * ROWS_PER_DAY // 2)
    ]
    return "activity_log", history, (7, "user", TODAY), start_stream


def trials(spark, base_dir, days):
    def make_event(event_id, loaded_at):
        return {
            "event_id": event_id,
            "loaded_at": loaded_at,
            "experiment": "x",
            "arm": "A",
        }

    def start_stream(stream_df, output_dir):
        return experiments.maintain_conversion_rates(
            stream_df, output_dir, ZERO_TRIGGER_INTERVAL
        )

    history = [
        make_event(event_id, get_row_timestamp(event_id))
        for event_id in range(0, days * ROWS_PER_DAY, 5)
    ]
    return "source_events", history, make_event(-1, TODAY), start_stream


def _make_requests_scenario(base_dir, days):
    row_ids = range(0, days * ROWS_PER_DAY, 20)
    data_dir = write_tables(
        base_dir / "in",
        crm_deals=[(f"deal{n}", "won", None, [f"txn{n}"]) for n in range(999)],
        billing_transactions=[
            (f"txn{n}", f'{{"day_sum":{n},"features":{{}}}}') for n in row_ids
        ],
        manager_roster=[(manager_id, 0) for manager_id in range(50)],
        activity_log=[(n % 50, "user", START + timedelta(seconds=n)) for n in row_ids],
        assignment_log=[
            (f"entry{n}", f"old{n}", get_row_timestamp(n), n % 50, 1, [])
            for n in row_ids
        ],
    )
    history = [
        (n, f"deal{n % 999}", get_row_timestamp(n), [n % 49, 49], None, "team")
        for n in row_ids
    ]
    history.append((-1, "deal1", TODAY, [1], None, "team"))
    return data_dir, history, (-2, "deal2", TODAY, [1, 2], None, "team")


def pooled_requests(spark, base_dir, days):
    data_dir, *rows = _make_requests_scenario(base_dir, days)

    def start_stream(stream_df, output_dir):
        facts = read_facts(spark, data_dir)
        return assignment.assign_by_pool(
            stream_df, facts, output_dir, interval=ZERO_TRIGGER_INTERVAL
        )

    return "deal_requests", *rows, start_stream


def live_requests(spark, base_dir, days):
    data_dir, *rows = _make_requests_scenario(base_dir, days)

    def start_stream(stream_df, output_dir):
        return assignment.assign_live(
            stream_df, data_dir, output_dir, interval=ZERO_TRIGGER_INTERVAL
        )

    return "deal_requests", *rows, start_stream


def get_io_bytes(spark):
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)


def measure_single_row_io(spark, base_dir, scenario, days):
    table_name, history, new_row, start_stream = scenario(spark, base_dir, days)
    write_landing_file(base_dir / "landing", table_name, history)
    query = start_stream(
        stream_table(spark, f"{base_dir}/landing", table_name), f"{base_dir}/out"
    ).query
    try:
        # Measure only the second small batch: the first may include cleanup from the initial load.
        for batch_rows in history[-1:], [new_row]:
            query.processAllAvailable()
            bytes_before = get_io_bytes(spark)
            write_landing_file(base_dir / "landing", table_name, batch_rows)
        query.processAllAvailable()
    finally:
        query.stop()
    return get_io_bytes(spark) - bytes_before


@pytest.mark.parametrize(
    "scenario", [payments, accounts, trials, pooled_requests, live_requests]
)
def test_micro_batch_io_does_not_scale_with_history_size(spark, tmp_path, scenario):
    # Vectored reads would bypass the Hadoop FileSystem counters.
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        short_history_io = measure_single_row_io(
            spark, tmp_path / "short", scenario, SHORT
        )
        long_history_io = measure_single_row_io(
            spark, tmp_path / "long", scenario, LONG
        )
    assert 0 < long_history_io < 1.5 * short_history_io
