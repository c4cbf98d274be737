import json
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from opstally.functions.dates import DayRange
from opstally.queries.tables import scan_saved_query
from opstally.sources import files
from opstally.sources.activity import summarize_account_activity
from opstally.sources.event_log import EventLog
from opstally.sources.saved_queries import load_query, save_query
from tests.support import assert_rows_equal, make_df, write_tables


def test_csv_round_trips_across_multiple_files(spark, tmp_path):
    schema = "id int, `price.net` double, note string, unused double"
    rows = [
        (1, 0.0, ' say "да", twice\nplease ', None),
        (2, None, None, None),
        (2, 2.5, "x", None),
    ]
    files.write_csv(make_df(spark, schema, rows).repartition(3), f"{tmp_path}/sheet")

    csv_df = files.read_csv(spark, f"{tmp_path}/sheet", multiline_cells=True)

    assert [dtype for _, dtype in csv_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_rows_equal(csv_df, rows)


def test_deal_documents_omit_null_fields_and_round_trip(spark, tmp_path):
    deals = [
        ("a", None, None, None),
        ("b", "won ", "", []),
        ("c", "won", "я\n", ["t", None, "t"]),
    ]
    files.write_deal_documents(
        make_df(spark, "crm_deals", deals).coalesce(1), f"{tmp_path}/deals"
    )

    [json_file] = (tmp_path / "deals").glob("*.json")
    assert json.loads(json_file.read_text().splitlines()[0]) == {"_id": "a"}
    assert_rows_equal(files.read_deal_documents(spark, f"{tmp_path}/deals"), deals)


def test_event_log_reads_only_requested_date_partitions(spark, tmp_path):
    event_log = EventLog(spark, str(tmp_path))
    event_log.store(
        make_df(
            spark, "source_events", [(day, date(2024, 10, day)) for day in (1, 2, 5)]
        )
    )

    events_df = event_log.read(DayRange(date(2024, 10, 2), date(2024, 10, 4)))

    assert_rows_equal(
        events_df.select("event_id", "event_date"), [(2, date(2024, 10, 2))]
    )
    assert len(events_df.inputFiles()) == 1
    assert event_log.read(DayRange(date(2024, 11, 1), date(2024, 11, 2))).isEmpty()


@pytest.mark.parametrize(("ids", "found"), [([1, 1, None, 2], 2), ([], 0), (None, 0)])
def test_bound_parameters_prevent_sql_injection(spark, ids, found):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    timestamp = datetime(2024, 10, 1, 23, 59)
    entries = [(1, "user", timestamp), (1, "org", timestamp), (2, payload, timestamp)]
    activity_df = make_df(spark, "activity_log", entries)
    summary_df = summarize_account_activity(
        activity_df, ids, ["user", payload], date(2024, 10, 3)
    )
    assert_rows_equal(summary_df, [(1, 1, timestamp, 2), (2, 1, timestamp, 2)][:found])


def test_saved_query_reflects_source_table_updates(spark, tmp_path):
    def write_revenue(market_count):
        rows = [(market, date(2024, 1, 1), 2024, 1) for market in range(market_count)]
        return write_tables(tmp_path, daily_revenue=rows)

    assert scan_saved_query(spark, write_revenue(1), "revenue_by_month").count() == 1
    write_revenue(2)
    assert load_query(spark, "revenue_by_month").count() == 2
    with pytest.raises(AnalysisException):
        load_query(spark, "never_saved")


def test_query_saved_in_catalog_loads_in_another_session(spark):
    save_query(spark, "three_rows", "SELECT * FROM range(3)")
    assert load_query(spark.newSession(), "three_rows").count() == 3
