"""Tests for view audits and repairs, using synthetic discrepancies."""

from dataclasses import replace
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql.functions import lit

from opstally.operators.reconcile.views import STANDARD_VIEWS, ViewSpec, derive_rows
from opstally.plans import reconcile as job
from opstally.queries import AS_OF, reconcile
from opstally.sources.outbox import Outbox
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    inject_crash,
    store_view,
    write_tables,
)

CALLS, _, CORP, PROF = STANDARD_VIEWS


def make_event(days_ago, hour=9, **fields):
    event_date = AS_OF - timedelta(days_ago)
    event_time = datetime.combine(event_date, time(hour, 30))
    return {
        "event_id": days_ago * 24 + hour,
        "event_date": event_date,
        "event_time": event_time,
        **fields,
    }


def make_call_event(days_ago, hour=9, **fields):
    return make_event(days_ago, hour, event_type="call", view_name=CALLS.name, **fields)


def test_audit_compares_hourly_counts_within_lookback(spark, tmp_path):
    counts = {1: (3, 3), 2: (3, 2), 3: (3, 4), 4: (3, 0), 5: (0, 3)}
    data_dir = write_tables(
        tmp_path,
        source_events=[
            make_call_event(30, hour)
            for hour, (n, _) in counts.items()
            for _ in range(n)
        ]
        + [make_call_event(0), make_call_event(31)],
        view_rows=[
            make_call_event(30, h, prof_id="wrong")
            for h, (_, n) in counts.items()
            for _ in range(n)
        ],
    )
    assert_rows_equal(
        reconcile.audit_hourly_counts_two_way(spark, data_dir).select(
            "stored_rows", "mismatch"
        ),
        [(2, "short"), (4, "surplus"), (0, "missing"), (3, "orphan")],
    )
    assert reconcile.audit_hourly_counts(spark, data_dir).count() == 3
    assert_rows_equal(
        reconcile.problem_days(spark, data_dir),
        [
            (CALLS.name, 1, "2024-09-23"),
            *((view.name, 0, "") for view in STANDARD_VIEWS[1:]),
        ],
    )


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        ([], [("all_clear", "maintainer", None)]),
        (
            [make_event(1, object_type="corp")],
            [("alert", "analytics", "stat_corp for 1 day")],
        ),
        (
            [
                make_event(1, event_type="booking"),
                make_call_event(2, object_type="prof"),
            ],
            [("digest", "analytics", "stat_calls (for 1 day)\nstat_prof (for 2 days)")],
        ),
    ],
)
def test_audit_summary_builds_notifications(spark, tmp_path, events, expected):
    notifications_df = reconcile.audit_summary(
        spark, write_tables(tmp_path, source_events=events)
    )
    assert_rows_equal(notifications_df.select("kind", "audience", "detail"), expected)


def test_views_support_different_columns_and_expressions(spark):
    views = [
        ViewSpec("loud", "true", ["event_id", "kind"], {"kind": "upper(event_type)"}),
        ViewSpec("plain", "arm IS NULL", ["kind", "object_id"], {"kind": "event_type"}),
        ViewSpec("unknown", "arm = 'A'", ["event_id"]),
    ]
    derived_df = derive_rows(
        make_df(spark, "source_events", [make_call_event(0, 1, object_id="o")]), views
    )
    assert_rows_equal(
        derived_df, [("loud", 1, "CALL", None), ("plain", None, "call", "o")]
    )


def test_catalog_discovers_newly_declared_view_and_its_definition(spark, catalog):
    catalog.create_table("undeclared", make_df(spark, "view_rows"))
    assert catalog.views() == []

    view = replace(
        CORP, name="fresh", predicate=r"""object_id IN ('it\'s', "a:b?", '{x}')"""
    )
    store_view(catalog, view, [])
    [discovered_view] = catalog.views()
    assert sorted(discovered_view.columns) == sorted(view.columns)
    assert replace(discovered_view, columns=view.columns) == view


def test_predicates_are_not_redacted_and_invalid_ones_do_not_block_other_views(
    spark, catalog, tmp_path
):
    predicates = {
        "by_url": "page_url LIKE 'x%'",
        "hourly": "event_type = 'hourly_digest'",
        "others": "event_type <> 'password_reset'",
        "misspelt": "evnt_type = 'call'",
        "unfinished": "event_type =",
        "wrong_type": "event_type = 5",
    }
    for name, predicate in predicates.items():
        store_view(catalog, replace(CALLS, name=name, predicate=predicate))
    events_df = make_df(
        spark, "source_events", [make_event(1, event_type="hourly_digest")]
    )

    report_df = job.run_reconciliation(
        events_df.withColumn("page_url", lit("xy")), catalog, str(tmp_path), AS_OF
    )

    assert_rows_equal(
        report_df.select("view_name", "status", "rows_after"),
        [(name, "repaired", 1) for name in ("by_url", "hourly", "others")]
        + [
            (name, "unusable", None)
            for name in ("misspelt", "unfinished", "wrong_type")
        ],
    )
    alert = (
        Outbox(spark, f"{tmp_path}/outbox")
        .read()
        .filter("kind = 'alert'")
        .first()
        .detail
    )
    assert [line.split(":")[0] for line in alert.splitlines()] == [
        "misspelt cannot be audited",
        "unfinished cannot be audited",
        "wrong_type cannot be audited",
    ]


def test_reruns_after_late_events_keep_one_digest_and_all_reports(
    spark, catalog, tmp_path
):
    store_view(catalog, CALLS)
    for events in (
        [],
        [make_call_event(1)],
        [make_call_event(1), make_call_event(2)],
        [make_call_event(1), make_call_event(2)],
    ):
        job.run_reconciliation(
            make_df(spark, "source_events", events), catalog, str(tmp_path), AS_OF
        )

    notifications_df = Outbox(spark, f"{tmp_path}/outbox").read()
    assert_rows_equal(
        notifications_df.select("kind", "detail"),
        [("digest", "stat_calls (for 2 days)")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/reconciliations").select("attempt", "status"),
        [(1, "ok"), (2, "repaired"), (3, "repaired"), (4, "ok")],
    )


def test_retry_after_post_repair_crash_notifies_exactly_once(spark, catalog, tmp_path):
    booking = {"event_type": "booking", "object_id": "page", "ev_source_id": "referrer"}
    profile = {"object_type": "prof", "object_id": "page"}
    events_df = make_df(
        spark,
        "source_events",
        [make_event(1, **booking)] * 2
        + [
            make_event(1, 10, **profile),
            make_event(2, **booking),
            make_event(31, **booking),
        ]
        + [make_event(3, object_type="corp")],
    )
    store_view(
        catalog,
        PROF,
        [make_event(1, 5, prof_id="purged"), make_event(2, prof_id="wrong")],
    )
    store_view(catalog, CORP, [])
    unaffected_files = list_data_files(
        tmp_path / "views/stat_prof/event_date=2024-10-21"
    )

    def run_job():
        return job.run_reconciliation(events_df, catalog, str(tmp_path), AS_OF)

    with pytest.raises(SimulatedCrash), inject_crash(job, "repair", after=True):
        run_job()
    run_job()
    files_after_retry = list_data_files(tmp_path / "views")

    assert_rows_equal(
        run_job(),
        [(PROF.name, "ok", 0, 0, 0, 0, 4, 4), (CORP.name, "alert", 1, 0, 1, 1, 0, 0)],
    )
    assert_rows_equal(
        catalog.stored_rows([PROF]).select("prof_id"),
        [("referrer",), ("referrer",), ("page",), ("wrong",)],
    )
    assert_rows_equal(
        Outbox(spark, f"{tmp_path}/outbox").read().select("detail"),
        [("stat_prof (for 1 day)",), ("stat_corp for 1 day",)],
    )
    assert list_data_files(tmp_path / "views") == files_after_retry
    assert (
        list_data_files(tmp_path / "views/stat_prof/event_date=2024-10-21")
        == unaffected_files
    )


def test_two_way_repair_drops_orphan_partitions(spark, catalog, tmp_path):
    store_view(
        catalog, CALLS, [make_call_event(1), make_call_event(2), make_call_event(4)]
    )
    events_df = make_df(spark, "source_events", [make_call_event(1)])

    report_df = job.run_reconciliation(
        events_df, catalog, str(tmp_path), AS_OF, 3, two_way=True
    )

    assert_rows_equal(report_df, [(CALLS.name, "repaired", 1, 1, 1, 0, 3, 2)])
    assert not (tmp_path / "views/stat_calls/event_date=2024-10-21").exists()
    catalog.drop_days(CALLS.name, [AS_OF - timedelta(2)])


def test_repair_does_not_overwrite_unpartitioned_table(spark, catalog):
    df = make_df(spark, "view_rows", [make_call_event(40)]).drop("view_name")
    df.write.saveAsTable(catalog.table(CALLS.name), format="parquet")
    catalog.declare(CALLS)

    with pytest.raises(ValueError, match="partitioned by event_date"):
        job.run_repair(
            make_df(spark, "source_events", [make_call_event(1)]), catalog, AS_OF
        )
    assert catalog.stored_rows([CALLS]).count() == 1
