"""Tests for assigning managers to requests, independently and in arrival order."""

from collections import Counter
from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from opstally.operators.assignment import in_order
from opstally.operators.assignment.in_order import (
    POOL_LEDGER_KEYS,
    SHARED_LEDGER_KEYS,
    assign_in_order,
)
from opstally.operators.assignment.log import with_joined_labels
from opstally.operators.assignment.rules import Policy
from opstally.plans.assignment import read_facts, run_assignment, run_decision_records
from opstally.queries import assignment
from opstally.sources.assignment_log import AssignmentLog
from opstally.sources.stored import StoredTable
from opstally.sources.tables import Inputs, read_table
from tests.assignment_by_hand import (
    COLUMNS,
    make_high_contention_tables,
    compute_reference_assignments,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    inject_crash,
    write_tables,
)

NOON = datetime(2024, 10, 23, 12)
POOL_DAY_KEY = "ts::DATE, pool"


def make_request(request_id, deal_id, manager_ids=(10, 11, 12, 13), pool="team", day=0):
    return (
        request_id,
        deal_id,
        NOON + timedelta(days=day, minutes=request_id),
        list(manager_ids),
        None,
        pool,
    )


def write_assignment_tables(data_dir, requests, log_entries=(), count=2):
    """Write input tables with won deals 'a' to 'd' and four managers, each at or over a different cap."""
    loads = {10: (100, 19, 5), 11: (100, 18, 13), 12: (139, 5, 5), 13: (100, 5, 5)}
    renewal = ("продление2", "premium_lite")
    return write_tables(
        data_dir,
        deal_requests=requests,
        crm_deals=[(deal_id, "won", None, ["txn"]) for deal_id in "abcd"],
        billing_transactions=[("txn", f'{{"count": {count}, "features": {{}}}}')],
        manager_roster=[
            (manager_id, total) for manager_id, (total, _, _) in loads.items()
        ],
        renewal_plan=[
            (manager_id, f"org{org}", *period, *renewal)
            for manager_id, (_, start_count, end_count) in loads.items()
            for period, org_count in [
                ((NOON, None), start_count),
                ((None, NOON + timedelta(30)), end_count),
            ]
            for org in range(org_count)
        ],
        activity_log=[
            (m, "user", NOON - timedelta(183 if m == 11 else 182)) for m in loads
        ],
        assignment_log=[("opening", "old", NOON, 13, 2, []), *log_entries],
    )


def test_assignments_update_load_and_repeated_deal_releases_previous_load(
    spark, tmp_path
):
    data_dir = write_assignment_tables(
        tmp_path, [make_request(1, "a"), make_request(2, "b"), make_request(3, "a")]
    )
    assert_rows_equal(
        assignment.assign_deals(spark, data_dir),
        [
            (1, "a", None, 2, 11, "novice"),
            (2, "b", None, 2, 13, "today_orgs_less_than_3"),
            (3, "a", None, 2, 11, "novice"),
        ],
    )


def test_rejected_repeat_keeps_previous_assignment_and_load_resets_daily(
    spark, tmp_path
):
    same_day_requests = [
        make_request(1, "a"),
        make_request(2, "a", [99]),
        make_request(3, "b"),
    ]
    requests = [*same_day_requests, make_request(4, "c", [11], day=1)]
    decisions_df = assignment.assign_deals(
        spark, write_assignment_tables(tmp_path, requests)
    )
    assert_rows_equal(
        decisions_df.select(
            "request_id", "reject_reason", "manager_id", "unapplied_filters"
        ),
        [
            (1, None, 11, "novice"),
            (2, "no_candidates", None, None),
            (3, None, 13, "today_orgs_less_than_3"),
            (4, None, 11, "novice"),
        ],
    )


def test_caps_and_novice_days_are_configurable(spark, tmp_path):
    policy = Policy(
        start_month_cap=21, end_month_cap=1, total_cap=103, daily_cap=2, novice_days=184
    )
    candidates_df = assignment.soft_filter_cascade(
        spark, write_assignment_tables(tmp_path, [make_request(1, "a")]), policy
    )
    assert_rows_equal(
        candidates_df,
        [(1, manager_id, "end_month_orgs_less_than_1") for manager_id in (10, 11)],
    )


def test_max_bigint_org_count_does_not_fail_job(spark, tmp_path):
    data_dir = write_assignment_tables(
        tmp_path,
        [make_request(1, "a", [11]), make_request(2, "b", [11])],
        count=2**63 - 1,
    )
    decisions_df = assignment.assign_deals_by_pool(spark, data_dir)
    assert_rows_equal(
        decisions_df.select("orgs_in_deal", "manager_id"), [(2**63 - 1, 11)] * 2
    )


def test_selection_is_uniform_despite_duplicate_candidates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        deal_requests=[
            (request_id, "a", NOON, [1, 1, 1, 2, 3], None, "t")
            for request_id in range(3000)
        ],
        crm_deals=[("a", "won", None, ["unbilled"])],
        manager_roster=[(1, 0), (2, 0), (3, None)],
    )
    selection_counts = Counter(
        row.manager_id for row in assignment.choose_manager(spark, data_dir).collect()
    )
    assert all(900 < selection_counts[manager_id] < 1100 for manager_id in (1, 2, 3))


def test_suggestions_match_per_request_reference(spark, data_dir):
    suggestions_df = assignment.choose_manager(spark, data_dir)
    candidate_counts = Counter(
        row[0] for row in assignment.soft_filter_cascade(spark, data_dir).collect()
    )
    assert_rows_equal(
        suggestions_df,
        [
            (
                request_id,
                reason,
                candidate_counts.get(request_id),
                manager_id,
                skipped_rules,
            )
            for request_id, reason, _, manager_id, skipped_rules in compute_reference_assignments(
                data_dir, "request_id"
            )
        ],
    )


def test_shared_log_assignments_match_reference(spark, data_dir):
    assert_rows_equal(
        assignment.assign_deals(spark, data_dir).select(*COLUMNS),
        compute_reference_assignments(data_dir),
    )


def test_per_pool_assignments_match_reference(spark, data_dir):
    decisions_df = assignment.assign_deals_by_pool(spark, data_dir)
    assert_rows_equal(
        decisions_df.select(*COLUMNS),
        compute_reference_assignments(data_dir, POOL_DAY_KEY, draw_by="deal_id"),
    )


@pytest.mark.parametrize(
    ("ledger", "hot_deal", "max_offers_per_task"),
    [
        (SHARED_LEDGER_KEYS, True, 10_000),
        (POOL_LEDGER_KEYS, True, 10_000),
        (SHARED_LEDGER_KEYS, False, 100),
        (SHARED_LEDGER_KEYS, True, 100),
        (POOL_LEDGER_KEYS, True, 50),
    ],
)
def test_high_contention_ledgers_match_reference_regardless_of_partitioning(
    spark, tmp_path, ledger, hot_deal, max_offers_per_task
):
    data_dir = write_tables(
        tmp_path, **make_high_contention_tables(max_offers_per_task, hot_deal=hot_deal)
    )
    decisions_df = assign_in_order(
        read_table(spark, data_dir, "deal_requests"),
        read_facts(spark, data_dir),
        ledger=ledger,
        max_offers_per_task=max_offers_per_task,
    )
    expected = compute_reference_assignments(
        data_dir, "ts::DATE" if ledger == SHARED_LEDGER_KEYS else POOL_DAY_KEY
    )
    assert_rows_equal(with_joined_labels(decisions_df).select(*COLUMNS), expected)


def test_day_splits_into_independent_groups_unless_linked_by_logged_or_repeated_deal(
    spark, tmp_path
):
    def count_groups(requests, log_entries):
        data_dir = write_assignment_tables(tmp_path, requests, log_entries)
        with mock.patch.object(
            in_order, "take_turns", wraps=in_order.take_turns
        ) as take_turns_spy:
            decisions_df = assignment.assign_deals_by_pool(spark, data_dir, Policy())
        assert_rows_equal(
            decisions_df.select(*COLUMNS), compute_reference_assignments(data_dir)
        )
        steps_df, group_keys, num_tasks = take_turns_spy.call_args.args
        assert num_tasks > 1
        return steps_df.select(*group_keys).distinct().count()

    independent_requests = [
        make_request(request_id, deal_id, [10 + request_id])
        for request_id, deal_id in enumerate("abcd")
    ]
    assert count_groups(independent_requests, []) == 4
    assert (
        count_groups(
            [*independent_requests, make_request(4, "c", [13])],
            [("held", "a", NOON, 11, 9, [])],
        )
        == 2
    )


def test_decision_records_match_reference_with_in_memory_inputs(spark, tmp_path):
    tables = make_high_contention_tables(seed=5, hot_deal=True)
    inputs = Inputs({name: make_df(spark, name, rows) for name, rows in tables.items()})

    run_decision_records(spark, inputs, f"{tmp_path}/out")
    records_df = with_joined_labels(
        run_decision_records(spark, inputs, f"{tmp_path}/out")
    )

    reference_rows = compute_reference_assignments(
        write_tables(tmp_path / "in", **tables), columns=records_df.columns
    )
    assert_rows_equal(records_df, [row for row in reference_rows if row[1]])
    floored_rows = (
        records_df.filter("was_floored").select("request_id", "deal_id").collect()
    )
    warnings_df = spark.read.parquet(f"{tmp_path}/out/duration_warnings")
    expected = [(request_id, [deal_id]) for request_id, deal_id in floored_rows]
    assert_rows_equal(warnings_df.select("request_id", "transaction_ids"), expected)


def test_incremental_run_reads_only_log_partitions_for_its_dates(spark, tmp_path):
    old_entries = [("old", "b", NOON - timedelta(9), 10, 1, [])]
    run_assignment(
        spark,
        write_assignment_tables(tmp_path / "in", [make_request(1, "a")], old_entries),
        f"{tmp_path}/out",
    )
    log_dir = tmp_path / "out/assignment_log"
    for data_file in list_data_files(log_dir):
        (log_dir / data_file).write_text("deliberately corrupted")

    next_day_dir = write_assignment_tables(
        tmp_path / "in", [make_request(2, "a", [11], day=1)], old_entries
    )
    run_assignment(spark, next_day_dir, f"{tmp_path}/out")

    log_df = AssignmentLog(spark, str(log_dir)).read([date(2024, 10, 24)])
    assert_rows_equal(log_df.select("crm_deal_id", "manager_id"), [("a", 11)])


def test_job_upserts_into_log_and_is_idempotent_after_crash(spark, tmp_path):
    yesterday = NOON - timedelta(1)
    initial_entries = [
        ("same-day-1", "a", NOON + timedelta(hours=5), 12, 1, []),
        ("same-day-2", "a", NOON, 10, 1, []),
        ("other-day-1", "a", yesterday, 12, 1, []),
        ("other-day-2", "a", yesterday, 10, 1, []),
    ]
    data_dir = write_assignment_tables(
        tmp_path / "in",
        [make_request(1, "a"), make_request(2, "nobody's")],
        initial_entries,
    )
    output_dir = tmp_path / "out"
    log = AssignmentLog(spark, f"{output_dir}/assignment_log")
    expected = [
        (date(2024, 10, 22), "a", 10, 1),
        (date(2024, 10, 22), "a", 12, 1),
        (date(2024, 10, 23), "a", 11, 2),
        (date(2024, 10, 23), "old", 13, 2),
    ]

    with pytest.raises(SimulatedCrash), inject_crash(StoredTable, "replace"):
        run_assignment(spark, data_dir, str(output_dir))
    run_assignment(spark, data_dir, str(output_dir))
    files_before_rerun = list_data_files(
        output_dir / "assignment_log" / "log_day=2024-10-22"
    )
    decisions_df = run_assignment(spark, data_dir, str(output_dir))

    assert_rows_equal(
        log.read().select("log_day", "crm_deal_id", "manager_id", "orgs_in_deal"),
        expected,
    )
    assert_rows_equal(
        decisions_df.select("request_id", "reject_reason"),
        [(1, None), (2, "deal_not_found")],
    )
    assert (
        list_data_files(output_dir / "assignment_log" / "log_day=2024-10-22")
        == files_before_rerun
    )


def test_overload_report_identifies_first_deal_over_cap(spark, tmp_path):
    def make_log_entry(entry_id, deal_id, minute, manager_id, org_count):
        return (
            entry_id,
            deal_id,
            NOON + timedelta(minutes=minute),
            manager_id,
            org_count,
            [],
        )

    data_dir = write_tables(
        tmp_path,
        manager_roster=[(1, 0)],
        assignment_log=[
            make_log_entry("e1", "a", 0, 1, 3),
            make_log_entry("e3", "c", 70, 1, 1),
            make_log_entry("e2", "b", 70, 1, 1),
            make_log_entry("e4", "moved", 0, 2, 9),
            make_log_entry("e5", "moved", 1, 3, 9),
            make_log_entry("e6", "at-cap", 2, 2, 3),
        ],
    )
    assert_rows_equal(
        assignment.manager_daily_overload(spark, data_dir).drop(
            "log_day", "crossed_at"
        ),
        [(1, 5, 3, "b", True), (3, 9, 1, "moved", False)],
    )


def test_skipped_rule_report_deduplicates_labels_and_ignores_nulls(spark, tmp_path):
    labels_by_deal = {
        "a": ["novice", "novice", "cap"],
        "b": [None],
        "c": [],
        "d": ["novice", None],
    }
    log_entries = [
        (deal_id, deal_id, NOON, 1, 2, labels)
        for deal_id, labels in labels_by_deal.items()
    ]
    report_df = assignment.skipped_rule_report(
        spark, write_tables(tmp_path, assignment_log=log_entries)
    )
    assert_rows_equal(
        report_df.drop("log_day"),
        [("novice", 2, 4, 0.5), ("cap", 1, 2, 0.25), ("none", 2, 4, 0.5)],
    )
