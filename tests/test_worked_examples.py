"""Report tests using small synthetic datasets and hand-calculated expected values."""

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from opstally.operators.experiments.sizing import Design
from opstally.queries import AS_OF, assignment, experiments, pacing, reconcile, tables
from tests.feeds import OCTOBER, make_october_revenue, make_weekday_calendar
from tests.support import assert_rows_equal, write_tables

NOON = datetime(2024, 10, 23, 12)
CALENDAR = make_weekday_calendar(OCTOBER, date(2024, 10, 31))


def make_budget(market_id, amount, year=2024):
    return market_id, year, 10, Decimal(amount)


def select_totals(report, *columns):
    return report.filter("metric = 'total'").select(*columns)


def make_event(event_id, days_ago=1, **overrides):
    event_date = AS_OF - timedelta(days_ago)
    event_time = datetime.combine(event_date, time(9))
    return {
        "event_id": event_id,
        "event_date": event_date,
        "event_time": event_time,
        **overrides,
    }


def make_visit_events(arm, visitor_ids, booking_count, days_ago=1):
    """Build one event per visitor: bookings for the first ``booking_count``, calls for the rest."""
    event_types = [
        "booking" if index < booking_count else "call"
        for index in range(len(visitor_ids))
    ]
    return [
        make_event(1_000 * visitor_id + ord(arm), days_ago, experiment="x", arm=arm)
        | {"visitor_id": visitor_id, "event_type": event_type}
        for visitor_id, event_type in zip(visitor_ids, event_types)
    ]


def test_budget_outlook_uses_work_calendar_and_flags_stalled_feeds(spark, tmp_path):
    current = [10] * 17 + [None] * 6
    stalled = [10] * 4 + [None] * 19
    feeds = {1: current, 2: current, 3: current, 4: stalled}
    data_dir = write_tables(
        tmp_path,
        work_calendar=CALENDAR,
        daily_revenue=[
            row
            for market_id in feeds
            for row in make_october_revenue(2024, feeds[market_id], market_id)
        ],
        revenue_budget=[
            make_budget(*pair) for pair in enumerate([160, 230, 300, 300, 300], 1)
        ],
    )
    columns = (
        "market_id",
        "work_days_behind",
        "work_days_left",
        "needed_per_day",
        "outlook",
    )
    assert_rows_equal(
        select_totals(pacing.budget_outlook(spark, data_dir), *columns),
        [
            (1, 0, 7, None, "met"),
            (2, 0, 7, 10.0, "on_track"),
            (3, 0, 7, 20.0, "at_risk"),
            (4, 13, 7, None, "stalled"),
            (5, None, 7, None, "no_data"),
        ],
    )


@pytest.fixture(scope="module")
def three_years(tmp_path_factory):
    """Write October revenue and budgets for 2022-2024.

    Market 1's cumulative revenue peaks at 40 in 2022 and 30 in 2023. Including market 2 makes
    2023 the best prior year company-wide.
    """
    return write_tables(
        tmp_path_factory.mktemp("years"),
        daily_revenue=[
            *make_october_revenue(2022, [10, 30, -35]),
            *make_october_revenue(2023, [20, 10]),
            *make_october_revenue(2024, [15, 15, 30, 7]),
            *make_october_revenue(2023, [20], market=2),
            *make_october_revenue(2024, [5, 5, 5, 5], market=2),
        ],
        revenue_budget=[
            make_budget(1, 40, 2022),
            make_budget(1, 60, 2023),
            make_budget(1, 9),
            make_budget(1, 100),
        ],
    )


def test_best_prior_period(spark, three_years):
    report = pacing.best_prior_period(spark, three_years)
    assert_rows_equal(
        select_totals(report, "market_id", "best_year", "peak", "best_year_rows"),
        [(1, 2022, 40, 3), (2, 2023, 20, 1)],
    )


def test_workday_year_pivot(spark, three_years):
    report = pacing.workday_year_pivot(spark, three_years).filter("market_id = 1")
    assert_rows_equal(
        report.select("work_day", "y2021", "y2022", "y2023", "y2024"),
        [(1, None, 10, 20, 15), (2, None, 30, 10, 15), (3, None, -35, None, 30)]
        + [(4, None, None, None, 7)],
    )


def test_pacing_backfill(spark, three_years):
    report = pacing.pacing_backfill(spark, three_years).filter(
        "market_id = 1 AND work_day <= 2"
    )
    assert_rows_equal(
        select_totals(report, "cal_year", "work_day", "best_year", "cumsum_diff"),
        [(2022, 1, None, None), (2022, 2, None, None), (2023, 1, 2022, 100.0)]
        + [(2023, 2, 2022, -25.0), (2024, 1, 2022, 50.0), (2024, 2, 2022, -25.0)],
    )


def test_company_pacing(spark, three_years):
    report = pacing.company_pacing(spark, three_years)
    assert_rows_equal(
        select_totals(
            report,
            "work_day",
            "best_year",
            "current_total",
            "cumsum_diff",
            "percent_of_budget",
        ),
        [
            (1, 2023, 20, -50.0, 20.0),
            (2, 2023, 40, -20.0, 40.0),
            (3, 2023, 75, 50.0, 75.0),
        ],
    )


def test_budget_history(spark, three_years):
    report = pacing.budget_history(spark, three_years)
    assert_rows_equal(
        select_totals(report, "cal_year", "actual", "percent_of_budget", "reached_on"),
        [(2022, 5, 12.5, date(2022, 10, 2)), (2023, 30, 50.0, None)],
    )


def test_revenue_feed_check(spark, tmp_path):
    first_row, _, *remaining_rows = make_october_revenue(2024, [1, 1, None, 1, 1])
    data_dir = write_tables(
        tmp_path, work_calendar=CALENDAR, daily_revenue=[first_row, *remaining_rows]
    )
    assert_rows_equal(
        pacing.revenue_feed_check(spark, data_dir).selectExpr(
            "day(revenue_date)", "problem"
        ),
        [(2, "missing_workday"), (3, "no_value"), (4, "cumulative_mismatch")]
        + [(5, "cumulative_mismatch"), (5, "not_a_workday")],
    )


def test_month_end_forecast_replay(spark, tmp_path):
    """The feed covers October 1-10, in which Tuesday, Wednesday and Thursday each occur twice."""
    feed = make_october_revenue(2024, [10, 20, 30, 0.1, 1, 1, 1, 1, 1, 34.9])
    calendar = make_weekday_calendar(OCTOBER, date(2024, 11, 1))
    data_dir = write_tables(tmp_path, work_calendar=calendar, daily_revenue=feed)
    report = pacing.month_end_forecast_replay(spark, data_dir, date(2024, 11, 1))
    assert_rows_equal(
        select_totals(
            report.filter("day(run_date) < 5"),
            "run_date",
            "last_work_day",
            "percent_of_actual",
        ),
        [
            (date(2024, 10, 3), 2, 60.0),
            (date(2024, 10, 4), 2, 60.0),
            (date(2024, 11, 1), 9, 95.1),
        ],
    )


@pytest.fixture(scope="module")
def four_deals(tmp_path_factory):
    def make_log_entry(deal_id, manager_id=1, org_count=1, offset_hours=0):
        return (
            f"{deal_id}{offset_hours}",
            deal_id,
            NOON + timedelta(hours=offset_hours),
            manager_id,
            org_count,
            [],
        )

    return write_tables(
        tmp_path_factory.mktemp("deals"),
        crm_deals=[
            ("a", "won", None, ["t1", "t1", None]),
            ("b", "won", None, ["t1", "t2"]),
            ("c", "won", None, ["unbilled"]),
            ("d", "lost", None, ["t3"]),
        ],
        billing_transactions=[
            (txn_id, '{"features": {}}') for txn_id in ("t1", "t2", "t3")
        ],
        deal_requests=[
            (request_id, deal_id, NOON) for request_id, deal_id in enumerate("aacd")
        ],
        manager_roster=[(1, 0)],
        assignment_log=[
            make_log_entry("a", 9, 9, -1),
            *map(make_log_entry, "abde"),
            make_log_entry("c", manager_id=9),
        ],
    )


def test_deal_billing_gaps(spark, four_deals):
    assert_rows_equal(
        assignment.deal_billing_gaps(spark, four_deals),
        [
            ("t1", "shared", 2, "a"),
            ("unbilled", "not_billed", 1, "c"),
            ("t3", "unclaimed", 0, None),
        ],
    )


def test_scan_by_keys(spark, four_deals):
    assert_rows_equal(
        tables.scan_by_keys(spark, four_deals).select("txn_id"), [("t1",), ("t3",)]
    )


def test_stale_assignments(spark, four_deals):
    assert_rows_equal(
        assignment.stale_assignments(spark, four_deals).select("crm_deal_id", "reason"),
        [
            ("b", "size_changed"),
            ("c", "manager_left"),
            ("d", "not_won"),
            ("e", "deal_not_found"),
        ],
    )


@pytest.fixture(scope="module")
def damaged_calls(tmp_path_factory):
    """Write four calls for one page and a view with event 2 missing, 3 duplicated and 4 altered."""
    intact, missing, duplicated, altered = calls = [
        make_event(
            event_id,
            days_ago,
            event_type="call",
            view_name="stat_calls",
            object_id="page",
        )
        for event_id, days_ago in enumerate([1, 1, 2, 3], 1)
    ]
    stored_rows = [intact, duplicated, duplicated, altered | {"prof_id": "wrong"}]
    return write_tables(
        tmp_path_factory.mktemp("calls"), source_events=calls, view_rows=stored_rows
    )


def test_audit_calendar(spark, damaged_calls):
    report = reconcile.audit_calendar(spark, damaged_calls)
    assert_rows_equal(
        report.select("source_rows", "stored_rows", "percent_present"),
        [(2, 1, 50.0), (1, 2, 200.0), (1, 1, 100.0)] + [(0, 0, None)] * (4 * 30 - 3),
    )


def test_audit_row_values(spark, damaged_calls):
    report = reconcile.audit_row_values(spark, damaged_calls)
    assert_rows_equal(
        report.select("event_id", "prof_id", "source_copies", "stored_copies"),
        [(2, None, 1, 0), (3, None, 1, 2), (4, None, 1, 0), (4, "wrong", 0, 1)],
    )


def test_view_error_by_object(spark, damaged_calls):
    report = reconcile.view_error_by_object(spark, damaged_calls)
    assert_rows_equal(report, [("stat_calls", "page", 4, 4, 2, 0.0)])


@pytest.fixture(scope="module")
def two_arms(tmp_path_factory):
    """Write an experiment where 25% of 24 control and 50% of 16 treatment visitors convert.

    One visitor appears in both arms.
    """
    events = [
        *make_visit_events("A", range(20), 5, days_ago=2),
        *make_visit_events("B", range(100, 110), 5, days_ago=2),
        *make_visit_events("A", range(20, 24), 1),
        *make_visit_events("B", [*range(110, 115), 23], 3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("arms"), source_events=events + events[:3]
    )


def test_sample_ratio_check(spark, two_arms):
    report = experiments.sample_ratio_check(spark, two_arms)
    assert_rows_equal(
        report.select("only_a", "only_b", "in_both", "z_stat", "is_uneven"),
        [(23, 15, 1, 4 / math.sqrt(38 / 4), False)],
    )


def test_experiment_daily_readout(spark, two_arms):
    report = experiments.experiment_daily_readout(spark, two_arms)
    assert_rows_equal(
        report.select("trials_a", "successes_a", "trials_b", "successes_b", "z_stat"),
        [
            (20, 5, 10, 5, -0.25 / math.sqrt(1 / 3 * 2 / 3 * (1 / 20 + 1 / 10))),
            (24, 6, 16, 8, -0.25 / math.sqrt(0.35 * 0.65 * (1 / 24 + 1 / 16))),
        ],
    )


# For a lift from 0.25 to 0.75, Cohen's h is pi / 3, so n per arm is 2 * (2.8016 / h)^2 = 14.3.
def test_experiment_progress(spark, two_arms):
    report = experiments.experiment_progress(spark, two_arms, [0.5])
    assert_rows_equal(
        report.drop("experiment", "min_effect"),
        [(24, 16, 0.25, 14, date(2024, 10, 22))],
    )


def test_experiment_duration_uses_control_baseline_and_total_traffic(spark, two_arms):
    report = experiments.experiment_duration(spark, two_arms, Design([0.5]))
    assert_rows_equal(
        report.select("month_size", "total_size", "duration_days"), [(39, 28, 22)]
    )


def test_sample_size_deduplicates_custom_grid_and_uses_report_effect_type(
    spark, two_arms
):
    absolute_report = experiments.sample_size_absolute(
        spark, two_arms, Design([0.5, 0.5])
    )
    relative_report = experiments.sample_size_relative(spark, two_arms, Design([2.0]))
    assert_rows_equal(
        absolute_report.union(relative_report).select("group_a"), [(14,), (14,)]
    )
