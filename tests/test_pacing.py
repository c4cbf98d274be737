from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from opstally.operators.pacing import series
from opstally.operators.pacing.comparison import compare_with_best_year
from opstally.operators.pacing.headline import build_headlines
from opstally.operators.pacing.periods import ReportingPeriod, get_reporting_period
from opstally.operators.pacing.projection import project_to_month_end, with_projection
from opstally.plans.pacing import run_pacing_from_payments, run_pacing_report
from opstally.queries import AS_OF, pacing, pacing_sql
from tests.feeds import OCTOBER, make_october_revenue, make_weekday_calendar
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    make_df,
    write_tables,
)


def make_marked_series(spark, rows):
    return series.to_marked_series(make_df(spark, "daily_revenue", rows)).filter(
        "metric = 'total'"
    )


def compute_pacing(series_df):
    projection_df = project_to_month_end(
        series_df, series_df.withColumn("prediction", lit(12.0)), OCTOBER
    )
    return with_projection(
        compare_with_best_year(series_df.filter("is_settled"), OCTOBER), projection_df
    )


HISTORY = make_october_revenue(2022, [10, 10, 10]) + make_october_revenue(
    2023, [20, 20, 10]
)


def test_compares_month_with_best_year_and_adds_projection(spark):
    series_df = make_marked_series(
        spark, HISTORY + make_october_revenue(2024, [25, 15, 20, 10, 8, None])
    )
    columns = [
        "day_diff",
        "best_year_total",
        "is_filled",
        "current_total",
        "cumsum_diff",
    ]
    assert_rows_equal(
        compute_pacing(series_df).select("work_day", *columns, "predict_total_sum"),
        [
            (1, 25.0, 20.0, False, 25.0, 25.0, None),
            (2, -25.0, 40.0, False, 40.0, 0.0, None),
            (3, 100.0, 50.0, False, 60.0, 20.0, None),
            (4, None, 50.0, True, 70.0, 40.0, 70.0),
            (5, None, None, None, None, None, 82.0),
            (6, None, None, None, None, None, 94.0),
        ],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([25, 15, 20, 10, 8, None], (4, "+ 40", "0.0 (+ 40%)", 94.0, None, False)),
        ([25, 15, 20, 10, 0.1, None], (3, "+ 20", "0.0 (+ 20%)", 96.0, None, False)),
        ([10, 10, 10, 10, 10.4, 9], (5, "- 0", "0.0 (- 0%)", 62.4, "0.0", True)),
        (
            [250_000, 0, 0, 0, 0, -250_060, 900],
            (6, "- 220", "0.2 (- 220%)", -48.0, "0.0", False),
        ),
        ([None, None], (None, None, None, 24.0, None, False)),
    ],
)
def test_headlines(spark, values, expected):
    series_df = make_marked_series(spark, HISTORY + make_october_revenue(2024, values))
    headlines_df = build_headlines(
        compute_pacing(series_df),
        series.compute_cutoffs(series_df, OCTOBER),
        month_work_days=6,
    )
    columns = [
        "headline",
        "peak_label",
        "final_forecast",
        "forecast_label",
        "show_forecast_line",
    ]
    assert_rows_equal(headlines_df.select("last_work_day", *columns), [expected])


def test_trims_two_rows_only_when_last_value_is_below_two_percent_of_mean(spark):
    cases = {
        1: ([49, 100, 1], 2, 1),
        2: ([49, 100.01, 1], 1, 2),
        3: ([5, None, 5, None, -1, None], 1, 2),
        4: ([0, 0, 0], 2, 1),
        5: ([-5], None, 1),
        6: ([None], None, 0),
    }
    rows = [
        row
        for market, case in cases.items()
        for row in make_october_revenue(2024, case[0], market)
    ]
    cutoffs_df = series.compute_cutoffs(
        make_marked_series(spark, reversed(rows)), OCTOBER
    )
    assert_rows_equal(
        cutoffs_df.select("market_id", "last_day", "rows_trimmed"),
        [(market, *case[1:]) for market, case in cases.items()],
    )


def test_comparison_handles_ties_refunds_zero_baselines_and_missing_history(spark):
    rows = [
        *make_october_revenue(2021, [30, -25], market=1),
        *make_october_revenue(2022, [10, 20], market=1),
        *make_october_revenue(2023, [0], market=2),
        *(
            row
            for market in (1, 2, 3)
            for row in make_october_revenue(2024, [15, 9], market)
        ),
    ]
    comparison_df = compare_with_best_year(
        make_marked_series(spark, rows), OCTOBER
    ).filter("work_day = 1")
    assert_rows_equal(
        comparison_df.select(
            "market_id", "best_year", "is_filled", "day_diff", "cumsum_diff"
        ),
        [
            (1, 2021, False, -50.0, -50.0),
            (2, 2023, False, None, None),
            (3, None, False, None, None),
        ],
    )


def test_first_two_workdays_report_previous_month(spark):
    calendar_df = make_df(
        spark,
        "work_calendar",
        make_weekday_calendar(date(2023, 12, 1), date(2024, 1, 31)),
    )
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert get_reporting_period(calendar_df, date(2024, 1, 2)) == ReportingPeriod(
        december, 21, True
    )
    assert get_reporting_period(calendar_df, date(2024, 1, 3)) == ReportingPeriod(
        january, 23, True
    )
    assert get_reporting_period(calendar_df, date(2023, 12, 2)) == ReportingPeriod(
        date(2023, 11, 1), None, False
    )
    with pytest.raises(ValueError, match="does not cover"):
        get_reporting_period(calendar_df, date(2024, 2, 1))


def test_weekend_payments_roll_up_to_friday_and_future_workdays_are_null(
    spark, tmp_path
):
    def make_payment(day, market=1):
        payload = '{"day_sum": 10, "reputation_sum": 1}'
        return f"{day}-{market}", payload, market, datetime(2024, 10, day)

    data_dir = write_tables(
        tmp_path,
        work_calendar=make_weekday_calendar(OCTOBER, date(2024, 10, 8)),
        billing_transactions=[
            make_payment(4),
            make_payment(6),
            make_payment(8),
            make_payment(3, market=None),
        ],
    )
    totals_df = pacing.workday_series(spark, data_dir, date(2024, 10, 7)).filter(
        "metric = 'total'"
    )
    zero, paid = Decimal("0.00"), Decimal("22.00")
    later_days_df = totals_df.filter("work_day >= 3")
    assert_rows_equal(
        later_days_df.select("work_day", "days_in_data", "daily_value", "cum_value"),
        [
            (3, 1, zero, zero),
            (4, 3, paid, paid),
            (5, 1, zero, paid),
            (6, 1, None, None),
        ],
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def test_report_matches_sql_and_projects_from_last_total(
    spark, data_dir, tmp_path, model_dir
):
    report_df = run_pacing_report(spark, data_dir, str(tmp_path), model_dir, AS_OF)

    actuals_df = report_df.drop("predict_total_sum", "predict_percent_of_budget")
    assert_matches_sql(actuals_df, pacing_sql.PACING_REPORT_ACTUALS, data_dir)
    key_cols = [*series.SERIES, "work_day"]
    projected_df = report_df.filter("predict_total_sum IS NOT NULL")
    baseline_df = pacing.forecast_to_month_end(spark, data_dir)
    assert_rows_equal(
        projected_df.select(key_cols), baseline_df.select(key_cols).collect()
    )
    assert not projected_df.filter("predict_total_sum = current_total").isEmpty()


def test_rerun_overwrites_only_its_run_date_partition(
    spark, small_dir, tmp_path, model_dir
):
    def run_report(run_date):
        return run_pacing_report(spark, small_dir, str(tmp_path), model_dir, run_date)

    september_count = run_report(date(2024, 10, 2)).count()
    october_count = run_report(AS_OF).count()
    report_files = list_data_files(tmp_path / "pacing_report/run_date=2024-10-02")
    model_files = list_data_files(model_dir)
    run_report(AS_OF)

    assert (
        spark.read.parquet(f"{tmp_path}/pacing_report").count()
        == september_count + october_count
    )
    assert (
        list_data_files(tmp_path / "pacing_report/run_date=2024-10-02") == report_files
    )
    assert list_data_files(model_dir) == model_files
    headlines_df = spark.read.parquet(f"{tmp_path}/pacing_headlines")
    assert not headlines_df.filter(
        "caption = 'Total revenue for October from 1 to 22'"
    ).isEmpty()
    assert_rows_equal(
        headlines_df.select("run_date", "report_month").distinct(),
        [(date(2024, 10, 2), date(2024, 9, 1)), (AS_OF, OCTOBER)],
    )


def test_backdated_report_excludes_later_values(spark, small_dir, tmp_path, model_dir):
    report_df = run_pacing_report(
        spark, small_dir, str(tmp_path), model_dir, date(2024, 10, 10)
    )
    assert (
        report_df.filter("current_total IS NOT NULL").agg(F.max("work_day")).first()[0]
        == 7
    )


def test_report_from_payments_matches_sql(spark, data_dir):
    report_df = pacing.payments_to_pacing_report(spark, data_dir)
    actuals_df = report_df.drop("predict_total_sum", "predict_percent_of_budget")
    assert_matches_sql(actuals_df, pacing_sql.PAYMENT_REPORT_ACTUALS, data_dir)


def test_late_arriving_payment_updates_feed_and_report_without_duplicates(
    spark, tmp_path
):
    payments = [
        (str(day), '{"day_sum": 30}', 1, datetime(2024, 10, day)) for day in (3, 2, 1)
    ]
    for payment_count, expected_totals in (2, (0.0, 30.0)), (3, (30.0, 60.0)):
        data_dir = write_tables(
            tmp_path / "in",
            work_calendar=make_weekday_calendar(OCTOBER, date(2024, 10, 3)),
            daily_revenue=make_october_revenue(2023, [20, 20])
            + make_october_revenue(2024, [999, 999, 999]),
            billing_transactions=payments[:payment_count],
        )
        output_dir = f"{tmp_path}/out"
        report_df = run_pacing_from_payments(
            spark, data_dir, output_dir, date(2024, 10, 3), OCTOBER
        )
        assert_rows_equal(
            report_df.filter("metric = 'total'").select(
                "work_day", "best_year_total", "current_total"
            ),
            [
                (1, 20.0, expected_totals[0]),
                (2, 40.0, expected_totals[1]),
                (3, 40.0, None),
            ],
        )
        assert spark.read.parquet(f"{output_dir}/revenue_feed").count() == 5


def test_publishes_nothing_on_non_workday(spark, small_dir, tmp_path):
    sunday = date(2024, 10, 20)
    assert run_pacing_report(
        spark, small_dir, str(tmp_path), str(tmp_path), sunday
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_rejects_feed_with_duplicate_market_and_date(spark, tmp_path):
    calendar = make_weekday_calendar(OCTOBER, AS_OF)
    data_dir = write_tables(
        tmp_path,
        work_calendar=calendar,
        daily_revenue=make_october_revenue(2024, [1]) * 2,
    )
    with pytest.raises(
        SparkRuntimeException, match='several rows .*"market_id":1.*2024-10-01'
    ):
        run_pacing_report(
            spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/out/models", AS_OF
        )
    assert not (tmp_path / "out").exists()
