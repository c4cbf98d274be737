import math
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, month

from opstally.operators import forecast
from opstally.operators.forecast import ModelSettings
from opstally.operators.pacing.series import METRICS, SERIES, to_marked_series
from opstally.operators.tuning import CANDIDATE_SETTINGS, months_before
from opstally.plans.forecast import run_tuning
from opstally.queries import AS_OF, pacing_sql
from opstally.queries import forecast as reports
from opstally.queries.pacing import trim_unsettled
from opstally.session import session_settings
from opstally.sources.models import load_models, save_models
from tests.feeds import OCTOBER, make_weekday_calendar
from tests.support import assert_matches_sql, assert_rows_equal, make_df, write_tables

CALENDAR = make_weekday_calendar(date(2024, 9, 1), AS_OF)


def make_seasonal_revenue(last_value_date=AS_OF, distorted_from=date.max):
    """Generate daily revenue that triples on Fridays, with missing values and refunds.

    Markets vary widely in size. Market 4 has only nulls, and no market has reputation revenue.
    """
    rng, rows = random.Random(0), []
    for market, size in {1: 100, 2: 100_000, 3: -50, 4: None}.items():
        for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(305)):
            amount = (
                (size or 0) * (3 if day.weekday() == 4 else 1) * rng.uniform(0.9, 1.1)
            )
            amount *= 7 if day >= distorted_from else 1
            is_gap = rng.random() < 0.02 and day != last_value_date
            is_missing = is_gap or size is None or day > last_value_date
            value = None if is_missing else round(Decimal(amount), 2)
            rows.append(
                (
                    market,
                    day,
                    day.year,
                    day.month,
                    day.day,
                    31 - day.day,
                    1,
                    value,
                    value,
                )
            )
    return rows


def compute_mean_errors(df, *prediction_cols):
    errors = [avg(F.abs(col("actual") - col(col_name))) for col_name in prediction_cols]
    return [row[1:] for row in df.groupBy("metric").agg(*errors).collect()]


def test_training_uses_all_settled_rows_and_beats_mean_baseline(spark, data_dir):
    errors_df = reports.train_revenue_models(spark, data_dir)
    baseline_sql = f"""
        SELECT metric, count(DISTINCT market_id) AS series_count, count(*) AS train_rows,
               avg(abs(daily_value - mean)) AS baseline_mae
        FROM (SELECT *, avg(daily_value) OVER (PARTITION BY market_id, metric) AS mean
              FROM ({pacing_sql.TRIM_UNSETTLED}))
        GROUP BY metric"""
    improved_df = errors_df.filter("model_mae < baseline_mae")
    assert_matches_sql(improved_df.drop("model_mae"), baseline_sql, data_dir)


def test_daily_predictions_beat_settled_mean_baseline(spark, data_dir):
    means_df = (
        trim_unsettled(spark, data_dir)
        .groupBy(*SERIES)
        .agg(avg("daily_value").alias("mean"))
    )
    predictions_df = reports.predict_daily_revenue(spark, data_dir).join(
        means_df, list(SERIES)
    )
    errors = compute_mean_errors(predictions_df, "prediction", "mean")
    assert len(errors) == 2
    assert all(model_mae < baseline_mae for model_mae, baseline_mae in errors)


def test_holdout_error_is_well_below_mean_baseline(spark, data_dir):
    errors = compute_mean_errors(
        reports.forecast_backtest(spark, data_dir), "prediction", "baseline"
    )
    assert len(errors) == 2
    assert all(model_mae <= 0.9 * baseline_mae for model_mae, baseline_mae in errors)


def test_training_is_deterministic_regardless_of_partitioning(spark, small_dir):
    expected = reports.forecast_backtest(spark, small_dir).collect()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert_rows_equal(reports.forecast_backtest(spark, small_dir), expected)


def test_holdout_values_do_not_leak_into_predictions(spark, tmp_path):
    original_dir = write_tables(
        tmp_path / "plain", daily_revenue=make_seasonal_revenue()
    )
    distorted_dir = write_tables(
        tmp_path / "distorted",
        daily_revenue=make_seasonal_revenue(distorted_from=date(2024, 7, 1)),
    )
    original_df = reports.forecast_backtest(spark, original_dir)
    distorted_df = reports.forecast_backtest(spark, distorted_dir)
    assert_rows_equal(distorted_df.drop("actual"), original_df.drop("actual").collect())
    [(model_mae, baseline_mae)] = compute_mean_errors(
        original_df, "prediction", "baseline"
    )
    assert model_mae < 0.3 * baseline_mae


def test_predictions_ignore_unsettled_values_and_are_finite_for_every_series(
    spark, tmp_path
):
    original_dir, distorted_dir = (
        write_tables(tmp_path / name, daily_revenue=feed, work_calendar=CALENDAR)
        for name, feed in [
            ("a", make_seasonal_revenue()),
            ("b", make_seasonal_revenue(distorted_from=AS_OF)),
        ]
    )
    rows = reports.predict_daily_revenue(spark, original_dir).collect()

    assert_rows_equal(reports.predict_daily_revenue(spark, distorted_dir), rows)
    assert len(rows) == 4 * 2 * 31
    assert all(math.isfinite(row.prediction) for row in rows)
    assert all((row.actual is not None) == row.is_settled for row in rows)


@pytest.mark.parametrize(
    "markets",
    [
        [lambda offset: 10 * offset, lambda offset: 10 * (280 - offset)],
        [
            lambda offset: [60, -10, -10, -10, -10, -10, -10][offset % 7],
            lambda offset: 0,
        ],
    ],
    ids=["opposite trends", "refunds that cancel the sales"],
)
def test_model_beats_mean_baseline_on_edge_case_markets(spark, tmp_path, markets):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(281)]
    feed = [
        (
            market,
            day,
            day.year,
            day.month,
            day.day,
            31 - day.day,
            1,
            Decimal(revenue_fn(offset)),
        )
        for market, revenue_fn in enumerate(markets)
        for offset, day in enumerate(days)
    ]
    errors = reports.train_revenue_models(
        spark, write_tables(tmp_path, daily_revenue=feed)
    ).first()
    assert errors.model_mae < 0.5 * errors.baseline_mae


def test_predictions_on_first_workday_cover_previous_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_revenue=make_seasonal_revenue(), work_calendar=CALENDAR
    )
    predictions_df = reports.predict_daily_revenue(spark, data_dir, OCTOBER)
    assert_rows_equal(predictions_df.select(month("revenue_date")).distinct(), [(9,)])


def test_tuning_report_flags_one_best_candidate_per_metric_that_beats_baseline(
    spark, small_dir
):
    ranking_df = reports.tune_revenue_models(spark, small_dir)
    assert ranking_df.count() == len(METRICS) * len(CANDIDATE_SETTINGS)
    best_df = ranking_df.filter("is_best AND error_percent < baseline_error_percent")
    min_error_df = ranking_df.groupBy("metric").agg(F.min("error_percent"))
    assert_rows_equal(best_df.select("metric", "error_percent"), min_error_df.collect())


def test_loads_latest_complete_model_and_reproduces_predictions(spark, tmp_path):
    series_df = to_marked_series(
        make_df(spark, "daily_revenue", make_seasonal_revenue()), with_level=True
    )
    for settings in ModelSettings(trees=1, depth=0), ModelSettings(
        2, 2, learning_rate=0.5
    ):
        models = forecast.fit_models(series_df, {"total": settings})
        save_models(spark, models, str(tmp_path))
    (tmp_path / "total" / "3").mkdir()

    loaded_models = load_models(spark, str(tmp_path), METRICS)

    days_df = forecast.distinct_days(series_df)
    expected = forecast.predict(
        series_df, forecast.predict_day_factors(days_df, models)
    ).collect()
    assert_rows_equal(
        forecast.predict(
            series_df, forecast.predict_day_factors(days_df, loaded_models)
        ),
        expected,
        0,
    )


def test_tuning_saves_model_with_lowest_month_end_error(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", daily_revenue=make_seasonal_revenue())
    candidates = [ModelSettings(trees=1, depth=0), ModelSettings(trees=7, depth=3)]

    ranking_df = run_tuning(spark, data_dir, f"{tmp_path}/models", AS_OF, 2, candidates)

    assert_rows_equal(
        ranking_df.select("metric", "settings", "series_months", "is_best"),
        [
            ("total", str(candidates[0]), 6, False),
            ("total", str(candidates[1]), 6, True),
        ],
    )
    assert (
        load_models(spark, f"{tmp_path}/models", METRICS)["total"]
        .stages[-1]
        .getNumTrees
        == 7
    )


def test_months_before_crosses_year_boundary():
    assert months_before(date(2024, 2, 29), 2) == [date(2023, 12, 1), date(2024, 1, 1)]
