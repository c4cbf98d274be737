from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from opstally.operators.experiments import sizing, statistics
from opstally.operators.experiments.sizing import Design
from opstally.queries import experiments
from tests.support import assert_rows_equal, make_df, write_tables

UNDEFINED = (None, None, None, None)


def verdict(spark, rows, test_fn, alpha=0.05):
    samples_df = make_df(spark, "x double, y double", rows)
    return statistics.with_significance(
        samples_df.agg(test_fn(samples_df.x, samples_df.y).alias("test")), alpha
    )


def against_31(x, _):
    return statistics.one_sample_t(x, 31)


AGES = [(27, 22), (23, 23), (32, 30), (30, 20), (33, 23), (None, nan), (inf, None)]
WEIGHTS = [(52, 53), (67, 58), (58, 59), (76, 79), (49, 51), (60, None)]


@pytest.mark.parametrize(
    ("test", "rows", "expected"),
    [
        (against_31, AGES, (5, -1.100964, 4, 0.332711, False)),
        (statistics.pooled_t, AGES, (10, 2.175722, 8, 0.061270, False)),
        (statistics.paired_t, WEIGHTS, (5, 0.183340, 4, 0.863450, False)),
        (
            statistics.welch_t,
            [(1, 0), (3, 0), (None, 0)],
            (5, 2.0, 1.0, 0.295167, False),
        ),
        (statistics.pooled_t, [(1, 0), (3, None)], (3, 1.154701, 1, 0.454371, False)),
        (against_31, [(30, 0), (32, 0)], (2, 0.0, 1, 1.0, False)),
        (against_31, [], (0, *UNDEFINED)),
        (against_31, [(5, 0)], (1, *UNDEFINED)),
        (against_31, [(0.1 + 0.2, 0), (0.3, 0)], (2, *UNDEFINED)),
        (statistics.paired_t, [(10.1, 5), (2000.1, 1995)], (2, *UNDEFINED)),
        (statistics.pooled_t, [(1, 2)], (2, *UNDEFINED)),
        (statistics.pooled_t, [(1, None), (2, None), (3, None)], (3, *UNDEFINED)),
        (statistics.welch_t, [(1, 0), (3, None)], (3, *UNDEFINED)),
    ],
)
def test_t_tests(spark, test, rows, expected):
    assert_rows_equal(verdict(spark, rows, test), [expected], tolerance=1e-5)


def test_significance_uses_and_validates_alpha(spark):
    assert verdict(spark, AGES, statistics.pooled_t, alpha=0.1).first().reject_null
    with pytest.raises(ValueError, match="alpha"):
        verdict(spark, AGES, statistics.pooled_t, alpha=5)


def test_two_proportion_z_test(spark):
    cases = {
        (1156, 55, 1096, 74): (-2.035318, 0.041819, True),
        (1096, 74, 1156, 55): (2.035318, 0.041819, True),
        (100, 100, 100, 0): (14.142136, 0.0, True),
        (0, 0, 10, 5): (None, None, None),
        (10, 0, 10, 0): (None, None, None),
        (10, 10, 10, 10): (None, None, None),
    }
    counts_df = make_df(spark, "n1 bigint, s1 bigint, n2 bigint, s2 bigint", cases)
    results_df = counts_df.withColumn(
        "test", statistics.proportions_z(*map(col, counts_df.columns))
    )
    assert_rows_equal(
        statistics.with_significance(results_df).drop("n", "df"),
        [(*counts, *expected) for counts, expected in cases.items()],
        tolerance=1e-4,
    )


def test_group_sizes_and_duration(spark):
    baselines_df = make_df(
        spark,
        "baseline_rate double, month_size bigint",
        [(0.2, 30_000), (0.0, None), (0.98, 10)],
    )
    sample_sizes_df = sizing.with_duration(
        sizing.with_group_sizes(baselines_df, Design([0.03], ratios=[3]))
    )
    assert_rows_equal(
        sample_sizes_df.select(
            "baseline_rate", "effect_kind", "group_a", "total_size", "duration_days"
        ),
        [
            (0.2, "absolute", 1960, 7840, 8),
            (0.2, "relative", 47_030, 188_120, 188),
            (0.0, "absolute", 86, 344, None),
            (0.0, "relative", None, None, None),
            (0.98, "absolute", None, None, None),
            (0.98, "relative", None, None, None),
        ],
    )


def test_detectable_shift_accounts_for_both_tails():
    assert Design([0.1]).detectable_shift() == pytest.approx(
        2.801581787013578, rel=1e-14
    )


@pytest.mark.parametrize(
    "flaw",
    [
        {"alpha": 0},
        {"alpha": 1.2},
        {"power": 1},
        {"power": 0.01},
        {"ratios": [0]},
        {"kinds": ["x"]},
    ],
)
def test_invalid_experiment_design_raises(flaw):
    with pytest.raises(ValueError):
        Design([0.03], **flaw)


def test_all_significance_tests_are_undefined_for_constant_dwell_time_and_missing_arm(
    spark, tmp_path
):
    events = [
        {
            "event_id": event_id,
            "event_date": date(2024, 9 + event_id % 2, 15),
            "event_time": datetime(2024, 10, 1),
            "visitor_id": int(event_id**0.25),
            "experiment": "flat",
            "arm": "A",
            "dwell_seconds": 12.3,
        }
        for event_id in range(1, 10_000)
    ]
    data_dir = write_tables(tmp_path, source_events=events * 2)
    report_df = experiments.significance_report(spark, data_dir)
    sample_sizes = {
        "one_sample": 9,
        "independent": 9,
        "paired": 9,
        "proportions": 9_999,
    }
    assert_rows_equal(
        report_df,
        [("flat", test_name, n, *UNDEFINED) for test_name, n in sample_sizes.items()],
    )
