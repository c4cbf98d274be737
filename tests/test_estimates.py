"""Tests that approximate reports stay within their stated error bounds."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, length, lit

from opstally.operators.experiments import traffic
from opstally.queries import assignment, experiments, reconcile
from opstally.queries.assignment_sql import COUNTED_RENEWALS
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def pair_with_exact_results(estimates_df, exact_sql, data_dir):
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    return list(zip(sorted(estimates_df.collect()), exact_rows, strict=True))


def test_approx_monthly_traffic_is_within_error_bounds(spark, large_dir):
    exact_sql = """
        SELECT object_id, count(DISTINCT event_date), count(DISTINCT visitor_id) FROM source_events
        WHERE event_date BETWEEN '2024-09-23' AND '2024-10-22'
          AND object_id IS NOT NULL AND visitor_id IS NOT NULL
        GROUP BY ALL"""
    estimates_df = experiments.approx_monthly_traffic(spark, large_dir)
    for actual, expected in pair_with_exact_results(estimates_df, exact_sql, large_dir):
        assert actual[:2] == expected[:2]
        assert actual.visitors == pytest.approx(expected[2], rel=0.05, abs=2)


def test_high_cardinality_sketch_has_bounded_size_and_ignores_duplicates_and_order(
    spark,
):
    visits_df = spark.range(200_000).select(
        lit("busy").alias("object_id"),
        date_add(lit(date(2024, 10, 1)), (col("id") % 7).cast("int")).alias(
            "event_date"
        ),
        (col("id") % 150_000).alias("visitor_id"),
    )
    sketches_df = traffic.build_daily_sketches(visits_df)
    [estimate] = traffic.estimate_visitors(sketches_df).collect()
    recomputed_df = traffic.estimate_visitors(
        traffic.build_daily_sketches(visits_df.union(visits_df).repartition(3))
    )

    assert estimate.visitors == pytest.approx(150_000, rel=0.05)
    assert sketches_df.filter(length("sketch") > 2**16).isEmpty()
    assert_rows_equal(recomputed_df, [estimate])


def test_approx_renewal_load_is_within_error_bounds(spark, large_dir):
    exact_sql = f"""
        SELECT date_trunc('month', ts_from)::DATE AS month_start, coalesce(product, 'all'),
               count(*), count(DISTINCT org_id)
        FROM ({COUNTED_RENEWALS}) WHERE org_id IS NOT NULL AND ts_from IS NOT NULL
        GROUP BY month_start, ROLLUP (product)"""
    estimates_df = assignment.approx_renewal_load(spark, large_dir)
    for actual, expected in pair_with_exact_results(estimates_df, exact_sql, large_dir):
        assert actual[:3] == expected[:3]
        assert actual.orgs == pytest.approx(expected[3], rel=0.05, abs=2)


def test_approx_arrival_delay_is_within_error_bounds(spark, large_dir):
    exact_sql = """
        SELECT loaded_at::DATE, count(*), count(*) FILTER (loaded_at::DATE - event_date > 30),
               list_sort(list(epoch(loaded_at - event_time)))
        FROM source_events GROUP BY ALL"""
    estimates_df = reconcile.approx_arrival_delay(spark, large_dir)
    for actual, (*exact_fields, delays) in pair_with_exact_results(
        estimates_df, exact_sql, large_dir
    ):
        assert list(actual[:3]) == exact_fields
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[3:]):
            min_rank = max(math.floor((quantile - 0.002) * len(delays)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(delays)) + 1, len(delays))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
