"""Tests for the query plan properties required to run at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, spark_partition_id, when

from opstally.operators.assignment import candidates
from opstally.operators.lookups import MAX_PUSHDOWN_KEYS, LookupKeys
from opstally.operators.pacing.replay import replay_forecasts
from opstally.operators.pacing.series import to_series
from opstally.operators.skew import (
    with_range_buckets,
    join_summary,
    get_latest_rows,
    with_next_value,
    with_running_total,
)
from opstally.queries import AS_OF, assignment, experiments, pacing, reconcile, tables
from opstally.queries.pacing_sql import PACING_BACKFILL, TRIM_UNSETTLED
from opstally.session import session_settings
from opstally.sources.tables import read_table
from tests.feeds import make_october_revenue
from tests.support import assert_matches_sql, assert_rows_equal, make_df, write_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "scans", "shuffles"),
    [
        (pacing.data_cutoff, 1, 1),
        (pacing.best_prior_period, 1, 1),
        (pacing.cumulative_deviation, 1, 1),
        (pacing.pacing_backfill, 1, 1),
        (assignment.deal_billing_gaps, 2, 1),
        (reconcile.derive_tables, 1, 0),
        (reconcile.audit_hourly_counts, 2, 1),
        (reconcile.audit_row_values, 2, 1),
        (experiments.ttest_independent, 1, 3),
        (experiments.sample_size_absolute, 1, 2),
        (tables.explode_list, 1, 0),
    ],
)
def test_plan_has_expected_scans_and_shuffles_without_python_udfs_or_cross_joins(
    spark, small_dir, plan_of, report, scans, shuffles
):
    plan = plan_of(report(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (pacing.pacing_backfill, PACING_BACKFILL),
        (pacing.trim_unsettled, TRIM_UNSETTLED),
    ],
    ids=["pacing_backfill", "trim_unsettled"],
)
def test_partition_size_stays_bounded_as_market_count_grows(
    spark, tmp_path, monkeypatch, plan_of, report, sql
):
    monkeypatch.setattr("opstally.operators.pacing.series.FEED_ROWS_PER_TASK", 400)
    max_partition_sizes = []
    for market_count in 100, 1_000:
        feed = [
            row
            for market in range(market_count)
            for year in (2023, 2024)
            for row in make_october_revenue(year, [market, year, 20, 30], market)
        ]
        data_dir = write_tables(tmp_path / str(market_count), daily_revenue=feed)
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            df = report(spark, data_dir)
            assert plan_of(df).count("Exchange") == 1
            assert_matches_sql(df, sql, data_dir)
            partition_sizes_df = (
                df.select(spark_partition_id().alias("task")).groupBy("task").count()
            )
            max_partition_sizes.append(
                partition_sizes_df.agg(F.max("count")).first()[0]
            )
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_replay_of_all_run_dates_scans_and_shuffles_feed_once(
    spark, small_dir, plan_of
):
    series_df = to_series(read_table(spark, small_dir, "daily_revenue"))
    plan = plan_of(
        replay_forecasts(series_df, pacing.reporting_period(spark, small_dir), AS_OF)
    )
    assert (
        plan.count("daily_revenue.parquet"),
        plan.count("partitioning(market_id"),
    ) == (1, 1)


def test_lookback_filter_is_pushed_down_to_both_audit_scans(spark, small_dir, plan_of):
    scans = re.findall(
        "PushedFilters.*", plan_of(reconcile.audit_hourly_counts(spark, small_dir))
    )
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(event_date,2024-09-23)" in scan
        assert "object_id" not in scan


def test_payload_is_parsed_only_once(spark, small_dir, plan_of):
    for report in assignment.deal_terms, pacing.workday_series:
        assert plan_of(report(spark, small_dir)).count("StructField(day_sum,") == 1


def test_payload_is_not_shuffled(spark, small_dir, capsys):
    with session_settings(spark, NO_BROADCASTS):
        assignment.deal_terms(spark, small_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "payload#" in columns for columns in shuffle_inputs
    )


def test_request_date_range_is_pushed_down_to_single_log_scan(
    spark, small_dir, plan_of
):
    with mock.patch.object(
        candidates, "materialize", wraps=candidates.materialize
    ) as materialize_spy:
        assert "assignment_log" not in plan_of(
            assignment.same_day_load(spark, small_dir)
        )
    [scan] = re.findall("PushedFilters.*", plan_of(materialize_spy.call_args.args[0]))
    assert "GreaterThanOrEqual(ts,2024-10-10T00:00)" in scan and "LessThan(ts," in scan


def test_parameterized_type_and_id_filters_are_pushed_down(spark, small_dir, plan_of):
    [scan] = re.findall(
        "PushedFilters.*", plan_of(tables.scan_parameterized(spark, small_dir))
    )
    assert "In(object_type" in scan and "In(object_id" in scan


@pytest.mark.parametrize("count", [0, 3, MAX_PUSHDOWN_KEYS + 1])
def test_lookup_returns_matching_rows_below_and_above_pushdown_limit(spark, count):
    keys = LookupKeys(
        make_df(spark, "id bigint", zip([None, *range(count), *range(count)]))
    )
    df = make_skewed_df(spark)
    assert_rows_equal(keys.rows_of(df, "key"), df.where(df.key < count).collect())


def make_skewed_df(spark):
    """Build a skewed DataFrame in which about a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    return spark.range(0, 60_000, 1, 8).select(
        "id", key, (F.hash("id") % 5).alias("value")
    )


def test_join_summary_splits_skewed_partition(spark, plan_of):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, NO_BROADCASTS | skew_conf):
        joined_df = join_summary(
            make_skewed_df(spark), make_skewed_df(spark).groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_bucketed_running_total_matches_window_sum(spark):
    df = make_skewed_df(spark)
    actual_df = with_running_total(
        df, "total", "value", ["key"], ["id"], floor(df.id / 999)
    )
    expected_df = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(actual_df.select(expected_df.columns), expected_df.collect())


def test_next_value_matches_window_lead_when_hot_key_spans_range_buckets(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = with_range_buckets(make_skewed_df(spark), ["key"], ["id"])
    expected_df = df.withColumn(
        "next", lead("id").over(Window.partitionBy("key").orderBy("id"))
    )
    actual_df = with_next_value(df, "next", col("id"), ["key"], ["id"], "stretch")
    assert df.where("key = 0").select("stretch").distinct().count() > 1
    assert_rows_equal(actual_df.select(expected_df.columns), expected_df.collect())


def test_get_latest_rows_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(get_latest_rows(make_skewed_df(spark), ["key"], ["id"]))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
