"""Exact in-order assignment for groups that are too large for one task.

Requests are split into *lanes*: partitions of bounded size that are processed in parallel. Each
lane uses the load from the other lanes' picks in the previous pass. Passes repeat until no pick
changes. At that fixed point every pick is correct given all earlier picks, which is only true of
the sequential result.

Passes alternate between two partitioning schemes. Partitioning by team converges within a few
passes because teams share few managers. Partitioning by time finalizes at least one more lane per
pass regardless of overlap, which bounds the number of passes. A lane whose input loads are
unchanged is not recomputed.
"""

import logging
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from opstally.functions.numbers import zero_if_null
from opstally.operators.assignment.turns import PICK_SCHEMA, take_turns
from opstally.operators.reshape import union_by_name
from opstally.operators.skew import join_summary, with_next_value, with_running_total
from opstally.scratch import materialize
from opstally.sources.tables import literal_table

log = logging.getLogger(__name__)

# Processing phases of a single request, in order.
_RELEASE, _OFFER, _PICK = range(3)


def _partition_into_lanes(
    offers: DataFrame, ledger: Sequence[str], num_lanes: int
) -> DataFrame:
    """Return one row per request with its ``time_lane`` and ``team_lane`` partition ids."""
    requests = offers.select(
        "log_day", "pool", "arrival", "deal_id", "orgs_in_deal"
    ).distinct()
    return materialize(
        requests.repartitionByRange(num_lanes, *ledger, "arrival")
        .withColumn("time_lane", spark_partition_id())
        .repartitionByRange(num_lanes, "log_day", "pool", "arrival")
        .withColumn("team_lane", spark_partition_id()),
        "lanes",
    )


def _with_next_request(requests: DataFrame, ledger: Sequence[str]) -> DataFrame:
    """Add ``successor``, the arrival and time lane of the next request for the same deal."""
    position = struct("arrival", "time_lane")
    return with_next_value(
        requests, "successor", position, [*ledger, "deal_id"], ["arrival"], "time_lane"
    )


def _shift_to_next_request(requests: DataFrame) -> DataFrame:
    """Keep requests that have a successor and shift them to its ``arrival`` and ``time_lane``."""
    return requests.filter(col("successor").isNotNull()).withColumns(
        {"arrival": col("successor.arrival"), "time_lane": col("successor.time_lane")}
    )


def _with_cross_lane_load(
    offers: DataFrame, releases: DataFrame, assigned: DataFrame, ledger: Sequence[str]
) -> DataFrame:
    """Update each offer's ``day_load`` as of its arrival, excluding picks from its own lane."""
    manager_keys = [*ledger, "account_id"]
    order_cols = ["arrival", "phase"]

    def to_deltas(df: DataFrame, phase: int, delta: Column) -> DataFrame:
        return df.select(
            *manager_keys,
            "lane",
            "time_lane",
            "arrival",
            lit(phase).alias("phase"),
            delta.cast("decimal(20,0)").alias("change"),
        )

    # Releases from the log belong to no lane, so they get negative lane ids.
    timeline = union_by_name(
        offers.withColumn("phase", lit(_OFFER)),
        to_deltas(
            releases.withColumn("lane", -1 - col("time_lane")),
            _RELEASE,
            -col("released"),
        ),
        to_deltas(_shift_to_next_request(assigned), _RELEASE, -col("orgs_in_deal")),
        to_deltas(assigned, _PICK, col("orgs_in_deal")),
    )
    lane_load = zero_if_null(
        F.sum("change").over(
            Window.partitionBy(*manager_keys, "lane").orderBy(order_cols)
        )
    )
    return (
        with_running_total(
            timeline, "all_lanes", "change", manager_keys, order_cols, col("time_lane")
        )
        .withColumn(
            "day_load", (col("day_load") + col("all_lanes") - lane_load).cast("double")
        )
        .filter(col("phase") == _OFFER)
    )


def _recompute_changed_lanes(
    steps: DataFrame, prior_picks: DataFrame, ledger: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return each lane's picks and ``loads`` checksum, reusing ``prior_picks`` if it matches."""
    steps = materialize(steps, "steps")
    checksum = bit_xor(xxhash64("arrival", "account_id", "day_load")).alias("loads")
    checksums = steps.filter(isnotnull("draw")).groupBy("lane").agg(checksum)
    stale_lanes = checksums.join(
        prior_picks.select("lane", "loads").distinct(), ["lane", "loads"], "left_anti"
    )
    stale_steps = join_summary(steps, stale_lanes, ["lane"], "inner")
    lane_lookup = stale_steps.filter(isnotnull("draw")).select(
        "arrival.request_id", "lane", "loads"
    )
    picks = take_turns(stale_steps, [*ledger, "lane"], num_partitions).join(
        lane_lookup.distinct(), "request_id"
    )
    return materialize(
        union_by_name(
            picks, join_summary(prior_picks, stale_lanes, ["lane"], "left_anti")
        ),
        "picks",
    )


def assign_in_lanes(
    offers: DataFrame, releases: DataFrame, ledger: Sequence[str], num_lanes: int
) -> DataFrame:
    """Compute the same picks as :func:`take_turns` on whole ledgers, using ``num_lanes`` lanes."""
    requests = materialize(
        _with_next_request(_partition_into_lanes(offers, ledger, num_lanes), ledger),
        "turns",
    )
    lane_lookup = requests.select("arrival", "time_lane", "team_lane")
    offers = materialize(offers.join(lane_lookup, "arrival"), "offers")
    releases = materialize(releases.join(lane_lookup, "arrival"), "releases")

    picks = literal_table(
        offers.sparkSession, [], f"{PICK_SCHEMA}, lane int, loads bigint"
    )
    picks_cache = dict.fromkeys(["team_lane", "time_lane"], picks)
    for lane_col in cycle(list(picks_cache)):
        lane_requests = requests.withColumn("lane", col(lane_col))
        last_pass_picks = picks.select("request_id", "manager_id")
        assigned = lane_requests.join(
            last_pass_picks, col("arrival.request_id") == col("request_id")
        )
        steps = union_by_name(
            _with_cross_lane_load(
                offers.withColumn("lane", col(lane_col)),
                releases,
                assigned.withColumnRenamed("manager_id", "account_id"),
                ledger,
            ),
            # A zero-size release signals to a lane that another lane is reassigning its deal.
            _shift_to_next_request(lane_requests).select(
                *ledger, "lane", "arrival", "deal_id", lit(0).alias("released")
            ),
        )
        picks = picks_cache[lane_col] = _recompute_changed_lanes(
            steps, picks_cache[lane_col], ledger, num_lanes
        )
        changed_count = picks.join(
            last_pass_picks, last_pass_picks.columns, "left_anti"
        ).count()
        log.info(
            "a pass by %s over %d lanes changed %d picks",
            lane_col,
            num_lanes,
            changed_count,
        )
        if not changed_count:
            return picks.drop("lane", "loads")
