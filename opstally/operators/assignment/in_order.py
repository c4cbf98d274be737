"""Sequential assignment in arrival order, where each decision updates the load for later requests.

A *ledger* is a set of requests whose decisions affect each other. Loads reset at midnight, so a
ledger spans at most one day. Everything that doesn't depend on earlier decisions is joined up
front, leaving only narrow candidate rows to process sequentially. Each ledger is split into
*groups* that share no manager or deal, and these are processed in parallel.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from opstally.functions.numbers import zero_if_null
from opstally.operators.assignment.candidates import (
    AssignmentContext,
    compute_candidate_loads,
    logged_orgs,
    to_decisions,
    with_day_load,
)
from opstally.operators.assignment.deals import validate_requests
from opstally.operators.assignment.groups import build_manager_groups
from opstally.operators.assignment.lanes import assign_in_lanes
from opstally.operators.assignment.rules import HEADROOM_COLUMNS, Policy, with_rules
from opstally.operators.assignment.turns import take_turns
from opstally.operators.reshape import union_by_name
from opstally.operators.skew import join_summary
from opstally.scratch import materialize

SHARED_LEDGER_KEYS = ("log_day",)
POOL_LEDGER_KEYS = ("log_day", "pool")

# A group with more candidate rows than this is split across several tasks.
MAX_OFFERS_PER_TASK = 10_000_000
# Smaller groups are packed into tasks of up to roughly this many rows.
_STEPS_PER_TASK = 1_000_000

# A deal logged for more managers than this in one day is a skewed key and is joined by manager.
_HOLDER_SKEW_THRESHOLD = 16


def _build_holder_lookup(
    log_totals: DataFrame, offers: DataFrame, ledger: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a ledger's deals to their logged managers and ``orgs``.

    A deal requested by many pools and held by many managers would produce a cross product of pools
    and managers. For these skewed deals, each ledger joins only the managers it lists.
    """
    join_keys = ["log_day", "deal_id"]
    skewed_deals = (
        log_totals.groupBy(join_keys)
        .count()
        .filter(col("count") > _HOLDER_SKEW_THRESHOLD)
    )
    if tuple(ledger) == SHARED_LEDGER_KEYS or skewed_deals.isEmpty():
        return lambda deals: join_summary(log_totals, deals, join_keys, "inner")

    unskewed_holders = join_summary(log_totals, skewed_deals, join_keys, "left_anti")
    skewed_holders = join_summary(log_totals, skewed_deals, join_keys, "left_semi")
    listed_managers = offers.select(*ledger, "account_id").distinct()
    listed_holders = join_summary(
        skewed_holders, listed_managers, ["log_day", "account_id"], "inner"
    )
    return lambda deals: union_by_name(
        join_summary(unskewed_holders, deals, join_keys, "inner"),
        join_summary(listed_holders, deals, [*ledger, "deal_id"], "inner"),
    )


def _with_releases(
    offers: DataFrame,
    log_totals: DataFrame,
    prior_decisions: DataFrame | None,
    ledger: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the offers, with loads adjusted for any ``prior_decisions``, and the releases.

    A release is the load removed from a deal's current holder at the first request for that deal.
    """
    deal_keys = [*ledger, "deal_id"]
    manager_keys = [*ledger, "account_id"]
    with_logged_holders = _build_holder_lookup(log_totals, offers, ledger)
    first_arrivals = offers.groupBy(deal_keys).agg(F.min("arrival").alias("arrival"))
    if prior_decisions is None:
        return offers, with_logged_holders(first_arrivals).withColumnRenamed(
            "orgs", "released"
        )

    holders = prior_decisions.select(
        *deal_keys,
        col("manager_id").alias("account_id"),
        col("orgs_in_deal").alias("orgs"),
    )
    reversals = with_logged_holders(holders.select(deal_keys)).withColumn(
        "orgs", -col("orgs")
    )
    deltas = union_by_name(holders, reversals).withColumn(
        "orgs", col("orgs").cast("double")
    )
    net_deltas = deltas.groupBy(manager_keys).agg(F.sum("orgs").alias("gain"))
    offers = join_summary(offers, net_deltas, manager_keys)
    releases = union_by_name(
        first_arrivals.join(holders, deal_keys),
        with_logged_holders(first_arrivals.join(holders, deal_keys, "left_anti")),
    )
    return (
        offers.withColumn("day_load", col("day_load") + zero_if_null("gain")).drop(
            "gain"
        ),
        releases.withColumnRenamed("orgs", "released"),
    )


def _assign_by_group(
    steps: DataFrame, ledger: Sequence[str], max_steps_per_task: int
) -> DataFrame:
    """Assign each group's requests in order, in one task or, for oversized groups, in lanes."""
    groups = build_manager_groups(steps, ledger)
    steps = steps.join(groups.drop("mentions"), [*ledger, "account_id"])
    sizes = groups.groupBy("group").agg(F.sum("mentions").alias("steps"))
    is_large = col("steps") > max_steps_per_task
    large_groups = sizes.filter(is_large)
    agg_exprs = count("*"), F.sum("steps"), F.sum(when(is_large, col("steps")))
    group_count, step_count, large_step_count = (
        total or 0 for total in sizes.agg(*agg_exprs).first()
    )
    parallelism = steps.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(group_count, parallelism), step_count // _STEPS_PER_TASK + 1
    )
    if not large_step_count:
        return take_turns(steps, ["group"], num_partitions)

    large_steps = join_summary(steps, large_groups, ["group"], "left_semi")
    is_offer = isnotnull("draw")
    num_lanes = math.ceil(large_step_count / max_steps_per_task)
    return union_by_name(
        assign_in_lanes(
            large_steps.filter(is_offer),
            large_steps.filter(~is_offer),
            ledger,
            num_lanes,
        ),
        take_turns(
            join_summary(steps, large_groups, ["group"], "left_anti"),
            ["group"],
            num_partitions,
        ),
    )


def assign_in_order(
    requests: DataFrame,
    context: AssignmentContext,
    policy: Policy = Policy(),
    ledger: Sequence[str] = SHARED_LEDGER_KEYS,
    prior_decisions: DataFrame | None = None,
    max_offers_per_task: int = MAX_OFFERS_PER_TASK,
) -> DataFrame:
    """Return a decision for each request, processing them in ``ts`` and ``request_id`` order.

    Each ledger is initialized from that day's log entries. A decision replaces the ledger's
    existing assignment for the same deal, and a rejected request changes nothing. To resume from an
    earlier call, pass its latest decision per ledger and deal as ``prior_decisions``. Each pick
    includes the number of top-scoring candidates (``survivors``) and the selected manager's load at
    that point (``today_orgs``).
    """
    validated = materialize(
        validate_requests(requests, context.terms), "checked-requests"
    )
    log_totals = logged_orgs(context.log, validated)
    candidates = with_rules(
        with_day_load(compute_candidate_loads(validated, context.managers), log_totals),
        policy,
    )
    request_cols = [
        "log_day",
        "pool",
        struct("ts", "request_id").alias("arrival"),
        "deal_id",
    ]
    offer_cols = [
        "orgs_in_deal",
        "account_id",
        "day_load",
        *HEADROOM_COLUMNS,
        "is_novice",
        "draw",
    ]
    offers = materialize(candidates.select(*request_cols, *offer_cols), "offers")

    steps = materialize(
        union_by_name(*_with_releases(offers, log_totals, prior_decisions, ledger)),
        "steps",
    )
    picks = _assign_by_group(steps, ledger, max_offers_per_task)
    picks = picks.withColumn("today_orgs", col("today_orgs").try_cast("bigint"))
    return to_decisions(validated, picks, policy)
