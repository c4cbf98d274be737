"""Connected components of same-day requests that share managers or deals."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode

from opstally.functions.dates import day_of
from opstally.operators.graphs import contract_edges, assign_random_leaders
from opstally.operators.skew import join_summary
from opstally.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each day's graph is contracted on the cluster until it has at most this many edges.
MAX_EDGES_PER_TASK = 2_000_000


def _build_edges(mentions: DataFrame) -> DataFrame:
    """Link each request to the smallest request id with the same day and ``mentioned`` value.

    This produces one edge per row rather than one per pair of requests.
    """
    join_keys = ["request_day", "mentioned"]
    hubs = mentions.groupBy(join_keys).agg(F.min("request_id").alias("right"))
    return join_summary(mentions, hubs, join_keys, "inner").select(
        "request_day", col("request_id").alias("left"), "right"
    )


def _find_component_roots_locally(links: pd.DataFrame) -> pd.DataFrame:
    """Find connected components in memory with a vectorized union-find.

    Attaches each root to its smallest neighbour and compresses paths until no edges remain.
    """
    nodes, endpoints = np.unique(
        np.concatenate([links["left"], links["right"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})


def _find_component_roots(
    links: DataFrame, max_edges: int, depth: int = 0
) -> DataFrame:
    """Map each linked ``node`` to the ``root`` of its connected component."""
    links = materialize(links.where(col("left") != col("right")).distinct(), "links")
    if links.groupBy("request_day").count().where(col("count") > max_edges).isEmpty():
        return links.groupBy("request_day").applyInPandas(
            _find_component_roots_locally, "node bigint, root bigint"
        )

    leaders = materialize(assign_random_leaders(links, depth), "leaders")
    roots = _find_component_roots(contract_edges(links, leaders), max_edges, depth + 1)
    node_roots = leaders.join(
        roots.withColumnRenamed("node", "leader"), "leader", "left"
    )
    return materialize(
        node_roots.select("node", coalesce("root", "leader").alias("root")), "roots"
    )


def build_manager_groups(mentions: DataFrame, ledger: Sequence[str]) -> DataFrame:
    """Assign each ledger's managers to a ``group`` so that no deal spans two groups.

    Each input row has a ``deal_id``, a request's ``arrival`` and the ``account_id`` of either a
    candidate or the deal's current holder. A manager's node id is the smallest request id that
    mentions them. The ``mentions`` output column is the manager's input row count.
    """
    manager_keys = [*ledger, "account_id"]
    deal_keys = [*ledger, "deal_id"]
    nodes = mentions.groupBy(manager_keys).agg(
        F.min("arrival.request_id").alias("node"), count("*").alias("mentions")
    )
    nodes = materialize(nodes, "managers")
    deal_nodes = mentions.select(*deal_keys, "account_id").join(nodes, manager_keys)
    hubs = deal_nodes.groupBy(deal_keys).agg(F.min("node").alias("right"))
    edges = join_summary(deal_nodes, hubs, deal_keys, "inner").select(
        col("log_day").alias("request_day"), col("node").alias("left"), "right"
    )
    node_roots = nodes.join(
        _find_component_roots(edges, MAX_EDGES_PER_TASK), "node", "left"
    )
    group = coalesce("root", "node").alias("group")
    return materialize(node_roots.select(*manager_keys, group, "mentions"), "groups")


def build_request_groups(
    requests: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each request with its group's id (the smallest request id), size and pool count.

    Requests in different groups share no manager or deal, directly or transitively.
    """
    requests = requests.withColumn("request_day", day_of("ts"))
    deal_edges = _build_edges(requests.withColumn("mentioned", col("deal_id")))
    manager_edges = _build_edges(requests.withColumn("mentioned", explode("managers")))
    roots = _find_component_roots(
        deal_edges.unionByName(manager_edges), max_edges_per_task
    )

    members = materialize(
        requests.select("request_id", "request_day", "pool")
        .distinct()
        .join(roots.withColumnRenamed("node", "request_id"), "request_id", "left")
        .withColumn("root", coalesce("root", "request_id")),
        "members",
    )
    groups = members.groupBy("root").agg(
        F.min("request_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("pool").alias("group_pools"),
    )
    return join_summary(members, groups, ["root"], "inner").drop("root", "pool")
