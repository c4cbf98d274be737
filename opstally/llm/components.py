"""Distributed connected components. The graph does not need to fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least

from opstally.operators.graphs import contract_edges, assign_random_leaders
from opstally.scratch import materialize

_EDGES_PER_TASK = 2_000_000


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to a ``root`` representing its component.

    The graph is contracted until no edges remain. Each iteration is materialized to the shared
    scratch directory, using fewer partitions as the graph shrinks.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    leader_mappings = []
    edges = materialize(_deduplicate_edges(edges), "links")
    while edge_count := edges.count():
        num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
        leader_mappings.append(
            materialize(
                assign_random_leaders(edges, seed=len(leader_mappings)).coalesce(
                    num_partitions
                ),
                "leaders",
            )
        )
        edges = materialize(
            _deduplicate_edges(contract_edges(edges, leader_mappings[-1])).coalesce(
                num_partitions
            ),
            "links",
        )

    roots = edges.toDF("node", "root").limit(0)
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            roots.withColumnRenamed("node", "leader"), "leader", "left"
        )
        roots = joined.select("node", coalesce("root", "leader").alias("root"))
    return roots
