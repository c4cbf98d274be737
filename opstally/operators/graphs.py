"""Graph contraction on an edge list with ``left`` and ``right`` columns.

Merging every node into a random leader shrinks a graph of any shape by a constant factor, so even
a long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64


def assign_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's ``leader`` from itself and its neighbours by lowest seeded hash."""

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    candidate = when(hash_node("left") < hash_node("right"), col("left")).otherwise(
        col("right")
    )
    return (
        edges.select(
            explode(array("left", "right")).alias("node"), candidate.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    for endpoint in ("left", "right"):
        edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.withColumn(endpoint, col("leader")).drop("leader")
    return edges
