"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.skew import find_hot_keys, join_with_hot_keys, salted_join
from tillworks.sources.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected ``node, neighbour`` edge list.

    A component is identified by an arbitrary one of its nodes. In each iteration, every node picks
    the lowest-hashed of itself and its neighbours as its leader, and nodes sharing a leader merge.
    The graph shrinks by a constant fraction each time, so even a long chain takes O(log n)
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis").
    """
    leader_mappings = []
    edges, num_edges = materialize_with_count(_symmetrize_edges(edges))
    if not num_edges:
        return edges.withColumnRenamed("neighbour", "component")
    while num_edges:
        # Use each seed for two iterations so that a hub absorbs all its neighbours in the second.
        leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings) // 2))
        leader_mappings.append(leaders)
        edges, num_edges = materialize_with_count(_contract_edges(edges, leaders))

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        components = salted_join(leaders, leader_components, ["leader"], "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))

    min_key = least(F.min(build_sort_key("neighbour")), build_sort_key("node"))
    return edges.groupBy("node").agg(min_key["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints with their leaders, one per join, reversing the edge after each."""
    hot_keys = find_hot_keys(edges, ["node"])
    for _ in range(2):
        edges = join_with_hot_keys(edges, leaders, ["node"], hot_keys).select(
            col("neighbour").alias("node"), col("leader").alias("neighbour")
        )
    return edges.filter("node != neighbour").distinct()
