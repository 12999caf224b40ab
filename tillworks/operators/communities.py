"""Community detection on bipartite member-item graphs, such as customers and their purchases.

Each item starts in its own community. Members and items are then alternately assigned to the
community with the highest modularity gain, i.e. observed minus expected links (Barber and Clark,
"Detecting network communities by propagating labels under constraints"). Each update processes
one row per link, and the number of communities is not fixed.

The input is a materialized DataFrame of distinct ``member, item`` links. Each row also carries
``all_links``, its graph's total link count, so that separate graphs can be processed together.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, zeroifnull

from tillworks.operators.skew import find_hot_keys, join_with_hot_keys, salted_join
from tillworks.sources.workspace import materialize, materialize_with_metrics

# Label propagation has converged when a pass improves the total gain by at most this fraction.
CONVERGENCE_TOLERANCE = 0.002


def member_communities(links: DataFrame, num_passes: int) -> DataFrame:
    """Return ``member, community`` after ``num_passes`` updates of the item labels."""
    members, _, _ = next(islice(_BipartiteGraph(links).passes(), num_passes, None))
    return members.select("member", "community")


def item_communities(links: DataFrame) -> DataFrame:
    """Return ``item, community`` at convergence, with the item's degree (``links``) and ``gain``.

    The gain is the item's observed minus expected links to its community. Single-node moves cannot
    repair a community that has split in two, so before the final update each community is merged
    with its most strongly connected neighbour, if the gain is positive (Liu and Murata, "An
    efficient algorithm for optimizing bipartite modularity in bipartite networks").
    """
    graph = _BipartiteGraph(links)
    for (_, _, prev_gain), (members, candidates, gain) in pairwise(graph.passes()):
        if gain - prev_gain <= CONVERGENCE_TOLERANCE * abs(gain):
            merged = graph.unite_halves(members, candidates)
            return _assign_best_community(graph.offers(merged, "member"), "item")[0]


class _BipartiteGraph:
    """A materialized edge list annotated with the degree of both endpoints."""

    def __init__(self, links: DataFrame):
        self._hot = {side: find_hot_keys(links, [side]) for side in ("member", "item")}
        edges = links.select("member", "item", "all_links")
        for side, hot_keys in self._hot.items():
            degrees = links.groupBy(side).agg(count("*").alias(f"{side}_links"))
            edges = join_with_hot_keys(edges, degrees, [side], hot_keys)
        self._links = materialize(edges)

    def passes(self) -> Iterator[tuple[DataFrame, DataFrame, float]]:
        """Yield each pass's member assignments, candidate communities and total gain, indefinitely.

        The gain is non-decreasing and bounded by the number of links.
        """
        singleton_cols = {
            "community": col("item"),
            "volume": col("item_links").cast("double"),
        }
        candidates = self._links.withColumns(singleton_cols)
        while True:
            members, gain = _assign_best_community(candidates, "member")
            yield members, candidates, gain
            items, _ = _assign_best_community(self.offers(members, "member"), "item")
            candidates = self.offers(items, "item")

    def offers(self, assignments: DataFrame, side: str) -> DataFrame:
        """Label each link with the community assigned to its ``side`` endpoint."""
        return join_with_hot_keys(
            self._links, _with_volumes(assignments, side), [side], self._hot[side]
        )

    def unite_halves(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge community pairs with a positive modularity gain, keeping the smaller label."""
        current_assignments = _with_volumes(members, "member").selectExpr(
            "member", "community AS own", "volume AS own_volume"
        )
        merge_targets = (
            join_with_hot_keys(
                candidates, current_assignments, ["member"], self._hot["member"]
            )
            .filter("community != own")
            .groupBy("community", "own")
            .agg(expr("count(*) - max(volume * own_volume / all_links) AS gain"))
            .selectExpr(
                "stack(2, community, own, own, community) AS (community, other)", "gain"
            )
            .groupBy("community", "other")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain > 0")
            .groupBy("community")
            .agg(expr("max_by(other, struct(gain, other)) AS other"))
        )
        joined = salted_join(members, merge_targets, ["community"], "left")
        return materialize(joined.withColumn("community", least("community", "other")))


def _with_volumes(assignments: DataFrame, side: str) -> DataFrame:
    """Return each node's community and its ``volume``, the sum of its nodes' degrees."""
    volumes = assignments.groupBy("community").agg(
        F.sum("links").cast("double").alias("volume")
    )
    return salted_join(assignments.select(side, "community"), volumes, ["community"])


def _assign_best_community(candidates: DataFrame, side: str) -> tuple[DataFrame, float]:
    """Return the highest-gain community for each node on ``side``, and the total gain.

    ``candidates`` holds links labelled with the opposite endpoint's community. A hash breaks ties.
    """
    gains = candidates.groupBy(side, "community").agg(
        expr(f"count(*) - max({side}_links * volume / all_links) AS gain"),
        expr(f"max({side}_links) AS links"),
    )
    assignments, metrics = materialize_with_metrics(
        gains.groupBy(side).agg(
            expr(
                f"max_by(community, struct(gain, xxhash64({side}, community))) AS community"
            ),
            expr("max(gain) AS gain"),
            expr("max(links) AS links"),
        ),
        gain=zeroifnull(F.sum("gain")),
    )
    return assignments, metrics["gain"]
