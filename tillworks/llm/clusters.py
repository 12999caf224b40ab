"""Connected components of an edge list, each labelled with its smallest node id.

Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
"Connected components in MapReduce and beyond"). Duplicate groups start out close to stars and
converge in one or two iterations; a chain needs O(log n). No step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillworks.llm.frames import aggregate_by_key
from tillworks.sources.workspace import materialize, materialize_with_count


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for each id in a two-column edge list that connects to a smaller id."""
    id_cols = pairs.columns
    oriented = pairs.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges, edge_count = materialize_with_count(
        oriented.filter("high != low").distinct()
    )
    while edge_count and not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def relabel(df: DataFrame, label_col: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in a column using a ``node, root`` mapping, keeping unmatched ids."""
    joined = df.join(roots, col(label_col) == col("node"), "left")
    return joined.withColumn(label_col, coalesce("root", label_col)).drop(
        "node", "root"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low")).toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    return relabel(edges, "low", _find_min_neighbours(edges)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges), col("high") == col("node"))
    new_high = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("root").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return not degrees.filter("is_high = 1 AND n > 1").count()
