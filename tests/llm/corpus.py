"""Synthetic test corpora and pure-Python reference implementations shared by operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row copy copies document score matches slot found made names size count queue part "
    "before ids shard_id runs content Cluster dotted.name"
).split()

_SYLLABLES = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = generate_words(rng, 1)[0]
    return edited


LONG_TEXT = " ".join(generate_words(random.Random(0), 170_000))

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, "one", "b"),
    (5, "twice the same row", "b"),
    (5, "twice the same row", "b"),
    (6, "one id with a first text", "a"),
    (6, "one id with a second text", "a"),
    (None, "a row without an id", None),
    (-7, "Ünïcödé 😀 İstanbul \x00 end", ""),
    (2**63 - 1, LONG_TEXT, "c"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = COLUMNS
) -> DataFrame:
    """Create a DataFrame with up to three partitions, padding short rows with nulls."""
    num_cols = len(schema.split(", "))
    padded = [(*row, *[None] * (num_cols - len(row))) for row in rows]
    return spark.createDataFrame(
        spark.createDataFrame(padded, schema).toArrow()
    ).coalesce(3)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create null, empty, very long and duplicate rows with conflicting extra column names."""
    return table(spark, EDGE_CASE_ROWS).select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def extra_columns_unchanged(rows: list, replaced: Iterable[str] = ()) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
