"""Mixing sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected number of copies. A prefix sum of these values,
shifted by one random offset per source, gives each document an interval, and the document is
emitted once per integer in that interval. Documents are sorted by size, so a source misses its
target by less than its largest document. The result depends on the seed but not on partitioning.

Edge cases: a null text has zero words, and a null source or id is treated as a regular value. Rows
with the same id, source and text are sampled together as one document of their combined size.
Other columns are ignored, and empty input gives an empty result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.frames import (
    row_key,
    scratch_steps,
    with_exclusive_prefix_sum,
    unique_column_name,
)
from tillworks.operators.ordered import with_running_measures
from tillworks.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal keeps prefix sums exact, so adjacent intervals have no overlaps or gaps.
_COPIES_TYPE = "decimal(20, 12)"

# Adds a ``weight`` column to a table that has one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)).cast("array<string>"),
            lit(list(weights.values())).cast("array<double>"),
        )
        weight = coalesce(try_element_at(weight_map, "source"), lit(others))
        return sources.withColumn("weight", weight)

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign a repeating pattern of weights to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_measures(
            sources, [], [asc_nulls_last("source")], so_far={"place": lit(1)}
        )
        weight = lit(list(pattern))[(col("place") - 1) % len(pattern)]
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weight_fn: Weighting,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, source, text`` row to include in the mixture.

    A budget of ``scale`` times the total word count is split across sources by weight. Each target
    is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    Returns ``doc_id, source, size, source_size, target, copies, taken``, with sizes in words, and
    the ``document`` join key for :func:`apply_mixture`.
    """
    with scratch_steps(docs.sparkSession) as persist:
        n_words = zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
        doc_sizes = docs.groupBy(_document_key().alias("document")).agg(
            F.sum(n_words).alias("size")
        )
        # Wrap the source in a struct to get a null-safe join key.
        doc_sizes = materialize(doc_sizes).withColumn(
            "origin", struct("document.source")
        )
        sources = doc_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _allocate_targets(weight_fn(materialize(sources)), scale, max_copies)
        rate = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
        rates = materialize(
            targets.withColumns({"origin": struct("source"), "expected": rate})
        )

        sort_keys = ["size", xxhash64(lit(seed), "document"), "document"]
        # Range boundaries can change between evaluations, so materialize the partition ids.
        partitioned = doc_sizes.repartitionByRange("origin", *sort_keys)
        with_part_ids = materialize(
            partitioned.withColumn("part", spark_partition_id())
        )
        intervals = with_exclusive_prefix_sum(
            with_part_ids.join(rates, "origin"), "origin", "part", sort_keys, "expected"
        )

        offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(
            _COPIES_TYPE
        )
        start = col("before") + offset
        copies = (floor(start + col("expected")) - floor(start)).cast("int")
        return persist(
            intervals.select(
                "document.doc_id",
                "source",
                "size",
                "source_size",
                "target",
                copies.alias("copies"),
                (copies * col("size")).alias("taken"),
                "document",
            )
        )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row, with all its columns, as many times as the plan specifies."""
    key_col, copies_col, copy_idx_col = (
        unique_column_name(docs, name) for name in ("document", "copies", "copy")
    )
    sampled = (
        plan.filter("copies > 0").select("document", "copies").toDF(key_col, copies_col)
    )
    return (
        docs.join(sampled, _document_key() == col(key_col))
        .withColumn(copy_idx_col, explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col, copy_idx_col)
    )


def _document_key() -> Column:
    return row_key().withField("source", col("source"))


def _allocate_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by water-filling: each source gets ``min(cap, level * weight)``.

    Sources reach their caps in order of size / weight. Assuming that any prefix of them is capped
    gives a lower bound on the shared level, and the largest of these bounds is the exact level.
    """
    cap = col("source_size") * float(max_copies)
    sources = materialize(sources)
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_measures(
        sources.filter("weight > 0"),
        [],
        [col("source_size") / col("weight"), "source"],
        so_far={
            "filled_size": "source_size",
            "filled_weight": col("weight").cast(_COPIES_TYPE),
        },
        overall={"all_weight": col("weight").cast(_COPIES_TYPE)},
    )
    remaining_words = budget - (col("filled_size") * max_copies - cap)
    remaining_weight = (col("all_weight") - col("filled_weight")).cast("double") + col(
        "weight"
    )
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(cap, level * greatest("weight", lit(0)))
    return sources.select("source", "source_size", target.alias("target"))
