"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

Rows are bucketed by the hash of their id. A bucket holds the rows that share a hash prefix, and
only buckets over the byte limit are split on the next bit. A shard id is that prefix with a
leading 1 bit, so the children of shard ``n`` are ``2n`` and ``2n + 1``. Adding rows therefore
only reassigns rows in the shards that split.

Edge cases: null text counts as zero bytes, and a row with a null id is hashed by its text. A single
row over the limit cannot be split, nor can rows that share an id; they get a dedicated shard
flagged as ``oversized``. Empty input produces no shards.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.frames import (
    broadcast_if_small,
    filter_by_keys,
    aggregate_by_key,
    scratch_steps,
    unique_column_name,
)
from tillworks.sources.workspace import materialize_with_metrics

_HASH_BITS = 62

# Number of hash bits added by each additional directory level.
_LEVEL_BITS = 8


@dataclass(frozen=True)
class ShardDirectory:
    """Lookup tables of ``slot, shard_id``, keyed by hash prefix length in bits.

    The first level covers nearly all rows. Deeper levels exist only for slots that still exceed
    the limit, so one huge document does not repeatedly double the whole directory.
    ``shards`` has the columns ``shard_id, hash_prefix, n_docs, n_bytes, oversized``.
    """

    levels: dict[int, DataFrame]
    shards: DataFrame

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``shard_id`` on the rows that the directory was built from."""
        slot_col = unique_column_name(docs, "slot")
        shard_col = unique_column_name(docs, "found")
        docs = docs.withColumn("shard_id", lit(None).cast("bigint"))
        for depth, level in self.levels.items():
            lookup = broadcast_if_small(level.toDF(slot_col, shard_col))
            docs = docs.join(
                lookup, _bucket(_hash_path(), lit(depth)) == col(slot_col), "left"
            )
            docs = docs.withColumn("shard_id", coalesce("shard_id", shard_col)).drop(
                slot_col, shard_col
            )
        return docs


def build_directory(docs: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build a shard directory, splitting buckets until each has at most ``max_bytes`` of UTF-8 text."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    with scratch_steps(docs.sparkSession) as materialize_step:
        text_bytes = zeroifnull(octet_length("text"))
        rows, metrics = materialize_with_metrics(
            docs.select(_hash_path().alias("place"), text_bytes.alias("n_bytes")),
            total=F.sum("n_bytes"),
        )
        depth = math.ceil((metrics["total"] or 0) / max_bytes).bit_length() + 2
        levels, shards, min_depth = {}, [], 0
        while True:
            level = materialize_step(
                _resolve_leaf_buckets(rows, min_depth, depth, max_bytes)
            )
            resolved = level.filter(isnotnull("shard"))
            levels[depth] = resolved.select("slot", "shard.shard_id")
            shards.append(resolved.select("shard.*").distinct())
            unresolved = level.filter(isnull("shard")).select("slot")
            if not unresolved.count():
                break
            rows = filter_by_keys(rows, _bucket(col("place"), lit(depth)), unresolved)
            min_depth, depth = depth + 1, min(depth + _LEVEL_BITS, _HASH_BITS)
    manifest = reduce(DataFrame.union, shards).select(
        "shard_id",
        substr(F.bin("shard_id"), lit(2)).alias("hash_prefix"),
        "n_docs",
        "n_bytes",
        (col("n_bytes") > max_bytes).alias("oversized"),
    )
    return ShardDirectory(levels, manifest)


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard to a new directory, followed by the shard manifest.

    Returns the rows with their ``shard_id`` and the manifest, both read back from storage.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes)
    assigned = directory.assign(docs)
    with scratch_steps(spark):
        assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(
            f"{output_dir}/rows"
        )
        directory.shards.write.parquet(f"{output_dir}/shards")
    return (
        spark.read.schema(assigned.schema).parquet(f"{output_dir}/rows"),
        spark.read.schema(directory.shards.schema).parquet(f"{output_dir}/shards"),
    )


def _hash_path() -> Column:
    """Return the row's hash bits, prefixed with a sentinel 1 bit."""
    row_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    return shiftrightunsigned(row_hash, 64 - _HASH_BITS).bitwiseOR(1 << _HASH_BITS)


def _bucket(hash_path: Column, depth: Column, path_bits: int = _HASH_BITS) -> Column:
    return call_function("shiftright", hash_path, path_bits - depth)


def _resolve_leaf_buckets(
    rows: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty ``depth``-bit slot to its shallowest bucket that needs no split, or null."""
    aggregations = (
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    hash_path = col("place")
    slots = (
        rows.withColumns({"n_docs": lit(1), "lowest": hash_path, "highest": hash_path})
        .groupBy(_bucket(hash_path, lit(depth)).alias("slot"))
        .agg(*aggregations)
    )
    prefixes = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
    prefixes = prefixes.withColumn(
        "shard_id", _bucket(col("slot"), col("depth"), depth)
    )
    is_leaf = (col("n_bytes") <= max_bytes) | (col("lowest") == col("highest"))
    leaf = when(is_leaf, struct("shard_id", "n_docs", "n_bytes"))
    return (
        prefixes.select("slot", "shard_id")
        .join(aggregate_by_key(prefixes, "shard_id", *aggregations), "shard_id")
        .groupBy("slot")
        .agg(F.min(leaf).alias("shard"))
    )
