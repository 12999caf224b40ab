"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Texts are duplicates if they are identical after removing ASCII whitespace. Normalized content is
hashed to a 64-bit key, and keys are hash-partitioned into shards with one filter each. A filter
miss proves that the content is new, at a cost of two bytes per indexed key. Only hits are grouped
by key and compared by content, so neither false positives nor hash collisions can merge texts.

Each duplicate group keeps the text with the most code points, breaking ties by smallest id.

Edge cases: null text is treated as empty, and null ids sort last. Exactly one copy of fully
duplicated rows is kept. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.cuckoo import CuckooFilter
from tillworks.llm.frames import (
    broadcast_if_small,
    filter_by_keys,
    aggregate_by_key,
    row_key,
    scratch_steps,
)
from tillworks.operators.keyed import anti_join
from tillworks.sources.folders import Folder
from tillworks.sources.tables import empty_dataframe
from tillworks.sources.workspace import materialize, materialize_with_count

KEYS_PER_SHARD = 250_000

_WHITE_SPACE = " \t\n\v\f\r"
_INDEX_METADATA_FILE = "_shape.json"

# Updates one shard's filter from keys and their counts. Returns the filter and the keys that hit.
_ShardUpdateFn = Callable[
    [CuckooFilter, list[int], list[int]], tuple[CuckooFilter, list[tuple]]
]


@dataclass(frozen=True)
class CopyIndex:
    """A deduplication index of document ``texts``, materialized ``keys`` and per-shard filters.

    The index is immutable: ``insert`` and ``delete`` return a new instance. Save and reload it
    periodically to truncate its lineage.
    """

    shards: int
    shard_capacity: int
    filters: DataFrame
    keys: DataFrame
    texts: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected: int) -> "CopyIndex":
        """Create an empty index sized for ``expected`` distinct texts. It grows as needed."""
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(4 * num_partitions, expected // KEYS_PER_SHARD)
        texts = empty_dataframe(spark, {"doc_id": "bigint", "text": "string"})
        filters = empty_dataframe(spark, {"shard": "bigint", "slots": "binary"})
        return cls(
            num_shards,
            int(1.2 * expected / num_shards),
            filters,
            _describe(texts),
            texts,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CopyIndex":
        tables = {
            t: spark.read.parquet(f"{folder}/{t}") for t in ("filters", "keys", "texts")
        }
        return cls(**Folder(spark, folder).read_json(_INDEX_METADATA_FILE), **tables)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write completes."""
        for table in ("filters", "keys", "texts"):
            getattr(self, table).write.parquet(f"{folder}/{table}")
        metadata = {"shards": self.shards, "shard_capacity": self.shard_capacity}
        Folder(self.keys.sparkSession, folder).publish_json(
            _INDEX_METADATA_FILE, metadata
        )

    def insert(self, docs: DataFrame) -> tuple["CopyIndex", DataFrame]:
        """Insert documents and return the new index and a deduplication result per inserted row.

        The result has ``doc_id, keep_id, group_size, kept, text_sha256`` and the ``row`` key.
        Duplicate groups span all documents currently in the index.
        """
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        added = materialize(
            _describe(texts).withColumn("serial", monotonically_increasing_id())
        )
        probed_filters = materialize(
            self._update(self.filters, added, _insert_missing_keys)
        )
        hits = probed_filters.select(inline("hits"))
        keys = self.keys.unionByName(added.drop("serial"))

        # A false positive needs its own fingerprint, or deleting it would remove another key's.
        false_positives = anti_join(hits.filter("was_hit"), self.keys, ["key"])
        filters = self._update(probed_filters.drop("hits"), false_positives, _add)
        new_index = CopyIndex(
            self.shards,
            self.shard_capacity,
            self._resize(filters, keys),
            keys,
            self.texts.unionByName(texts),
        )
        all_keys = self.keys.unionByName(added, allowMissingColumns=True)
        candidates = filter_by_keys(all_keys, col("key"), hits.select("key"))
        return new_index, _verdicts(
            added, _verify_candidates(candidates, new_index.texts)
        )

    def delete(self, doc_ids: DataFrame) -> "CopyIndex":
        """Delete documents by id. A key is removed from its filter once no document uses it."""
        ids = materialize(doc_ids.select("doc_id").distinct())
        keys = materialize(filter_by_keys(self.keys, col("doc_id"), ids, "anti"))
        orphaned_keys = anti_join(
            filter_by_keys(self.keys, col("doc_id"), ids), keys, ["key"]
        )
        filters = materialize(
            self._update(self.filters, orphaned_keys, _remove_keys).drop("hits")
        )
        texts = filter_by_keys(self.texts, col("doc_id"), ids, "anti")
        return CopyIndex(self.shards, self.shard_capacity, filters, keys, texts)

    def _resize(self, filters: DataFrame, keys: DataFrame) -> DataFrame:
        """Rebuild only the overflowed shards from their materialized keys."""
        filters = filters.drop("hits")
        overflowed = filters.filter("length(slots) = 0")
        overflowed_keys = keys.join(overflowed, self._shard() == col("shard"), "semi")
        rebuilt = self._update(overflowed, overflowed_keys, _rebuild_filter).drop(
            "hits"
        )
        return filters.filter("length(slots) > 0").unionByName(rebuilt)

    def _shard(self) -> Column:
        return pmod(xxhash64("key"), lit(self.shards))

    def _update(
        self, filters: DataFrame, rows: DataFrame, update: _ShardUpdateFn
    ) -> DataFrame:
        """Apply ``update`` to each shard's filter, pre-aggregating the keys to avoid skew."""
        key_counts = rows.groupBy("key").count().withColumn("shard", self._shard())
        return (
            key_counts.groupBy("shard")
            .cogroup(filters.toDF("shard", "slots").groupBy("shard"))
            .applyInArrow(
                partial(_update_shard, update=update, capacity=self.shard_capacity),
                "shard bigint, slots binary, hits array<struct<key: bigint, was_hit: boolean>>",
            )
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the deduplication results of :meth:`CopyIndex.insert` for an entire table."""
    spark = docs.sparkSession
    with scratch_steps(spark) as materialize_output:
        _, results = CopyIndex.empty(spark, docs.count()).insert(docs)
        return materialize_output(results)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns."""
    keep_flags = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("row")
        .agg(bool_or("kept").alias("any_kept"), bool_and("kept").alias("all_kept"))
    )
    duplicates = materialize(keep_flags.filter("NOT all_kept"))
    deduped = filter_by_keys(docs, row_key(), duplicates.select("row"), "anti")
    repeated_keys = duplicates.filter("any_kept").select("row")
    if repeated_keys.isEmpty():
        return deduped
    return deduped.union(
        filter_by_keys(docs, row_key(), repeated_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _normalized_content() -> Column:
    content = coalesce("text", lit(""))
    for char in _WHITE_SPACE:
        content = replace(content, lit(char))
    return content


def _describe(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_sha256", sha2(_normalized_content(), 256)).select(
        "doc_id",
        row_key().alias("row"),
        zeroifnull(length("text")).alias("code_points"),
        "text_sha256",
        xxhash64("text_sha256").alias("key"),
    )


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare filter hits by content and return ``row, best, group_size``.

    Map-side aggregation means each task shuffles a given content only once. Rows whose key has
    no hash collision are joined to their group on the key alone.
    """
    sort_key = struct(-col("code_points"), isnull("doc_id"), "doc_id", "row", "serial")
    rows, row_count = materialize_with_count(
        candidates.groupBy("row", "key").agg(F.min(sort_key).alias("merit"))
    )
    contents = (
        texts.withColumn("row", row_key())
        .join(broadcast_if_small(rows, row_count), "row")
        .select("row", "merit", "key", _normalized_content().alias("content"))
    )
    aggregates = (F.min("merit").alias("best"), F.count("*").alias("group_size"))
    groups = materialize(
        contents.groupBy("key", "content").agg(*aggregates).drop("content")
    )
    colliding_keys, n_collisions = materialize_with_count(
        groups.groupBy("key").count().filter("count > 1").select("key")
    )
    output_columns = ("row", "best", "group_size")
    by_key = rows.join(groups, "key")
    if not n_collisions:
        return by_key.select(*output_columns)

    collisions = materialize(
        filter_by_keys(contents, col("key"), colliding_keys).withColumn(
            "content", struct("key", "content")
        )
    )
    by_content = collisions.join(
        aggregate_by_key(collisions, "content", *aggregates), "content"
    )
    collision_free = filter_by_keys(by_key, col("key"), colliding_keys, "anti")
    return collision_free.select(*output_columns).union(
        by_content.select(*output_columns).distinct()
    )


def _verdicts(added: DataFrame, groups: DataFrame) -> DataFrame:
    is_unique = isnull("best")
    return added.join(materialize(groups), "row", "left").select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | col("best.serial").eqNullSafe(col("serial"))).alias("kept"),
        "text_sha256",
        "row",
    )


def _update_shard(
    keys: pa.Table, stored: pa.Table, *, update: _ShardUpdateFn, capacity: int
) -> pa.Table:
    shard = (stored if len(stored) else keys)["shard"][0].as_py()
    slots = stored["slots"].to_pylist()
    old_filter = CuckooFilter(*slots) if slots else CuckooFilter.empty(capacity)
    keys = keys.sort_by("key")
    new_filter, hits = update(
        old_filter, keys["key"].to_numpy().tolist(), keys["count"].to_numpy().tolist()
    )
    hit_list = pa.array(
        [hits], pa.list_(pa.struct({"key": pa.int64(), "was_hit": pa.bool_()}))
    )
    return pa.table({"shard": [shard], "slots": [bytes(new_filter)], "hits": hit_list})


def _insert_missing_keys(
    shard: CuckooFilter, keys: list[int], counts: list[int]
) -> tuple[CuckooFilter, list]:
    """Insert keys missing from the filter. Keys repeated within the batch also count as hits."""
    hits = []
    for key, count in zip(keys, counts):
        was_hit = key in shard
        if not was_hit:
            shard.add(key)
        if was_hit or count > 1:
            hits.append((key, was_hit))
    return shard, hits


def _add(
    shard: CuckooFilter, keys: list[int], _: list[int]
) -> tuple[CuckooFilter, list]:
    for key in keys:
        shard.add(key)
    return shard, []


def _remove_keys(
    shard: CuckooFilter, keys: list[int], _: list[int]
) -> tuple[CuckooFilter, list]:
    for key in keys:
        shard.remove(key)
    return shard, []


def _rebuild_filter(
    _: CuckooFilter, keys: list[int], __: list[int]
) -> tuple[CuckooFilter, list]:
    return CuckooFilter.holding(keys), []
