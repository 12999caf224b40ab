"""Hot key detection and salted joins for skewed data.

Classifying a key as hot only affects how its rows are partitioned, never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillworks.sources.workspace import materialize_with_count

HOT_KEY_SETTING = "spark.tillworks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Above this many hot keys (12 bytes each), a salted shuffle join replaces the broadcast join.
MAX_BROADCAST_KEYS = 4_000_000

# Up to this many hot keys are inlined in the query plan; larger sets are materialized.
_MAX_INLINE_KEYS = 1_000

_SAMPLES_PER_HOT_KEY = 50
_SALTS_PER_THRESHOLD = 8
_LOOKUP_SALTS = 1_024

# Below this size, rereading a table is cheaper than repartitioning and caching it.
_WORTH_CACHING_BYTES = 128 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """A table of all hot key hashes, each with a salt count proportional to its row count."""

    keys: Sequence[str]
    table: DataFrame
    count: int

    @property
    def are_few(self) -> bool:
        """Whether a table with one or two rows per hot key is small enough to broadcast."""
        return self.count <= MAX_BROADCAST_KEYS

    def with_salts(self, rows: DataFrame) -> DataFrame:
        """Add ``_salts``: the number of salt buckets for the row's key, or null if not hot."""
        hashed_df = rows.withColumn("_fingerprint", xxhash64(*self.keys))
        if self.are_few:
            return hashed_df.join(broadcast(self.table), "_fingerprint", "left").drop(
                "_fingerprint"
            )
        salted_df = hashed_df.withColumn("_copy", _salt(rows, lit(_LOOKUP_SALTS)))
        replicated_df = self.table.withColumn(
            "_copy", _explode_salts(lit(_LOOKUP_SALTS))
        )
        return salted_df.join(replicated_df, ["_fingerprint", "_copy"], "left").drop(
            "_fingerprint", "_copy"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with non-hot keys and rows with hot keys."""
        tagged_df = self.with_salts(rows)
        non_hot_df, hot_df = (
            tagged_df.filter(predicate("_salts")) for predicate in (isnull, isnotnull)
        )
        return non_hot_df.drop("_salts"), hot_df.drop("_salts")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys whose row count exceeds the threshold, or None if there are none.

    Row counts are estimated from a small sample to minimize the shuffle.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    load_factor = col("count") / (threshold * fraction)
    hot_keys_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("_fingerprint"))
        .count()
        .filter(load_factor > 1)
        .select(
            "_fingerprint",
            ceil(load_factor * _SALTS_PER_THRESHOLD).cast("int").alias("_salts"),
        )
    )
    collected_keys = hot_keys_df.take(_MAX_INLINE_KEYS + 1)
    if not collected_keys:
        return None
    if len(collected_keys) > _MAX_INLINE_KEYS:
        return HotKeys(keys, *materialize_with_count(hot_keys_df))
    values_sql = ", ".join(
        f"({fingerprint}L, {salts})" for fingerprint, salts in collected_keys
    )
    return HotKeys(
        keys,
        rows.sparkSession.sql(f"VALUES {values_sql}").toDF(*hot_keys_df.columns),
        len(collected_keys),
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a possibly skewed fact table to a lookup with few rows per key.

    Fact rows with hot keys are salted, and their lookup rows are replicated for every salt value.
    """
    return join_with_hot_keys(facts, lookup, keys, find_hot_keys(facts, keys), how)


def join_with_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Apply :func:`salted_join` using precomputed hot keys."""
    return _SaltedFacts(facts, keys, hot_keys).join(lookup, how)


def shuffled_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply an inner :func:`salted_join` to two potentially large tables, broadcasting neither."""
    return _SaltedFacts(facts, keys, find_hot_keys(facts, keys)).merge(lookup)


@contextmanager
def repeated_join(
    facts: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that applies :func:`shuffled_join` to a lookup, for use in a loop.

    By default, Spark relies on compressed sizes and rebroadcasts a whole side on every iteration.
    Large fact tables are shuffled and sorted once and cached until the context exits, so each
    iteration shuffles only its lookup. Partitions lost with an executor are rebuilt from ``facts``.
    """
    salted_facts = _SaltedFacts(facts, keys, find_hot_keys(facts, keys))
    with ExitStack() as cleanup:
        if _estimated_bytes(facts) > _WORTH_CACHING_BYTES:
            partitioned_df = salted_facts.rows.repartition(
                *salted_facts.on
            ).sortWithinPartitions(*salted_facts.on)
            salted_facts.rows = partitioned_df.persist()
            cleanup.callback(partitioned_df.unpersist)
        yield salted_facts.merge


class _SaltedFacts:
    """A fact table prepared for joining. ``on`` holds the join keys, plus a salt if any are hot."""

    def __init__(self, facts: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None):
        self.rows, self.on = facts, list(keys)
        self._keys, self._hot = list(keys), hot_keys
        if hot_keys:
            self.rows = self._salted(facts, lambda salts: _salt(facts, salts))
            self.on.append("_salt")

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the fact table to the lookup."""
        return self.rows.join(self._matching(lookup), self.on, how).drop("_salt")

    def merge(self, lookup: DataFrame) -> DataFrame:
        """Apply an inner :meth:`join` as a sort-merge join, regardless of size estimates."""
        return self.rows.join(self._matching(lookup).hint("merge"), self.on).drop(
            "_salt"
        )

    def _matching(self, lookup: DataFrame) -> DataFrame:
        # Hashes depend on the data type, so mismatched sides would disagree on which keys are hot.
        if self.rows.select(*self._keys).dtypes != lookup.select(*self._keys).dtypes:
            raise TypeError(
                f"Both sides of a salted join need the same types for {self._keys}"
            )
        return self._salted(lookup, _explode_salts) if self._hot else lookup

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        tagged_df = self._hot.with_salts(rows)
        return tagged_df.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
            "_salts"
        )


def _salt(rows: DataFrame, salts: Column) -> Column:
    """Return a salt that also spreads duplicates but ignores row order, so it is retry-safe."""
    return pmod(F.hash(*rows.columns, spark_partition_id()), salts)


def _explode_salts(salts: Column) -> Column:
    return explode(sequence(lit(0), salts - 1))


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
