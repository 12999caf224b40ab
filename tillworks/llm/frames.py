"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    isnotnull,
    struct,
    xxhash64,
    zeroifnull,
)

from tillworks.sources.workspace import (
    materialize,
    materialize_with_count,
    temporary_steps,
)

# Row limit for broadcasting a table of a few numeric columns. Larger tables use a shuffle join.
BROADCAST_ROWS_CONF = "spark.tillworks.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000

_STEP_SPARK_CONF = {
    # Each step is materialized to shared storage, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up intermediate data on exit. Yields a function that materializes outputs to retain."""
    outer_context = copy_context()
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            spark.conf.set(name, value)
        with temporary_steps(spark):
            yield lambda df: outer_context.run(materialize, df)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if small enough, to avoid shuffling the texts."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        broadcast(df)
        if (df.count() if row_count is None else row_count) <= limit
        else df
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key so that the result can be joined back to skewed data.

    AQE only splits a skewed join if both sides come directly from a shuffle. Deriving the key
    from an aggregate hides this side's existing partitioning from the optimizer.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(first(key).alias(key), *aggregates).drop("_group")


def with_exclusive_prefix_sum(
    df: DataFrame, group: str, bucket: str, order_by: Sequence[Column | str], value: str
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows in each non-null ``group``.

    ``bucket`` numbers consecutive ranges of the sort order. Each bucket is summed separately and
    offset by the totals of the preceding buckets, so no task has to process an entire group.
    """
    frame = (Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy(group).orderBy(bucket).rowsBetween(*frame)
    row_window = (
        Window.partitionBy(group, bucket).orderBy(*order_by).rowsBetween(*frame)
    )
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias(value))
    offsets = totals.select(
        group, bucket, F.sum(value).over(bucket_window).alias("before")
    )
    prefix_sum = zeroifnull("before") + zeroifnull(F.sum(value).over(row_window))
    return df.join(offsets, [group, bucket]).withColumn("before", prefix_sum)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """Build a composite key from the id and text hash, which tolerates null or duplicate ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi-join against a materialized single-column key table, or anti-join with ``anti``."""
    key_column = unique_column_name(df, "key")
    return df.join(
        broadcast_if_small(keys.toDF(key_column)), key == col(key_column), how
    )


def deduplicate_by_id(df: DataFrame, id_column: str, *values: str) -> DataFrame:
    """Select the id and value columns, keeping the row with the greatest values per non-null id."""
    df = df.select(id_column, *values).filter(isnotnull(id_column))
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        df.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    if not n_duplicate_ids:
        return df
    max_rows = (
        filter_by_keys(df, col(id_column), duplicate_ids)
        .groupBy(id_column)
        .agg(F.max(struct(*values)).alias("row"))
    )
    unique_rows = filter_by_keys(df, col(id_column), duplicate_ids, "anti")
    return unique_rows.unionByName(materialize(max_rows.select(id_column, "row.*")))
