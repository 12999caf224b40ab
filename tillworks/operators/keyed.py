"""Key-based deduplication, ranking and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from tillworks.functions.columns import ColumnOrName, all_of


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``sort_key``.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), sort_key).alias("_first")
    )
    return deduplicated.select(*keys, "_first.*").select(*df.columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies a limit of up to 1,000 within each task before the shuffle, so a large group
    shuffles only each partition's top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_null_safe(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming`` whose key is not in ``existing``.

    A plain anti join would shuffle every existing key for each small batch. Semi-joining on the
    incoming keys first lets Spark broadcast them when they are small enough, so the existing
    table only needs a scan of its key columns.
    """
    matched_keys = semi_join(existing.select(*keys), incoming, keys)
    return join_null_safe(incoming, matched_keys, keys, "left_anti")
