"""Running totals, previous values and as-of joins over groups of any size.

A window function processes each group in a single task, so only non-hot keys use one directly.
Rows with hot keys are range-partitioned, sorted and split into slices. Each slice is windowed
independently and then combined with a one-row aggregate of the preceding slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillworks.functions.columns import ColumnOrName, column
from tillworks.operators.keyed import join_null_safe, union_by_name
from tillworks.operators.skew import HotKeys, find_hot_keys
from tillworks.sources.workspace import materialize, materialize_with_count

# The table of slice aggregates has at most this many rows, plus two per sorted partition and one
# per hot key. It is broadcast only if the number of hot keys is within the broadcast limit.
MAX_SLICES = 65_536

Measures = Mapping[str, ColumnOrName]


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    so_far: Measures | None = None,
    overall: Measures | None = None,
    previous: Measures | None = None,
) -> DataFrame:
    """Add window measures partitioned by ``keys`` and ordered by ``order_by``.

    Each measure argument maps output column names to expressions: ``so_far`` is the running sum
    including the current row, ``overall`` is the group total, and ``previous`` is the last
    non-null value before the current row. Without keys, the whole table is one group.

    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    hot_keys = find_hot_keys(rows, keys) if keys else None
    return with_running_measures_for_hot_keys(
        rows,
        keys,
        order_by,
        hot_keys,
        so_far=so_far,
        overall=overall,
        previous=previous,
    )


def with_running_measures_for_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    hot_keys: HotKeys | None,
    *,
    so_far: Measures | None = None,
    overall: Measures | None = None,
    previous: Measures | None = None,
) -> DataFrame:
    """Apply :func:`with_running_measures` using precomputed hot keys."""
    measures = (so_far or {}, overall or {}, previous or {})
    rows = rows.withColumns(
        {n: column(v) for group in measures for n, v in group.items()}
    )
    if not keys:
        single_group_df = rows.withColumn("_all", lit(True))
        return _apply_windows_in_slices(
            single_group_df, ["_all"], order_by, *measures, few_keys=True
        ).drop("_all")
    if not hot_keys:
        return _apply_windows(rows, keys, order_by, *measures)
    non_hot_df, hot_df = hot_keys.split(rows)
    hot_result_df = _apply_windows_in_slices(
        hot_df, keys, order_by, *measures, few_keys=hot_keys.are_few
    )
    return _apply_windows(non_hot_df, keys, order_by, *measures).unionByName(
        hot_result_df
    )


def asof_join(
    left_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    event_time: str,
    *,
    prefer: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Join each left row to the latest event with the same key at or before its time.

    ``match`` is added as a struct of the event's non-key columns; it is null if no event matches
    or the left row has a null key or time. Ties on event time go to the smallest ``prefer``
    values, nulls last. ``count_as`` names an optional column for the running event count.
    Both sides are unioned and scanned once, which avoids generating candidate row pairs.
    """
    left_cols = [name for name in left_df.columns if name not in keys]
    event_struct = struct(*[name for name in events_df.columns if name not in keys])
    combined_df = union_by_name(
        [
            left_df.select(*keys, *left_cols, column(left_time).alias("_at")),
            events_df.dropna(subset=[*keys, event_time]).select(
                *keys, col(event_time).alias("_at"), event_struct.alias("_event")
            ),
        ]
    )
    is_left_row = isnull("_event")
    tie_breakers = [col("_event")[name].desc_nulls_first() for name in prefer]
    counts = {count_as: (~is_left_row).cast("bigint")} if count_as else {}
    order_by = ["_at", is_left_row, *tie_breakers]
    windowed_df = with_running_measures(
        materialize(combined_df),
        keys,
        order_by,
        so_far=counts,
        previous={"match": "_event"},
    )
    return windowed_df.filter(is_left_row).select(*left_df.columns, "match", *counts)


def _apply_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    so_far: Measures,
    overall: Measures,
    previous: Measures,
) -> DataFrame:
    """Replace each measure column with its window result."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {name: F.sum(name).over(running_window) for name in so_far}
        | {name: F.sum(name).over(full_window) for name in overall}
        | {
            name: last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    )


def _apply_windows_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    so_far: Measures,
    overall: Measures,
    previous: Measures,
    few_keys: bool,
) -> DataFrame:
    sliced_df = _assign_slices(rows, keys, order_by)
    slice_keys = [*keys, "_slice"]
    slice_aggregates_df = sliced_df.groupBy(*slice_keys).agg(
        *[F.sum(name).alias(name) for name in (*so_far, *overall)],
        *[max_by(n, when(isnotnull(n), col("_row"))).alias(n) for n in previous],
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = slice_aggregates_df.select(
        *slice_keys,
        *[
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in so_far
        ],
        *[F.sum(name).over(key_window).alias(f"_carried_{name}") for name in overall],
        *[
            last(n, ignorenulls=True).over(preceding_window).alias(f"_carried_{n}")
            for n in previous
        ],
    )

    def get_carryover(name: str) -> Column:
        return col(f"_carried_{name}")

    windowed_df = _apply_windows(sliced_df, slice_keys, ["_row"], so_far, {}, previous)
    carryover_df = broadcast(carryover_df) if few_keys else carryover_df
    result_df = join_null_safe(
        windowed_df, carryover_df, slice_keys, "inner"
    ).withColumns(
        {n: coalesce(get_carryover(n) + col(n), get_carryover(n), n) for n in so_far}
        | {name: get_carryover(name) for name in overall}
        | {name: coalesce(name, get_carryover(name)) for name in previous}
    )
    return result_df.select(*rows.columns)


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add an ordered, non-consecutive ``_row`` ID and bucket adjacent rows into a ``_slice``.

    The input partition ID breaks ties, so even duplicate rows are spread across partitions. The
    row IDs are materialized because range boundaries can change each time the plan runs.
    """
    numbered_df, row_count = materialize_with_count(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .select(*rows.columns, monotonically_increasing_id().alias("_row"))
    )
    slice_size = max(math.isqrt(row_count), row_count // MAX_SLICES) + 1
    return numbered_df.withColumn("_slice", expr(f"_row div {slice_size}"))
