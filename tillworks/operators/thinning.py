"""Throttling to at most one event per key and interval; each retained event starts an interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from tillworks.operators.keyed import first_per_key
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.skew import find_hot_keys
from tillworks.sources.workspace import materialize, materialize_with_count


def throttle_events(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    interval: timedelta,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Keep each key's first event, then the first more than ``interval`` after it, and so on.

    Ties on event time go to the smallest values of the ``ties`` columns. The input is
    read more than once, so materialize it first if it is expensive to compute.
    """
    order_by = [time_col, *ties]
    hot_keys = find_hot_keys(events_df, keys)
    if not hot_keys:
        return _throttle_sequentially(events_df, keys, order_by, interval)
    non_hot_df, hot_df = hot_keys.split(events_df)
    return _throttle_sequentially(non_hot_df, keys, order_by, interval).unionByName(
        _throttle_by_pointer_jumping(hot_df, keys, order_by, interval)
    )


def _throttle_sequentially(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    interval: timedelta,
) -> DataFrame:
    """Throttle non-hot keys, which each fit in one task, by folding over their sorted events."""
    time_col = order_by[0]
    other_cols = [name for name in events_df.columns if name not in (*keys, *order_by)]

    def append_if_due(acc: Column, event: Column) -> Column:
        is_due = event[time_col] > element_at(acc, -1)[time_col] + lit(interval)
        return when(is_due, concat(acc, array(event))).otherwise(acc)

    return (
        events_df.groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by, *other_cols))).alias("_events"))
        .withColumn(
            "_kept", aggregate("_events", F.slice("_events", 1, 1), append_if_due)
        )
        .select(*keys, inline_outer("_kept"))
        .select(*events_df.columns)
    )


def _throttle_by_pointer_jumping(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    interval: timedelta,
) -> DataFrame:
    """Throttle keys of any size, using pointer jumping to resolve the sequential dependency.

    Each event is linked to the one that would be retained next, and the link distance doubles
    until no links remain. The number of joins is logarithmic in the length of the longest chain,
    and the loop is skipped if the events span less than the interval.
    """
    time_col = order_by[0]
    event_keys = [*keys, time_col]
    events_df = materialize(first_per_key(events_df, event_keys, struct(*order_by)))
    retained_df = events_df.groupBy(*keys).agg(F.min(time_col).alias(time_col))
    links_df, link_count = materialize_with_count(
        _find_successors(events_df.select(*event_keys), keys, time_col, interval)
    )
    while link_count:
        reachable_times = explode(array_compact(array(time_col, "_next"))).alias(
            time_col
        )
        retained_df = retained_df.join(links_df, event_keys, "left").select(
            *keys, reachable_times
        )
        links_df, link_count = materialize_with_count(
            _double_links(links_df, keys, time_col)
        )
    return events_df.join(retained_df, event_keys, "left_semi")


def _find_successors(
    events_df: DataFrame, keys: Sequence[str], time_col: str, interval: timedelta
) -> DataFrame:
    """Return events with a successor over ``interval`` later, and its earliest time ``_next``."""
    markers = array(
        struct(col(time_col).alias("_at"), lit(True).alias("_is_event")),
        struct(
            (col(time_col) + lit(interval)).alias("_at"), lit(False).alias("_is_event")
        ),
    )
    windowed_df = with_running_measures(
        events_df.select("*", inline(markers)),
        keys,
        [desc("_at"), "_is_event"],
        previous={"_next": when(col("_is_event"), col(time_col))},
    )
    return windowed_df.filter("NOT _is_event AND _next IS NOT NULL").select(
        *keys, time_col, "_next"
    )


def _double_links(links_df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Self-join the links so that each event points to its successor's successor.

    All events in a burst may share a successor, which skews the join. It is followed only by a
    write, so adaptive query execution can split the skewed partition.
    """
    next_hop_df = links_df.select(
        *keys, col(time_col).alias("_next"), col("_next").alias("_further")
    )
    joined_df = links_df.join(next_hop_df, [*keys, "_next"])
    return joined_df.select(*keys, time_col, col("_further").alias("_next"))
