"""Stateful streaming operators that keep per-key state in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    min_by,
    struct,
)

from tillworks.functions.times import day_of
from tillworks.operators.keyed import union_by_name
from tillworks.schemas import TRANSACTIONS, WEBLOGS
from tillworks.sources.topics import ARRIVAL_ORDER
from tillworks.streaming.messages import accepted


def deduplicate_by_arrival(
    stream: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Emit each key once, with its first message's values and its first batch's ``measures``.

    ``dropDuplicates`` would keep an arbitrary message from a micro-batch and send all duplicates
    of a key to one task. An aggregation picks the earliest and combines duplicates before the
    shuffle. In update mode it emits every key in the batch; a key is new if its first and last
    batch timestamps are equal. The cost of a batch depends only on its own keys, not on the total
    state size, and keys never expire.
    """
    aggregates = [(F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")]
    aggregates += [measure.alias(name) for name, measure in measures.items()]
    if values:
        aggregates.append(
            min_by(struct(*values), struct(*ARRIVAL_ORDER)).alias("_first")
        )
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    deduplicated = with_batch_time.groupBy(*keys).agg(*aggregates).filter("_is_new")
    return deduplicated.select(
        *keys, *[col("_first")[name].alias(name) for name in values], *measures
    )


def union_event_dates(
    stream: DataFrame, events: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Union ``stream`` with ``(key, seen_on)`` rows for each key in the batch's events.

    The added rows list every date on which the key has had an event. They come from Spark's state
    store, so a batch can prune a stored table to the dates it needs without scanning the others.
    """
    event_dates = events.groupBy(key).agg(
        collect_set(day_of(time_column)).alias("days")
    )
    return union_by_name(
        [stream, event_dates.select(key, explode("days").alias("seen_on"))]
    )


def new_orders(messages: DataFrame, values: Sequence[str]) -> DataFrame:
    """Deduplicate orders by transaction ID, keeping the first accepted message's values."""
    return deduplicate_by_arrival(
        accepted(messages, [TRANSACTIONS]), ["transaction_id"], values
    )


def new_hits(messages: DataFrame) -> DataFrame:
    """Deduplicate accepted web hits on all message fields."""
    return deduplicate_by_arrival(
        accepted(messages, [WEBLOGS]), list(WEBLOGS.message_fields)
    )
