"""Deduplicate messages by record id, either globally or within a one-hour window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillworks.operators.keyed import union_by_name
from tillworks.operators.thinning import throttle_events
from tillworks.schemas import FEEDS, Table
from tillworks.sources.store import Transaction
from tillworks.sources.topics import ARRIVAL_ORDER
from tillworks.streaming.messages import accepted
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import deduplicate_by_arrival

DEDUP_WINDOW = timedelta(hours=1)

_DEDUP_KEYS = ["topic", "record_id"]

DEDUPLICATED_MESSAGES = Table(
    "kept_messages",
    {
        "topic": "string",
        "partition_no": "bigint",
        "offset_no": "bigint",
        "record_id": "string",
        "arrived_at": "timestamp_ntz",
    },
)

DEDUP_STATE = Table("remembered", DEDUPLICATED_MESSAGES.columns)


def accepted_ids(messages: DataFrame) -> DataFrame:
    """Select the topic, partition, offset, record id and arrival time of accepted messages."""
    return accepted(messages, FEEDS).select(*DEDUPLICATED_MESSAGES.columns)


def keep_once_per_horizon(change: Transaction, messages: DataFrame) -> None:
    """Drop messages that arrive within ``DEDUP_WINDOW`` of an emitted message with the same id.

    State holds only the messages emitted in each topic's last hour, so it stays bounded.
    ``dropDuplicatesWithinWatermark`` also bounds its state, but evicts keys only between
    micro-batches, so its output would depend on batch boundaries.
    """
    state = change.read(DEDUP_STATE)
    events = union_by_name([state, messages.withColumn("is_new", lit(True))])
    tiebreakers = ["is_new", "partition_no", "offset_no"]
    deduplicated = throttle_events(
        events, _DEDUP_KEYS, "arrived_at", DEDUP_WINDOW, ties=tiebreakers
    )
    emitted = change.append(DEDUPLICATED_MESSAGES, deduplicated.filter("is_new"))

    # Small enough to broadcast: one row for each of the four topics.
    latest_arrivals = events.groupBy("topic").agg(F.max("arrived_at").alias("now"))
    merged_state = state.unionByName(emitted).join(broadcast(latest_arrivals), "topic")
    change.replace(
        DEDUP_STATE,
        merged_state.filter(col("arrived_at") + lit(DEDUP_WINDOW) >= col("now")),
    )


def first_ids(messages: DataFrame) -> DataFrame:
    """Return the first accepted message for each topic and record id."""
    return deduplicate_by_arrival(accepted_ids(messages), _DEDUP_KEYS, ARRIVAL_ORDER)


def keep_all(change: Transaction, messages: DataFrame) -> None:
    """Append a micro-batch that was already deduplicated upstream."""
    change.append(DEDUPLICATED_MESSAGES, messages.hint("rebalance"))


WINDOWED_DEDUP_JOB = LiveJob(FEEDS, accepted_ids, keep_once_per_horizon)
GLOBAL_DEDUP_JOB = LiveJob(FEEDS, first_ids, keep_all)


def run_stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics, dropping messages whose id was emitted within the last hour."""
    return replay(spark, data_dir, WINDOWED_DEDUP_JOB).read(DEDUPLICATED_MESSAGES)


def run_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics, keeping only the first accepted message for each id."""
    return replay(spark, data_dir, GLOBAL_DEDUP_JOB).read(DEDUPLICATED_MESSAGES)
