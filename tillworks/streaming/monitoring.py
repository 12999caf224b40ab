"""Topic monitoring metrics: message counts by destination and hourly throughput."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from tillworks.functions.columns import first_matching_label
from tillworks.functions.times import period_start, seconds_between
from tillworks.schemas import FEEDS, Table
from tillworks.sources.store import Transaction
from tillworks.sources.tables import read_message_log
from tillworks.streaming.ingest import QUARANTINE
from tillworks.streaming.messages import decode, filter_by_topics
from tillworks.streaming.replay import replay, replay_job
from tillworks.streaming.runner import LiveJob

ROUTE_COUNTS = Table(
    "route_counts",
    {
        "topic": "string",
        "destination": "string",
        "reason": "string",
        "messages": "bigint",
    },
    key=("topic", "destination", "reason"),
)

HOURLY_INTAKE = Table(
    "hourly_intake",
    {
        "topic": "string",
        "hour_start": "timestamp_ntz",
        "received": "bigint",
        "accepted": "bigint",
        "max_delay_seconds": "double",
    },
    key=("topic", "hour_start"),
)


def route_counts(messages: DataFrame) -> DataFrame:
    """Compute running counts by topic, destination table (null for unknown topics) and reason."""
    routes = {QUARANTINE.name: isnotnull("reason")}
    routes |= {feed.live.name: col("topic") == feed.name for feed in FEEDS}
    routed = decode(messages, FEEDS).withColumn(
        "destination", first_matching_label(routes)
    )
    return routed.groupBy(*ROUTE_COUNTS.key).agg(count("*").alias("messages"))


def hourly_intake(messages: DataFrame) -> DataFrame:
    """Compute running counts and the maximum delay of accepted events by topic and arrival hour."""
    hour_start = period_start("arrived_at", timedelta(hours=1))
    is_accepted = isnull("reason")
    delay = when(is_accepted, seconds_between("timestamp", "arrived_at"))
    return (
        decode(filter_by_topics(messages, FEEDS), FEEDS)
        .withColumn("hour_start", hour_start)
        .groupBy(*HOURLY_INTAKE.key)
        .agg(
            count("*").alias("received"),
            count_if(is_accepted).alias("accepted"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def store_routes(change: Transaction, counts: DataFrame) -> None:
    """Upsert the route counts updated by a micro-batch."""
    change.upsert(ROUTE_COUNTS, counts.hint("rebalance"))


def store_intake(change: Transaction, counts: DataFrame) -> None:
    """Upsert the hourly metrics updated by a micro-batch."""
    change.upsert(HOURLY_INTAKE, counts.hint("rebalance"))


ROUTE_COUNTS_JOB = LiveJob(FEEDS, route_counts, store_routes)
HOURLY_INTAKE_JOB = LiveJob(FEEDS, hourly_intake, store_intake)


def run_route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full message log and count messages by topic, destination and rejection reason."""
    return replay_job(read_message_log(spark, data_dir), ROUTE_COUNTS_JOB).read(
        ROUTE_COUNTS
    )


def run_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four topics and count their messages per arrival hour."""
    return replay(spark, data_dir, HOURLY_INTAKE_JOB).read(HOURLY_INTAKE)
