"""Track consumer offsets per partition and subscribe to a topic folder from the latest offset."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillworks.schemas import FEEDS, Table
from tillworks.sources.store import Transaction, Store
from tillworks.sources.topics import FolderTopics
from tillworks.sources.workspace import new_workspace_path
from tillworks.streaming.messages import filter_by_topics
from tillworks.streaming.replay import filter_by_arrival_time, recorded_messages
from tillworks.streaming.runner import LiveJob, catch_up

CONSUMER_OFFSETS = Table(
    "positions",
    {
        "topic": "string",
        "partition_no": "bigint",
        "skipped": "bigint",
        "consumed": "bigint",
        "first_offset": "bigint",
        "next_offset": "bigint",
    },
    key=("topic", "partition_no"),
)


def positions_only(messages: DataFrame) -> DataFrame:
    """Select the topic, partition and offset of the four feeds' messages without reading payloads."""
    return filter_by_topics(messages, FEEDS).select(
        "topic", "partition_no", "offset_no"
    )


def advance(change: Transaction, messages: DataFrame, consumed: bool = True) -> None:
    """Advance each partition's stored offset past a consumed or skipped batch."""
    progress = messages.groupBy(*CONSUMER_OFFSETS.key).agg(
        count_if(lit(not consumed)).alias("skipped"),
        count_if(lit(consumed)).alias("consumed"),
        F.min(when(lit(consumed), col("offset_no"))).alias("first_offset"),
        (F.max("offset_no") + 1).alias("next_offset"),
    )
    change.accumulate(CONSUMER_OFFSETS, progress, first_offset=F.min, next_offset=F.max)


OFFSET_TRACKING_JOB = LiveJob(FEEDS, positions_only, advance)


def skip_backlog(
    topics: FolderTopics, store: Store, job: LiveJob = OFFSET_TRACKING_JOB
) -> None:
    """Start a new consumer at the latest offsets. An existing consumer keeps its offsets.

    The backlog is recorded in the job's own checkpoint, but its payloads are not read.
    """
    if store.snapshot().notes.keys() & {"subscribed", "last_batch"}:
        return
    backlog = topics.stream()
    if job is OFFSET_TRACKING_JOB:
        job = replace(job, apply=partial(advance, consumed=False))
    else:
        backlog = backlog.filter(isnull("offset_no"))
    catch_up(store.spark, job.writer(backlog, store))
    with store.change() as change:
        change.notes["subscribed"] = True


def run_subscribe_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2025, 4, 3),
    stop: datetime = datetime(2025, 4, 4),
) -> DataFrame:
    """Simulate a consumer that subscribes late, stops once and resumes; return its final offsets."""
    messages = recorded_messages(spark, data_dir, FEEDS)
    store = Store(spark, new_workspace_path(spark, "subscription"))
    topics = FolderTopics(spark, f"{store.root}/inbox")
    topics.deliver(filter_by_arrival_time(messages, None, first_start))
    for start_time, end_time in ((first_start, stop), (stop, None)):
        skip_backlog(topics, store)
        topics.deliver(filter_by_arrival_time(messages, start_time, end_time))
        catch_up(spark, OFFSET_TRACKING_JOB.writer(topics.stream(), store))
    return store.read(CONSUMER_OFFSETS)
