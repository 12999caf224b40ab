"""Producer that publishes every row of the four feeds to its topic as a JSON message."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, json_tuple, lit

from tillworks.functions.columns import finite_or_null
from tillworks.functions.json_records import to_json_message
from tillworks.functions.times import format_iso_timestamp
from tillworks.operators.keyed import union_by_name
from tillworks.schemas import FEEDS, Feed
from tillworks.sources.tables import read_raw_feed
from tillworks.sources.topics import FolderTopics, KafkaTopics
from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)


def encode(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize uncleaned rows as ``(topic, payload)``. NaN is invalid JSON, so it becomes null."""
    event_time = col(feed.time_column)
    fields = {name: col(name) for name in feed.message_fields}
    fields["timestamp"] = (
        event_time
        if feed.columns[feed.time_column] == "string"
        else format_iso_timestamp(event_time)
    )
    for name, sql_type in feed.message_fields.items():
        if sql_type == "double":
            fields[name] = finite_or_null(name)
    if "hashtags" in feed.columns:
        fields["hashtags"] = col("hashtags")
    return df.select(
        lit(feed.name).alias("topic"), to_json_message(fields).alias("payload")
    )


def publish_job(
    raw_feeds: Mapping[Feed, DataFrame], topics: FolderTopics | KafkaTopics
) -> int:
    """Send every row to its feed's topic, and return the number of messages."""
    sent_count = topics.send(
        union_by_name(encode(df, feed) for feed, df in raw_feeds.items())
    )
    log.info("%d messages sent", sent_count)
    return sent_count


def run_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four raw feeds to a topic folder and read the messages back."""
    topics = FolderTopics(spark, new_workspace_path(spark, "topics"))
    publish_job({feed: read_raw_feed(spark, data_dir, feed) for feed in FEEDS}, topics)
    id_columns = [feed.id_column for feed in FEEDS]
    fields = ["customer_id", *id_columns]
    published = topics.read().select(
        "topic", "payload", json_tuple("payload", *fields).alias(*fields)
    )
    return published.select(
        "topic", coalesce(*id_columns).alias("record_id"), "customer_id", "payload"
    )
