"""Validate incoming messages and quarantine the invalid ones, without storing the valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tillworks.schemas import FEEDS
from tillworks.sources.tables import read_parquet
from tillworks.sources.workspace import new_workspace_path
from tillworks.streaming.ingest import QUARANTINE
from tillworks.streaming.messages import decode, filter_by_topics
from tillworks.streaming.replay import recorded_messages, replay_log


def create_quarantine_writer(messages: DataFrame, output_dir: str) -> DataStreamWriter:
    """Create a writer that appends each invalid message's position, payload and rejection reason.

    Spark's file sink exposes only committed batches, so a restart neither loses nor duplicates one.
    """
    return (
        decode(filter_by_topics(messages, FEEDS), FEEDS)
        .filter(isnotnull("reason"))
        .select(*QUARANTINE.columns)
        .writeStream.format("parquet")
        .options(
            path=f"{output_dir}/{QUARANTINE.name}",
            checkpointLocation=f"{output_dir}/checkpoint",
        )
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages quarantined so far by :func:`create_quarantine_writer`."""
    return read_parquet(spark, f"{output_dir}/{QUARANTINE.name}", QUARANTINE.types)


def run_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and quarantine invalid messages with their rejection reason."""
    output_dir = new_workspace_path(spark, "screening")
    messages = recorded_messages(spark, data_dir, FEEDS)
    replay_log(messages, lambda stream: create_quarantine_writer(stream, output_dir))
    return read_quarantine(spark, output_dir)
