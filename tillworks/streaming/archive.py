"""Archive raw messages to the data lake so that any streaming job can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, octet_length, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.times import day_of
from tillworks.sources.tables import MESSAGE_COLUMNS, read_message_log, read_parquet
from tillworks.sources.topics import restore_empty_topic
from tillworks.sources.workspace import new_workspace_path
from tillworks.streaming.replay import replay_log


def create_archive_writer(messages: DataFrame, lake_dir: str) -> DataStreamWriter:
    """Create a writer that stores raw messages, partitioned by topic and arrival day.

    Spark's file sink logs the files of each committed batch and readers see only those files,
    which gives exactly-once output even after a failure.
    """
    return (
        messages.withColumn("arrival_day", day_of("arrived_at"))
        .writeStream.format("parquet")
        .partitionBy("topic", "arrival_day")
        .options(
            path=f"{lake_dir}/messages", checkpointLocation=f"{lake_dir}/checkpoint"
        )
    )


def read_archive(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the archived messages from all committed batches."""
    messages = read_parquet(
        spark, f"{lake_dir}/messages", {**MESSAGE_COLUMNS, "arrival_day": "date"}
    )
    return restore_empty_topic(messages)


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Compute message counts, offset ranges and payload sizes per topic, day and partition."""
    return archive.groupBy("topic", "arrival_day", "partition_no").agg(
        count("*").alias("messages"),
        count_if(isnull("payload")).alias("null_payloads"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
    )


def archive_log(spark: SparkSession, data_dir: str) -> str:
    """Replay the full message log into a new archive and return its directory."""
    lake_dir = new_workspace_path(spark, "archive")
    replay_log(
        read_message_log(spark, data_dir),
        lambda stream: create_archive_writer(stream, lake_dir),
    )
    return lake_dir


def run_stream_archive_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into the archive and summarize its contents."""
    return summarize_archive(read_archive(spark, archive_log(spark, data_dir)))
