"""Replay a recorded message log through a streaming job to rebuild its tables."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.times import timestamp_literal
from tillworks.schemas import Feed, to_ddl
from tillworks.session import SHARED_ARTIFACT_SETTINGS
from tillworks.sources.folders import Folder
from tillworks.sources.store import Store
from tillworks.sources.tables import MESSAGE_COLUMNS, read_message_log
from tillworks.sources.workspace import new_workspace_path, temporary_folder
from tillworks.streaming.messages import filter_by_topics
from tillworks.streaming.runner import LiveJob, catch_up, start

BATCH_SIZE_SETTING = "spark.tillworks.replayBatchMessages"
DEFAULT_BATCH_MESSAGES = 500_000_000
MIN_BATCHES = 2

# Target range of messages per task. Below the minimum, a task is not worth its startup overhead.
_MIN_TASK_MESSAGES = 5_000
_MAX_TASK_MESSAGES = 2_000_000


def recorded_messages(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Read the message log, filtered to the given feeds' topics."""
    return filter_by_topics(read_message_log(spark, data_dir), feeds)


def filter_by_arrival_time(
    messages: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the messages that arrived in ``[start, end)``. None leaves that side unbounded."""
    if start is not None:
        messages = messages.filter(col("arrived_at") >= timestamp_literal(start))
    if end is not None:
        messages = messages.filter(col("arrived_at") < timestamp_literal(end))
    return messages


def replay_log(
    messages: DataFrame, consumer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Stream a log to a consumer in arrival order, in bounded micro-batches of similar size.

    The file source does not guarantee an order for files discovered together. The log is therefore
    staged in one pass as a folder per batch, and each is moved into the source directory in turn.
    """
    spark = messages.sparkSession
    message_count, boundaries = _plan_batches(messages)
    # Spark cannot coalesce small state partitions later, so start with fewer for a small log.
    num_partitions = min(
        _compute_task_count(spark, message_count),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    reader = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).option(
        "recursiveFileLookup", True
    )
    with temporary_folder(spark) as path:
        _write_batches(messages, message_count, boundaries, f"{path}/waiting")
        Folder(spark, f"{path}/arrived").create()
        writer = consumer(reader.parquet(f"{path}/arrived"))
        folder = Folder(spark, path)
        settings = {
            **SHARED_ARTIFACT_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with _stream_processor(
            spark, writer, settings, folder.moves_at_once
        ) as process_available:
            for batch_number in range(len(boundaries) + 1):
                if folder.has(f"waiting/batch={batch_number}"):
                    folder.move(
                        f"waiting/batch={batch_number}", f"arrived/{batch_number}"
                    )
                process_available()


def replay_job(messages: DataFrame, job: LiveJob) -> Store:
    """Run a job over recorded messages, writing to a new store."""
    store = Store(
        messages.sparkSession, new_workspace_path(messages.sparkSession, "live")
    )
    replay_log(messages, lambda stream: job.writer(stream, store))
    return store


def replay(spark: SparkSession, data_dir: str, job: LiveJob) -> Store:
    """Run a job over all messages for its topics in ``data_dir``, writing to a new store."""
    return replay_job(recorded_messages(spark, data_dir, job.feeds), job)


@contextmanager
def _stream_processor(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: dict[str, str],
    keep_running: bool,
) -> Iterator[Callable[[], None]]:
    """Yield a function that processes all available input.

    Where folder moves are not atomic, as on object stores, a running query could read a partial
    batch. In that case the query is stopped after each batch and resumed from its checkpoint.
    """
    if not keep_running:
        yield partial(catch_up, spark, writer, settings)
        return
    query = start(spark, writer, "0 seconds", settings)

    def process_available() -> None:
        # The first call can return early if a file listing began just before the batch was moved.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield process_available
    finally:
        query.stop()


def _plan_batches(messages: DataFrame) -> tuple[int, list[datetime]]:
    """Return the message count and the arrival times to use as batch boundaries."""

    def compute_batch_stats(num_batches: int) -> tuple[int, list[datetime]]:
        quantiles = percentile_approx(
            "arrived_at", [i / num_batches for i in range(1, num_batches)]
        )
        count, arrival_times = messages.agg(F.count("*"), quantiles).first()
        return count, sorted(set(arrival_times or []))

    max_batch_size = int(
        messages.sparkSession.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_MESSAGES))
    )
    message_count, boundaries = compute_batch_stats(MIN_BATCHES)
    required_batches = math.ceil(message_count / max_batch_size)
    return (
        compute_batch_stats(required_batches)
        if required_batches > MIN_BATCHES
        else (message_count, boundaries)
    )


def _write_batches(
    messages: DataFrame, message_count: int, boundaries: Sequence[datetime], path: str
) -> None:
    """Write the messages partitioned by batch number, with each file sized for one task."""
    cases = [
        when(col("arrived_at") < timestamp_literal(boundary), i)
        for i, boundary in enumerate(boundaries)
    ]
    batched = messages.withColumn("batch", coalesce(*cases, lit(len(boundaries))))
    batch_size = math.ceil(message_count / (len(boundaries) + 1))
    records_per_file = max(
        batch_size // _compute_task_count(messages.sparkSession, batch_size) + 1,
        _MIN_TASK_MESSAGES,
    )
    batched.write.partitionBy("batch").option(
        "maxRecordsPerFile", records_per_file
    ).parquet(path)


def _compute_task_count(spark: SparkSession, message_count: int) -> int:
    """Derive the task count from the message count, not bytes, as parsing costs far more than I/O."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, message_count // _MIN_TASK_MESSAGES + 1
    )
    return max(parallelism, math.ceil(message_count / _MAX_TASK_MESSAGES))
