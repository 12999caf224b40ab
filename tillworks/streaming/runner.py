"""Run streaming jobs so that each micro-batch is applied to their tables exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.schemas import Feed
from tillworks.session import SHARED_ARTIFACT_SETTINGS
from tillworks.sources.store import Store
from tillworks.sources.workspace import materialize_with_metrics, temporary_steps

# Use RocksDB because keys never expire, so the state outgrows executor memory.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark rejects chained update-mode aggregations to prevent double counting. Ours emit each key once.
_CHAINED_STATEFUL_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveJob:
    """A streaming plan over a set of topics, and the logic that writes its micro-batches to a store.

    ``prepare`` transforms the message stream into a stream of rows, and ``apply(change, rows)``
    merges a batch of them into the store. ``measures`` are aggregates collected while the batch
    is read, with no extra pass; ``apply`` receives their values as keyword arguments.

    The batch ID is committed atomically with the batch's changes. After a failure Spark redelivers
    the last batch: a committed batch is skipped, and an uncommitted one left no partial writes.
    """

    feeds: tuple[Feed, ...]
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[..., None]
    measures: Mapping[str, Column] = field(default_factory=dict)

    def writer(self, messages: DataFrame, store: Store) -> DataStreamWriter:
        """Bind the job to a stream and a store, and return a writer to pass to :func:`start`."""

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            batch_id = [
                store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            ]
            with temporary_steps(store.spark):
                # A stateful plan must run exactly once, even for a batch that is then skipped.
                rows, metrics = materialize_with_metrics(
                    batch, store.spark, size=count("*"), **self.measures
                )
                if (
                    metrics.pop("size")
                    and store.snapshot().notes.get("last_batch") != batch_id
                ):
                    with store.change() as change:
                        self.apply(change, rows, **metrics)
                        change.notes["last_batch"] = batch_id

        return (
            self.prepare(messages)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.root}/checkpoint")
            .foreachBatch(process_batch)
        )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query with a trigger interval such as ``"10 seconds"``, or ``availableNow``.

    ``settings`` apply to this query only.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    state_settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    with _stream_start_lock, _override_settings(
        spark, {**state_settings, **_CHAINED_STATEFUL_SETTINGS, **(settings or {})}
    ):
        return writer.trigger(**trigger).start()


def catch_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Resume a query, process all available input, and stop."""
    start(
        spark, writer, settings={**SHARED_ARTIFACT_SETTINGS, **(settings or {})}
    ).awaitTermination()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
