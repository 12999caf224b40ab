"""Read and write message topics, backed by Kafka or by a directory of Parquet files.

Both transports return the same five columns, so jobs are independent of the transport:
``topic``, ``partition_no``, ``offset_no``, ``arrived_at`` and ``payload``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
    substr,
    try_validate_utf8,
    unix_micros,
)

from tillworks.schemas import to_ddl
from tillworks.sources.folders import Folder
from tillworks.sources.tables import MESSAGE_COLUMNS, RowCounter

ARRIVAL_ORDER = ("arrived_at", "partition_no", "offset_no")

# Parsing costs far more than I/O, so use small row groups to split even modest files across tasks.
_ROW_GROUP_BYTES = 4 * 2**20

# Spark puts the partition column last in the schema.
_FOLDER_COLUMNS = {n: t for n, t in MESSAGE_COLUMNS.items() if n != "topic"} | {
    "topic": "string"
}


def restore_empty_topic(messages: DataFrame) -> DataFrame:
    """Restore empty topic names, which Spark reads back as null from a partition column."""
    return messages.fillna("", ["topic"])


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files, partitioned by topic."""

    spark: SparkSession
    path: str

    def send(self, records: DataFrame) -> int:
        """Append ``(topic, payload)`` rows after the highest offset and return the row count."""
        next_offset = (
            self.read().agg(coalesce(F.max("offset_no") + 1, lit(0))).first()[0]
        )
        counter = RowCounter(records)
        metadata_columns = {
            "partition_no": spark_partition_id().cast("bigint"),
            "offset_no": monotonically_increasing_id().bitwiseAND(2**33 - 1)
            + next_offset,
            "arrived_at": localtimestamp(),
        }
        self.deliver(counter.rows.withColumns(metadata_columns))
        return counter.count

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        writer = (
            messages.select(*_FOLDER_COLUMNS).write.mode("append").partitionBy("topic")
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages currently in the directory."""
        Folder(self.spark, self.path).create()
        messages = self.spark.read.schema(to_ddl(_FOLDER_COLUMNS)).parquet(self.path)
        return restore_empty_topic(messages).select(*MESSAGE_COLUMNS)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the directory, oldest files first, with at most ``max_files`` per micro-batch."""
        Folder(self.spark, self.path).create()
        reader = self.spark.readStream.schema(to_ddl(_FOLDER_COLUMNS))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return restore_empty_topic(reader.parquet(self.path)).select(*MESSAGE_COLUMNS)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics named ``<prefix><feed>``. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed to the Kafka source and sink, e.g. ``{"kafka.security.protocol": "SSL"}``.
    """

    spark: SparkSession
    servers: str
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, records: DataFrame) -> int:
        """Publish ``(topic, payload)`` rows as unkeyed UTF-8 messages and return the row count."""
        counter = RowCounter(self.to_records(records))
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        counter.rows.write.format("kafka").options(**options).save()
        return counter.count

    def stream(
        self, topics: Sequence[str], max_messages: int, from_latest: bool
    ) -> DataFrame:
        """Subscribe to the topics, reading at most ``max_messages`` per micro-batch.

        ``from_latest`` only applies to the first run; restarts resume from the checkpoint.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.prefix + topic for topic in topics),
            "startingOffsets": "latest" if from_latest else "earliest",
            "maxOffsetsPerTrigger": max_messages,
            **self.options,
        }
        return self.from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages.select(
            concat(lit(self.prefix), "topic").alias("topic"),
            col("payload").cast("binary").alias("value"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema, with arrival times in UTC."""
        since_epoch = unix_micros("timestamp") * expr("INTERVAL '0.000001' SECOND")
        return records.select(
            substr("topic", lit(len(self.prefix) + 1)).alias("topic"),
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("offset_no"),
            (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
                "arrived_at"
            ),
            try_validate_utf8(col("value").cast("string")).alias("payload"),
        )
