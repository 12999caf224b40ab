"""Parquet I/O: readers for the raw data directory and writers that report row counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import TRANSACTIONS, Feed, to_ddl
from tillworks.sources.folders import Folder

UPLOAD_LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "feed": "string",
    "line_text": "string",
}

MESSAGE_COLUMNS = {
    "topic": "string",
    "partition_no": "bigint",
    "offset_no": "bigint",
    "arrived_at": "timestamp_ntz",
    "payload": "string",
}


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw history."""
    return read_parquet(spark, f"{data_dir}/raw_{feed.name}.parquet", feed.columns)


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of uploaded files, with one unparsed line per row."""
    return read_parquet(spark, f"{data_dir}/upload_lines.parquet", UPLOAD_LINE_COLUMNS)


def read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded live messages of all topics."""
    return read_parquet(spark, f"{data_dir}/topic_messages.parquet", MESSAGE_COLUMNS)


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live transaction table written by a previous consumer."""
    return read_parquet(
        spark, f"{data_dir}/stored_transactions.parquet", TRANSACTIONS.live.types
    )


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


class RowCounter:
    """Counts rows with an ``Observation`` during the next action, avoiding a second scan."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        return self._observation.get["rows"]


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, rejecting a non-empty directory with no Spark output."""
    folder = Folder(rows.sparkSession, path)
    if folder.has("*") and not folder.has("{_SUCCESS,_temporary,part-*}"):
        raise FileExistsError(
            f"{path} holds other files than a job's output, so it is kept"
        )
    return rows.write.mode("overwrite")


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a Parquet directory and return the number of rows written."""
    counter = RowCounter(rows)
    create_overwrite_writer(counter.rows, path).partitionBy(*partition_by).parquet(path)
    return counter.count


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read the written rows back."""
    create_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
