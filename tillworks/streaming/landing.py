"""Clean uploaded files incrementally as they arrive, avoiding a full nightly reprocess."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from tillworks.operators.cleaning import clean
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import landing_folder, read_clean, unpack_uploads
from tillworks.schemas import FEEDS, Feed
from tillworks.session import map_concurrently
from tillworks.sources.uploads import stream_uploads
from tillworks.sources.workspace import new_workspace_path
from tillworks.streaming.runner import catch_up

FILES_PER_BATCH = 10_000


def create_cleaning_writer(
    spark: SparkSession,
    upload_dir: str,
    clean_dir: str,
    feed: Feed,
    max_files: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Create a writer that appends each new file's valid rows to the clean table exactly once.

    Rows are stored alongside the batch cleaning job's output. The profile and mart jobs can read
    both at any time and see only committed batches.
    """
    valid_rows = clean(
        stream_uploads(spark, upload_dir, feed, max_files), feed, ["file_name"]
    )
    return valid_rows.writeStream.format("parquet").options(
        path=landing_folder(clean_dir, feed),
        checkpointLocation=f"{clean_dir}/checkpoints/{feed.name}",
    )


def run_stream_clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploaded files into four clean tables and count their rows and customers."""
    upload_dir = unpack_uploads(spark, data_dir)
    clean_dir = new_workspace_path(spark, "clean")

    def clean_and_summarize(feed: Feed) -> DataFrame:
        catch_up(spark, create_cleaning_writer(spark, upload_dir, clean_dir, feed))
        return read_clean(spark, clean_dir, feed).agg(
            lit(feed.name).alias("feed"),
            count("*").alias("clean_rows"),
            count_distinct("customer_id").alias("customers"),
        )

    return union_by_name(map_concurrently(spark, clean_and_summarize, FEEDS))
