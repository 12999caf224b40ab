"""File I/O jobs: reading raw uploads and exporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tillworks.plans.cleaning import read_clean_history, unpack_uploads
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed
from tillworks.sources.exports import (
    estimate_file_count,
    merge_export,
    read_export,
    write_export,
)
from tillworks.sources.tables import read_parquet, upload_lines, write_parquet
from tillworks.sources.uploads import infer_fields, read_uploads, read_uploads_inferred
from tillworks.sources.workspace import new_workspace_path

MERGED_FILE_BYTES = 128 * 2**20


def run_scan_weblog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded web logs into typed rows, tolerating malformed lines."""
    return _read_archived_uploads(spark, data_dir, WEBLOGS)


def run_scan_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded order files into typed rows, tolerating missing or extra fields."""
    return _read_archived_uploads(spark, data_dir, TRANSACTIONS)


def run_scan_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded reviews into typed rows, tolerating malformed lines."""
    return _read_archived_uploads(spark, data_dir, REVIEWS)


def run_scan_social_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded posts into typed rows, preserving tag lists and Unicode."""
    return _read_archived_uploads(spark, data_dir, SOCIAL)


def run_scan_transactions_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded orders with schema inference; columns with unparsable values stay strings."""
    upload_dir = unpack_uploads(spark, data_dir, [TRANSACTIONS])
    return read_uploads_inferred(spark, upload_dir, TRANSACTIONS)


def run_infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types found in the JSON uploads, to show schema drift."""
    return infer_fields(upload_lines(spark, data_dir))


def run_store_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders as Parquet partitioned by month, and read them back."""
    path = new_workspace_path(spark, "orders-by-month")
    orders_df = read_clean_history(spark, data_dir, TRANSACTIONS)
    orders_with_month_df = orders_df.withColumn(
        "order_month", trunc("order_date", "month")
    )
    write_parquet(orders_with_month_df, path, partition_by=["order_month"])
    return read_parquet(spark, path, {**TRANSACTIONS.columns, "order_month": "date"})


def run_export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean orders as CSV with a header row, and read them back."""
    path = new_workspace_path(spark, "orders-export")
    write_export(read_clean_history(spark, data_dir, TRANSACTIONS), path)
    return read_export(spark, path, TRANSACTIONS.columns)


def run_merge_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean reviews as multiple part files, compact them, and read the result back.

    The result is one file unless the export is too large for one task to write.
    """
    parts_dir = new_workspace_path(spark, "review-parts")
    merged_dir = new_workspace_path(spark, "reviews-merged")
    reviews_df = read_clean_history(spark, data_dir, REVIEWS)
    write_export(
        reviews_df.repartition(max(2, spark.sparkContext.defaultParallelism)), parts_dir
    )
    merge_export(
        spark,
        parts_dir,
        merged_dir,
        estimate_file_count(spark, parts_dir, MERGED_FILE_BYTES),
    )
    return read_export(spark, merged_dir, REVIEWS.columns)


def _read_archived_uploads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_uploads(spark, unpack_uploads(spark, data_dir, [feed]), feed)
