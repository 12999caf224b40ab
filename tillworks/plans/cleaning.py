"""The cleaning job, which writes each raw feed's valid rows to its own Parquet directory.

Between rebuilds, new files can be ingested into a separate landing directory. Each stored row
records its source file, so a file present in both locations is read only once.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillworks.operators.cleaning import audit, clean, clean_columns, with_feed_totals
from tillworks.operators.keyed import union_by_name
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed
from tillworks.session import map_concurrently
from tillworks.sources.folders import Folder
from tillworks.sources.tables import (
    RowCounter,
    read_raw_feed,
    read_parquet,
    upload_lines,
    write_parquet,
)
from tillworks.sources.uploads import read_uploads, unpack
from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)


class FeedCounts(NamedTuple):
    """A feed's row counts before and after cleaning."""

    raw_rows: int
    clean_rows: int


def write_clean(raw_df: DataFrame, feed: Feed, clean_dir: str) -> FeedCounts:
    """Overwrite a feed's clean table, collecting raw and clean row counts in the same pass."""
    if "file_name" not in raw_df.columns:
        raw_df = raw_df.withColumn("file_name", lit(None).cast("string"))
    counter = RowCounter(raw_df)
    clean_count = write_parquet(
        clean(counter.rows, feed, ["file_name"]), f"{clean_dir}/{feed.name}"
    )
    log.info("%s: %d raw rows, %d clean rows", feed.name, counter.count, clean_count)
    return FeedCounts(counter.count, clean_count)


def store_clean_feeds(
    spark: SparkSession,
    read_raw: Callable[[Feed], DataFrame],
    clean_dir: str,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[Feed, FeedCounts]:
    """Clean and write several feeds concurrently."""
    counts = map_concurrently(
        spark, lambda feed: write_clean(read_raw(feed), feed, clean_dir), feeds
    )
    return dict(zip(feeds, counts))


def cleaning_job(
    spark: SparkSession, upload_dir: str, clean_dir: str
) -> dict[Feed, FeedCounts]:
    """Clean the files in ``upload_dir/<feed>`` and write them to ``clean_dir/<feed>``."""
    return store_clean_feeds(
        spark, lambda feed: read_uploads(spark, upload_dir, feed), clean_dir
    )


def read_clean(spark: SparkSession, clean_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's clean table, including files that have landed since the last rebuild."""
    return read_clean_by_file(spark, clean_dir, feed).drop("file_name")


def read_clean_by_file(spark: SparkSession, clean_dir: str, feed: Feed) -> DataFrame:
    """Return the rows of :func:`read_clean` with ``file_name``, which is null for history rows."""
    schema = clean_columns(feed) | {"file_name": "string"}
    table_dir = f"{clean_dir}/{feed.name}"
    landing_dir = landing_folder(clean_dir, feed)
    if not Folder(spark, landing_dir).has("*"):
        return read_parquet(spark, table_dir, schema)
    landed_df = read_parquet(spark, landing_dir, schema)
    if not Folder(spark, table_dir).has("*"):
        return landed_df
    table_df = read_parquet(spark, table_dir, schema)
    processed_files_df = table_df.select("file_name").dropna().distinct()
    return table_df.unionByName(
        landed_df.join(processed_files_df, "file_name", "left_anti")
    )


def landing_folder(clean_dir: str, feed: Feed) -> str:
    """Return the landing path, kept separate as a streaming sink exposes only its own files."""
    return f"{clean_dir}/landed/{feed.name}"


def read_clean_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Clean a feed's history on read, so that filters and pruning are pushed down to the scan."""
    return clean(read_raw_feed(spark, data_dir, feed), feed)


def read_all_clean_history(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Return :func:`read_clean_history` for all four feeds."""
    return {feed: read_clean_history(spark, data_dir, feed) for feed in FEEDS}


def write_clean_history(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> str:
    """Write the feeds' clean history to a new directory and return its path."""
    clean_dir = new_workspace_path(spark, "clean")
    store_clean_feeds(
        spark, lambda feed: read_raw_feed(spark, data_dir, feed), clean_dir, feeds
    )
    return clean_dir


def unpack_uploads(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Extract the archived uploads to a new directory and return its path."""
    upload_dir = new_workspace_path(spark, "uploads")
    unpack(upload_lines(spark, data_dir), upload_dir, feeds)
    return upload_dir


def run_clean_feeds_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the uploaded files and count each feed's raw rows, clean rows and customers."""
    clean_dir = new_workspace_path(spark, "clean")
    counts = cleaning_job(spark, unpack_uploads(spark, data_dir), clean_dir)
    return union_by_name(
        read_clean(spark, clean_dir, feed).agg(
            lit(feed.name).alias("feed"),
            lit(counts[feed].raw_rows).cast("bigint").alias("raw_rows"),
            count("*").alias("clean_rows"),
            count_distinct("customer_id").alias("customers"),
        )
        for feed in FEEDS
    )


def run_clean_weblogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid web hits, with parsed timestamps."""
    return read_clean(spark, write_clean_history(spark, data_dir, [WEBLOGS]), WEBLOGS)


def run_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid orders, with missing statuses filled in."""
    return read_clean(
        spark, write_clean_history(spark, data_dir, [TRANSACTIONS]), TRANSACTIONS
    )


def run_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid product reviews."""
    return read_clean(spark, write_clean_history(spark, data_dir, [REVIEWS]), REVIEWS)


def run_clean_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid social posts."""
    return read_clean(spark, write_clean_history(spark, data_dir, [SOCIAL]), SOCIAL)


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw rows were retained and how many each rule dropped."""
    return with_feed_totals(
        union_by_name(
            audit(read_raw_feed(spark, data_dir, feed), feed) for feed in FEEDS
        )
    )
