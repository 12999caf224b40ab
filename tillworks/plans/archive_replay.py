"""Backfill of the clean feeds with archived events that are missing from the source files.

A replay appends one row per event that is not already stored, so it is idempotent: rerunning
after a partial write adds only the remaining rows. A rebuild of the clean tables uses only the
source files, so it must be followed by another replay.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
)

from tillworks.functions.json_records import extract_string_elements
from tillworks.functions.times import day_of, format_iso_timestamp
from tillworks.operators.cleaning import clean, event_time
from tillworks.operators.keyed import first_per_key, join_null_safe, union_by_name
from tillworks.plans.cleaning import read_clean, read_clean_by_file, write_clean_history
from tillworks.schemas import FEEDS, WEBLOGS, Feed
from tillworks.session import map_concurrently
from tillworks.sources.topics import ARRIVAL_ORDER
from tillworks.sources.workspace import materialize_with_metrics, temporary_steps
from tillworks.streaming.archive import archive_log, read_archive
from tillworks.streaming.messages import decode, filter_by_topics

log = logging.getLogger(__name__)

_HIT_KEY = ("customer_id", "session_id", "timestamp", "page")


def replay_archive(spark: SparkSession, lake_dir: str, clean_dir: str) -> DataFrame:
    """Append each missing event's first clean record; return stored counts per feed and day."""
    replay_id = f"replay {uuid.uuid4().hex}"
    decoded_df = decode(
        filter_by_topics(read_archive(spark, lake_dir), FEEDS),
        FEEDS,
        extras=["hashtags"],
    )
    with temporary_steps(spark):
        messages_df, metrics = materialize_with_metrics(
            decoded_df.withColumn(
                "hashtags", extract_string_elements(col("hashtags"))
            ).drop("payload"),
            skipped=count("reason"),
        )
        log.info(
            "%d archived messages are not usable and were skipped", metrics["skipped"]
        )

        def append_missing_events(feed: Feed) -> None:
            event_keys = _HIT_KEY if feed is WEBLOGS else (feed.id_column,)
            records_df = _to_clean_records(
                filter_by_topics(messages_df, [feed]).filter(isnull("reason")), feed
            )
            deduplicated_df = first_per_key(
                records_df, event_keys, struct(*ARRIVAL_ORDER)
            ).drop(*ARRIVAL_ORDER)
            existing_keys_df = (
                read_clean(spark, clean_dir, feed).select(*event_keys).distinct()
            )
            missing_df = join_null_safe(
                deduplicated_df, existing_keys_df, event_keys, "left_anti"
            )
            writer = (
                missing_df.withColumn("file_name", lit(replay_id))
                .hint("rebalance")
                .write
            )
            writer.mode("append").parquet(f"{clean_dir}/{feed.name}")

        map_concurrently(spark, append_missing_events, FEEDS)

    is_added = col("file_name").eqNullSafe(replay_id)
    return union_by_name(
        read_clean_by_file(spark, clean_dir, feed)
        .groupBy(
            lit(feed.name).alias("feed"), day_of(event_time(feed)).alias("event_day")
        )
        .agg(
            count_if(~is_added).alias("rows_before"),
            count_if(is_added).alias("rows_added"),
            count_distinct("customer_id").alias("customers"),
        )
        for feed in FEEDS
    )


def run_replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean history, archive the message log, and replay it into the clean tables."""
    setup_tasks = [
        lambda: archive_log(spark, data_dir),
        lambda: write_clean_history(spark, data_dir, FEEDS),
    ]
    return replay_archive(
        spark, *map_concurrently(spark, lambda task: task(), setup_tasks)
    )


def _to_clean_records(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert valid messages to clean feed rows, keeping their arrival order columns."""
    field_exprs = {name: col(name) for name in (*feed.message_fields, "hashtags")}
    field_exprs[feed.time_column] = format_iso_timestamp("timestamp")
    columns = [
        field_exprs.get(n, lit(None)).cast(t).alias(n) for n, t in feed.columns.items()
    ]
    return clean(messages_df.select(*columns, *ARRIVAL_ORDER), feed, ARRIVAL_ORDER)
