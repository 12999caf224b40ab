"""Clean web logs, partitioned by day so that each day can be read independently."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tillworks.functions.times import day_of
from tillworks.operators.cleaning import clean_columns
from tillworks.plans.increments import IncrementalJob
from tillworks.schemas import WEBLOGS, Feed, Table
from tillworks.sources.store import Transaction, Store

WEBLOG_LAKE = Table(
    "weblogs",
    {**clean_columns(WEBLOGS), "uploaded": "boolean", "hit_day": "date"},
    partition_by=("hit_day",),
)


def append_hits(
    change: Transaction, clean: Mapping[Feed, DataFrame], uploaded: bool
) -> None:
    """Append hits to their daily partitions without rewriting existing files.

    Rebalancing writes one file for a low-volume day and splits a high-volume day across tasks.
    """
    extra_cols = {"uploaded": lit(uploaded), "hit_day": day_of("timestamp")}
    change.append(
        WEBLOG_LAKE, clean[WEBLOGS].withColumns(extra_cols).hint("rebalance", "hit_day")
    )


WEBLOG_LAKE_JOB = IncrementalJob((WEBLOGS,), append_hits)


def lake_days(store: Store) -> DataFrame:
    """Summarize the lake by day. Hits with an unparseable timestamp have a null day."""
    return (
        store.read(WEBLOG_LAKE)
        .groupBy("hit_day")
        .agg(
            count_if(~col("uploaded")).alias("rows_before"),
            count_if("uploaded").alias("rows_added"),
            count_distinct("customer_id").alias("customers"),
            F.sum("bytes_transferred").alias("total_bytes"),
        )
    )


def run_weblog_lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the web-log history by day, append the uploaded hits and summarize each day."""
    return lake_days(WEBLOG_LAKE_JOB.build(spark, data_dir))
