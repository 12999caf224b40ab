"""Sessionization of page hits by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tillworks.functions.times import period_start
from tillworks.operators.skew import find_hot_keys, salted_join
from tillworks.schemas import CHECKOUT_PAGE
from tillworks.sources.workspace import materialize

IDLE_GAP = timedelta(minutes=30)


def hits_to_spans(hits_df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Convert each hit to a single-hit span: ``key, page, first_at, last_at, hits``."""
    return hits_df.select(
        key,
        "page",
        col(time_col).alias("first_at"),
        col(time_col).alias("last_at"),
        lit(1).cast("bigint").alias("hits"),
    )


def compact_spans(
    spans_df: DataFrame, key: str, gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Merge spans per key, page and ``gap``-sized time bucket, as they always share a session."""
    bucketed_df = spans_df.withColumn("_period", period_start("first_at", gap))
    return _merge_spans(bucketed_df, key, "page", "_period").drop("_period")


def sessionize(spans_df: DataFrame, key: str, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Return one row per session, splitting each key's hits on inactivity longer than ``gap``.

    Hot keys are first aggregated into ``gap``-sized time buckets. The time range bounds the bucket
    count, so a window can safely find their session starts, which are joined back to the hits.
    """
    hot_keys = find_hot_keys(spans_df, [key])
    if not hot_keys:
        return _aggregate_sessions(_with_session_start(spans_df, key, gap), key)
    non_hot_df, hot_df = hot_keys.split(spans_df)
    hot_df = hot_df.withColumn("_period", period_start("first_at", gap))
    buckets_df = _with_session_start(_merge_spans(hot_df, key, "_period"), key, gap)
    session_starts_df = materialize(buckets_df.select(key, "_period", "started_at"))
    non_hot_sessions_df = _aggregate_sessions(
        _with_session_start(non_hot_df, key, gap), key
    )
    return non_hot_sessions_df.unionByName(
        _aggregate_sessions(
            salted_join(hot_df, session_starts_df, [key, "_period"]), key
        )
    )


def _merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    return spans_df.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("hits").alias("hits"),
    )


def _with_session_start(spans_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_at") <= previous_end + lit(gap)
    boundaries_df = spans_df.withColumn(
        "started_at", when(is_same_session, None).otherwise(col("first_at"))
    )
    return boundaries_df.withColumn("started_at", F.max("started_at").over(window))


def _aggregate_sessions(spans_df: DataFrame, key: str) -> DataFrame:
    pages_df = _merge_spans(spans_df, key, "started_at", "page")
    return pages_df.groupBy(key, "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("hits").alias("hits"),
        count("page").alias("distinct_pages"),
        F.min(struct("first_at", "page"))["page"].alias("entry_page"),
        F.max(struct("last_at", "page"))["page"].alias("exit_page"),
        bool_or(col("page").eqNullSafe(CHECKOUT_PAGE)).alias("reached_checkout"),
    )
