"""Streaming jobs on the web-log topic: sessionization and error alerts.

Both accept arbitrarily late hits, so neither uses a watermark. They store aggregates partitioned
by day, and read and update only the days affected by a batch.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, isnull, lit

from tillworks.functions.times import period_start
from tillworks.operators.keyed import anti_join, semi_join, union_by_name
from tillworks.operators.sessions import hits_to_spans, compact_spans, sessionize
from tillworks.schemas import WEBLOGS, Table
from tillworks.sources.store import Transaction, Store, affected_days
from tillworks.streaming.messages import accepted
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import new_hits, union_event_dates

log = logging.getLogger(__name__)

ALERT_WINDOW_DURATION = timedelta(minutes=60)
ALERT_SLIDE_DURATION = timedelta(minutes=15)
MIN_ERRORS = 3
MIN_ERROR_PERCENT = 10

SESSION_SPANS = Table(
    "session_spans",
    {
        "session_id": "string",
        "page": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "hits": "bigint",
    },
    by_day="first_at",
)

SESSION_WINDOWS = Table(
    "session_stretches",
    {
        "session_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "hits": "bigint",
        "distinct_pages": "bigint",
        "reached_checkout": "boolean",
    },
    key=("session_id",),
)

WINDOW_TOTALS = Table(
    "period_totals",
    {
        "period_start": "timestamp_ntz",
        "hits": "bigint",
        "server_errors": "bigint",
        "customers_affected": "bigint",
    },
    key=("period_start",),
    by_day="period_start",
)

AFFECTED_CUSTOMERS = Table(
    "affected_customers",
    {"period_start": "timestamp_ntz", "customer_id": "string"},
    by_day="period_start",
)

ALERTS = Table(
    "alerts",
    {
        "period_start": "timestamp_ntz",
        "hits": "bigint",
        "server_errors": "bigint",
        "error_share": "double",
        "customers_affected": "bigint",
        "raised": "boolean",
    },
    key=("period_start",),
)


def session_hits(messages: DataFrame) -> DataFrame:
    """Return deduplicated hits, plus rows for the dates on which their sessions were active."""
    hits = new_hits(messages).select("session_id", "page", "timestamp")
    return union_event_dates(
        hits, accepted(messages, [WEBLOGS]), "session_id", "timestamp"
    )


def update_sessions(change: Transaction, batch: DataFrame) -> None:
    """Recompute the sessions that have new hits; a late hit may extend or merge session windows."""
    hits = batch.filter(isnull("seen_on"))
    days = affected_days(batch, "seen_on")
    spans = compact_spans(hits_to_spans(hits, "session_id", "timestamp"), "session_id")
    new_spans = change.append(SESSION_SPANS, spans)
    affected_spans = semi_join(
        change.read(SESSION_SPANS, days), new_spans, ["session_id"]
    )
    change.upsert(SESSION_WINDOWS, sessionize(affected_spans, "session_id"))


def update_alerts(change: Transaction, hits: DataFrame) -> None:
    """Add hits to their sliding window totals, then raise or clear alerts accordingly."""
    is_error = col("status_code").between(500, 599)
    bucketed = hits.withColumn("step", period_start("timestamp", ALERT_SLIDE_DURATION))
    counts = bucketed.groupBy("step").agg(
        count("*").alias("hits"), count_if(is_error).alias("server_errors")
    )
    affected_customers = _explode_sliding_windows(
        bucketed.filter(is_error).select("step", "customer_id").dropna()
    ).distinct()
    days = affected_days(
        hits, "timestamp", col("timestamp") - lit(ALERT_WINDOW_DURATION)
    )
    new_customers = anti_join(
        affected_customers,
        change.read(AFFECTED_CUSTOMERS, days),
        affected_customers.columns,
    )
    customer_increments = change.append(AFFECTED_CUSTOMERS, new_customers).select(
        "period_start", lit(1).alias("customers_affected")
    )
    totals = change.accumulate(
        WINDOW_TOTALS,
        union_by_name([_explode_sliding_windows(counts), customer_increments]),
        days,
    )

    error_count = col("server_errors")
    hit_count = col("hits")
    # Error counts never decrease, so this filter keeps every window whose alert must be cleared.
    alerts = totals.filter(error_count >= MIN_ERRORS).withColumns(
        {
            "error_share": error_count / hit_count,
            "raised": error_count * 100 >= hit_count * MIN_ERROR_PERCENT,
        }
    )
    change.upsert(ALERTS, alerts.fillna(0, ["customers_affected"]))
    log.info(
        "%d periods with errors were judged anew", change.rows_written[ALERTS.name]
    )


def raised_alerts(store: Store) -> DataFrame:
    """Return the stored alerts that are currently active."""
    return store.read(ALERTS).filter("raised").drop("raised")


def _explode_sliding_windows(bucketed: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window that contains its time bucket."""
    window_starts = [
        col("step") - lit(i * ALERT_SLIDE_DURATION)
        for i in range(ALERT_WINDOW_DURATION // ALERT_SLIDE_DURATION)
    ]
    return bucketed.withColumn("period_start", explode(array(*window_starts))).drop(
        "step"
    )


LIVE_SESSIONS_JOB = LiveJob((WEBLOGS,), session_hits, update_sessions)
ERROR_ALERTS_JOB = LiveJob((WEBLOGS,), new_hits, update_alerts)


def run_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream web hits into sessions that end after 30 minutes of inactivity."""
    return replay(spark, data_dir, LIVE_SESSIONS_JOB).read(SESSION_WINDOWS)


def run_stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream web hits and alert on one-hour sliding windows with at least 10% server errors."""
    return raised_alerts(replay(spark, data_dir, ERROR_ALERTS_JOB))
