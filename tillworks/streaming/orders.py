"""Streaming jobs on the order topic: hourly revenue, latest order status and enrichment."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillworks.functions.money import TOTAL_TYPE, exact_sum, round_total, sum_totals
from tillworks.functions.times import period_start
from tillworks.operators.keyed import semi_join, union_by_name
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.skew import salted_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.plans.profiles import customer_profiles
from tillworks.plans.reports import HIGH_VALUE_SPEND
from tillworks.schemas import COMPLETED, TRANSACTIONS, WEBLOGS, Table
from tillworks.sources.store import Transaction, Store, affected_days
from tillworks.sources.topics import ARRIVAL_ORDER
from tillworks.sources.workspace import materialize
from tillworks.streaming.messages import accepted
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import new_orders, union_event_dates

LATENESS_THRESHOLD = timedelta(hours=2)

HOURLY_TOTALS = Table(
    "hourly_totals",
    {
        "hour_start": "timestamp_ntz",
        "category": "string",
        "on_time_orders": "bigint",
        "late_orders": "bigint",
        "revenue": TOTAL_TYPE,
    },
    key=("hour_start", "category"),
)

LATE_ORDERS = Table(
    "late_orders",
    {
        "transaction_id": "string",
        "category": "string",
        "total_amount": "double",
        "timestamp": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
)

ORDER_STATUS = Table(
    "order_status",
    {
        "transaction_id": "string",
        "status": "string",
        "total_amount": "double",
        "first_status": "string",
        "first_arrived_at": "timestamp_ntz",
        "last_arrived_at": "timestamp_ntz",
        "messages": "bigint",
        "status_changes": "bigint",
    },
    key=("transaction_id",),
    by_day="first_arrived_at",
)

ENRICHED_ORDERS = Table(
    "enriched_orders",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "total_amount": "double",
        "has_profile": "boolean",
        "total_spent": "double",
        "max_order_value": "double",
        "high_value": "boolean",
        "record_order": "boolean",
    },
)


def completed_orders(messages: DataFrame) -> DataFrame:
    """Deduplicate orders and keep those whose first accepted message has a completed status."""
    orders = new_orders(
        messages, ["category", "total_amount", "status", "timestamp", "arrived_at"]
    )
    return orders.filter(col("status") == COMPLETED)


def add_to_hours(change: Transaction, orders: DataFrame) -> None:
    """Add orders to the totals for their event hour and append late ones to ``LATE_ORDERS``.

    Lateness compares each message's arrival time with its own event time. With a watermark, the
    result would depend on how the messages happened to be batched.
    """
    is_late = col("arrived_at") > col("timestamp") + lit(LATENESS_THRESHOLD)
    hourly = orders.withColumn(
        "hour_start", period_start("timestamp", timedelta(hours=1))
    )
    totals = hourly.groupBy(*HOURLY_TOTALS.key).agg(
        count_if(~is_late).alias("on_time_orders"),
        count_if(is_late).alias("late_orders"),
        exact_sum(when(~is_late, col("total_amount"))).alias("revenue"),
    )
    change.accumulate(HOURLY_TOTALS, totals, revenue=sum_totals)
    change.append(LATE_ORDERS, orders.filter(is_late).hint("rebalance"))


HOURLY_REVENUE_JOB = LiveJob((TRANSACTIONS,), completed_orders, add_to_hours)


def hourly_revenue(store: Store) -> DataFrame:
    """Return the stored hourly totals with revenue rounded."""
    return store.read(HOURLY_TOTALS).withColumn(
        "revenue", zeroifnull(round_total("revenue"))
    )


def status_messages(messages: DataFrame) -> DataFrame:
    """Select the status and amount of every accepted order message, without deduplicating."""
    orders = accepted(messages, [TRANSACTIONS])
    statuses = orders.select("transaction_id", "status", "total_amount", *ARRIVAL_ORDER)
    return union_event_dates(statuses, statuses, "transaction_id", "arrived_at")


def update_statuses(change: Transaction, batch: DataFrame) -> None:
    """Upsert each order's latest status, message count and number of status changes.

    Each message is treated as a single-message order history. The stored history has null
    ordering columns, so it sorts first. An order's histories are then merged in arrival order.
    """
    initial_history_columns = {
        "first_status": col("status"),
        "first_arrived_at": col("arrived_at"),
        "last_arrived_at": col("arrived_at"),
        "messages": lit(1),
        "status_changes": lit(0),
    }
    messages = batch.filter(isnull("seen_on")).drop("seen_on")
    stored = change.lookup(ORDER_STATUS, messages, affected_days(batch, "seen_on"))
    histories = materialize(
        union_by_name([stored, messages.withColumns(initial_history_columns)])
    )
    with_previous_status = with_running_measures(
        histories,
        ORDER_STATUS.key,
        ARRIVAL_ORDER,
        previous={"before": struct("status")},
    )
    status_changed = isnotnull("before") & ~col("before.status").eqNullSafe(
        col("first_status")
    )
    sort_key = struct(*ARRIVAL_ORDER)
    merged = with_previous_status.groupBy(*ORDER_STATUS.key).agg(
        *[
            min_by(name, sort_key).alias(name)
            for name in ("first_status", "first_arrived_at")
        ],
        *[
            max_by(name, sort_key).alias(name)
            for name in ("status", "total_amount", "last_arrived_at")
        ],
        F.sum("messages").alias("messages"),
        (F.sum("status_changes") + count_if(status_changed)).alias("status_changes"),
    )
    change.upsert(ORDER_STATUS, merged)


LATEST_ORDER_STATUS_JOB = LiveJob((TRANSACTIONS,), status_messages, update_statuses)


def enrich(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join orders to profiles, flagging high-value customers and orders above their maximum."""
    profile_lookup = profiles.select(
        "customer_id", "total_spent", "max_order_value", lit(True).alias("has_profile")
    )
    orders = orders.withColumn("customer_id", trim("customer_id"))
    # For a small batch, the semi join filters profiles during the scan, so few are shuffled.
    profile_lookup = semi_join(profile_lookup, orders, ["customer_id"])
    flags = {
        "high_value": col("total_spent") > HIGH_VALUE_SPEND,
        "record_order": col("total_amount") > col("max_order_value"),
    }
    joined = salted_join(orders, profile_lookup, ["customer_id"], "left").withColumns(
        flags
    )
    return joined.fillna(False, ["has_profile", *flags])


def create_enrichment_job(profiles: DataFrame) -> LiveJob:
    """Create a job that enriches each new order from a snapshot of the profiles and appends it.

    The snapshot is materialized so the profile job can overwrite its output while the stream runs.
    """
    profile_snapshot = materialize(
        profiles.select("customer_id", "total_spent", "max_order_value")
    )

    def append_enriched(change: Transaction, orders: DataFrame) -> None:
        change.append(ENRICHED_ORDERS, enrich(orders, profile_snapshot))

    prepare = partial(new_orders, values=["customer_id", "total_amount"])
    return LiveJob((TRANSACTIONS,), prepare, append_enriched)


def run_stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream completed orders into totals per event hour, excluding late orders from revenue."""
    return hourly_revenue(replay(spark, data_dir, HOURLY_REVENUE_JOB))


def run_stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order messages and upsert each order's latest status and amount."""
    return replay(spark, data_dir, LATEST_ORDER_STATUS_JOB).read(ORDER_STATUS)


def run_stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and enrich each with its customer's batch profile."""
    history = {
        feed: read_clean_history(spark, data_dir, feed)
        for feed in (WEBLOGS, TRANSACTIONS)
    }
    return replay(
        spark, data_dir, create_enrichment_job(customer_profiles(history))
    ).read(ENRICHED_ORDERS)
