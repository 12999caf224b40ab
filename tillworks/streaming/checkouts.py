"""Match checkout page hits from the weblog topic to subsequent orders from the transaction topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillworks.functions.times import period_start
from tillworks.operators.keyed import semi_join, union_by_name
from tillworks.operators.ordered import with_running_measures
from tillworks.schemas import CHECKOUT_PAGE, TRANSACTIONS, WEBLOGS, Table
from tillworks.sources.store import Transaction, affected_days
from tillworks.sources.workspace import materialize
from tillworks.streaming.messages import accepted
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import deduplicate_by_arrival

MATCH_WINDOW = timedelta(minutes=15)

ORDER_TIMES = Table(
    "order_times",
    {"customer_id": "string", "ordered_at": "timestamp_ntz", "orders": "bigint"},
    by_day="ordered_at",
)

CHECKOUT_MATCHES = Table(
    "checkout_matches",
    {
        "session_id": "string",
        "customer_id": "string",
        "checkout_at": "timestamp_ntz",
        "matched_orders": "bigint",
        "first_order_at": "timestamp_ntz",
    },
    key=("session_id", "customer_id", "checkout_at"),
    by_day="checkout_at",
)

_CHECKOUT = CHECKOUT_MATCHES.key


def checkouts_and_orders(messages: DataFrame) -> DataFrame:
    """Return deduplicated checkouts and orders, each with either ``checkout_at`` or ``ordered_at``.

    Checkouts are keyed by session, customer and event time, and orders by transaction id alone.
    """
    is_order = isnotnull("transaction_id")
    event_time = col("timestamp")
    events = (
        accepted(messages, [WEBLOGS, TRANSACTIONS])
        .filter(is_order | (col("page") == CHECKOUT_PAGE))
        .withColumn("customer_id", trim("customer_id"))
        .withColumns(
            {
                "visitor": when(~is_order, col("customer_id")),
                "checkout_at": when(~is_order, event_time),
                "ordered_at": when(is_order, event_time),
            }
        )
    )
    dedup_keys = ["transaction_id", "session_id", "visitor", "checkout_at"]
    deduplicated = deduplicate_by_arrival(
        events, dedup_keys, ["customer_id", "ordered_at"]
    )
    return deduplicated.dropna(subset="customer_id").select(*_CHECKOUT, "ordered_at")


def match_orders(checkouts: DataFrame, order_times: DataFrame) -> DataFrame:
    """Compute the order count and first order time in the window after each checkout.

    Each customer's events are scanned in descending time order with a running order count. The
    result is the count at the window start minus the count at its end, which avoids a range join.
    """
    window_bounds = array(
        struct(col("checkout_at").alias("at"), lit(1).alias("sign")),
        struct(
            (col("checkout_at") + lit(MATCH_WINDOW)).alias("at"), lit(-1).alias("sign")
        ),
    )
    events = union_by_name(
        [
            checkouts.select(*_CHECKOUT, inline(window_bounds)),
            order_times.withColumns({"at": col("ordered_at"), "sign": lit(0)}),
        ]
    )
    running_counts = with_running_measures(
        materialize(events),
        ["customer_id"],
        [desc("at"), "sign"],
        so_far={"later_orders": zeroifnull("orders")},
        previous={"next_order_at": "ordered_at"},
    )
    match_count = F.sum(col("sign") * col("later_orders"))
    return (
        running_counts.filter("sign != 0")
        .groupBy(*_CHECKOUT)
        .agg(
            match_count.alias("matched_orders"),
            when(match_count > 0, F.min("next_order_at")).alias("first_order_at"),
        )
    )


def update_matches(change: Transaction, events: DataFrame) -> None:
    """Upsert matches for new checkouts and for existing checkouts that new orders may affect."""
    grouped_orders = events.dropna(subset="ordered_at").groupBy(
        "customer_id", "ordered_at"
    )
    new_orders = change.append(
        ORDER_TIMES, grouped_orders.agg(count("*").alias("orders"))
    )
    event_time = coalesce("checkout_at", "ordered_at")
    margin = lit(2 * MATCH_WINDOW)
    days = affected_days(events, event_time - margin, event_time + margin)
    existing = change.read(CHECKOUT_MATCHES, days).select(*_CHECKOUT)
    affected = _filter_by_time_bucket(
        existing, "checkout_at", new_orders, "ordered_at", -MATCH_WINDOW
    )
    checkouts = (
        events.dropna(subset="checkout_at").select(*_CHECKOUT).unionByName(affected)
    )
    order_times = change.read(ORDER_TIMES, days)
    orders = _filter_by_time_bucket(
        order_times, "ordered_at", checkouts, "checkout_at", MATCH_WINDOW
    )
    change.upsert(CHECKOUT_MATCHES, match_orders(checkouts, orders))


def _filter_by_time_bucket(
    df: DataFrame,
    time_col: str,
    anchors: DataFrame,
    anchor_time_col: str,
    offset: timedelta,
) -> DataFrame:
    """Keep rows in the time bucket of a same-customer anchor, or that bucket plus ``offset``."""
    anchor_buckets = anchors.select(
        "customer_id", period_start(anchor_time_col, MATCH_WINDOW).alias("period")
    )
    bucket_starts = array("period", col("period") + lit(offset))
    bucketed = df.withColumn("period", period_start(time_col, MATCH_WINDOW))
    target_buckets = anchor_buckets.withColumn("period", explode(bucket_starts))
    return semi_join(bucketed, target_buckets, ["customer_id", "period"]).drop("period")


CHECKOUT_MATCHING_JOB = LiveJob(
    (WEBLOGS, TRANSACTIONS), checkouts_and_orders, update_matches
)


def run_stream_checkout_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream web hits and orders, and count the orders within 15 minutes after each checkout."""
    return replay(spark, data_dir, CHECKOUT_MATCHING_JOB).read(CHECKOUT_MATCHES)
