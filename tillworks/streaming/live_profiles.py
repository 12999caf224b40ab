"""Maintain live customer profiles incrementally from all four topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim

from tillworks.functions.money import TOTAL_TYPE, exact_sum, mean, round_total
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Table
from tillworks.sources.store import Transaction, Store
from tillworks.streaming.messages import accepted
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import deduplicate_by_arrival

LIVE_CUSTOMERS = Table(
    "live_customers",
    {
        "customer_id": "string",
        "sessions": "bigint",
        "total_orders": "bigint",
        "spent": TOTAL_TYPE,
        "total_reviews": "bigint",
        "ratings": "bigint",
        "stars": "bigint",
        "total_posts": "bigint",
        "last_seen": "timestamp_ntz",
    },
    key=("customer_id",),
)

_FEED_BY_COUNT_COLUMN = {
    "sessions": WEBLOGS,
    "total_orders": TRANSACTIONS,
    "total_reviews": REVIEWS,
    "total_posts": SOCIAL,
}


def changed_customers(messages: DataFrame) -> DataFrame:
    """Return running totals for customers with new records, using a stateful aggregation.

    Sessions, orders, reviews and posts are deduplicated first, so each is counted once.
    """
    value_columns = ["customer_id", "total_amount", "rating", "timestamp"]
    records = deduplicate_by_arrival(
        accepted(messages, FEEDS), ["topic", "record_id"], value_columns
    )
    customer_records = records.dropna(subset="customer_id")
    return customer_records.groupBy(trim("customer_id").alias("customer_id")).agg(
        *[
            count_if(col("topic") == feed.name).alias(name)
            for name, feed in _FEED_BY_COUNT_COLUMN.items()
        ],
        exact_sum("total_amount").alias("spent"),
        count("rating").alias("ratings"),
        F.sum("rating").alias("stars"),
        F.max("timestamp").alias("last_seen"),
    )


def store_customers(change: Transaction, totals: DataFrame) -> None:
    """Upsert the updated customer totals without reading the table."""
    change.upsert(LIVE_CUSTOMERS, totals.hint("rebalance"))


LIVE_PROFILES_JOB = LiveJob(FEEDS, changed_customers, store_customers)


def live_profiles(store: Store) -> DataFrame:
    """Read the customer profiles, with total spend and average rating rounded."""
    return store.read(LIVE_CUSTOMERS).select(
        "customer_id",
        "sessions",
        "total_orders",
        round_total("spent").alias("total_spent"),
        "total_reviews",
        mean("stars", "ratings").alias("avg_rating_given"),
        "total_posts",
        "last_seen",
    )


def run_stream_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four topics into one live profile per customer."""
    return live_profiles(replay(spark, data_dir, LIVE_PROFILES_JOB))
