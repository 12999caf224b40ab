"""Reports on the live tables.

Reports read only committed rows, so they are safe to run while the consumer is writing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillworks.plans.marts import orders_and_revenue
from tillworks.plans.reports import REPORT_SIZE, sort_descending, share_of_total
from tillworks.schemas import COMPLETED, SOCIAL, TRANSACTIONS
from tillworks.streaming.ingest import replay_live_table


def live_transaction_feed(orders: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the latest orders by ingestion time, regardless of event time."""
    return (
        sort_descending(orders, "ingested_at", "transaction_id")
        .limit(size)
        .select(
            "transaction_id",
            "customer_id",
            "category",
            "total_amount",
            "payment_method",
            "status",
            "ingested_at",
        )
    )


def live_category_revenue(orders: DataFrame) -> DataFrame:
    """Compute the count and revenue of completed orders per category."""
    completed = orders.filter(col("status") == COMPLETED)
    totals = orders_and_revenue(completed, "category", "live_orders", "live_revenue")
    return sort_descending(totals, "live_revenue", "category")


def live_sentiment_share(posts: DataFrame) -> DataFrame:
    """Compute the count and percentage of posts per sentiment label."""
    counts = posts.groupBy("sentiment").agg(count("*").alias("post_count"))
    shares = counts.withColumn("pct", share_of_total(counts, "post_count"))
    return sort_descending(shares, "post_count", "sentiment")


def run_live_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders, then report the ten most recently ingested."""
    return live_transaction_feed(replay_live_table(spark, data_dir, TRANSACTIONS))


def run_live_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders, then report completed revenue per category."""
    return live_category_revenue(replay_live_table(spark, data_dir, TRANSACTIONS))


def run_live_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posts, then report each sentiment's share."""
    return live_sentiment_share(replay_live_table(spark, data_dir, SOCIAL))
