"""Build customer profiles from all four feeds, with one row per web visitor.

Each feed is aggregated by customer before joining to avoid fan-out and skew: even a customer
with a third of the traffic contributes only one row to each join. Duplicate records and all
order statuses are included.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from tillworks.functions.money import exact_sum, mean, mean_amount, round_total
from tillworks.plans.cleaning import read_clean_history, read_clean, write_clean_history
from tillworks.schemas import (
    DIM_CUSTOMERS,
    FEEDS,
    REVIEWS,
    SOCIAL,
    TRANSACTIONS,
    WEBLOGS,
    Feed,
)
from tillworks.sources.exports import export_columns, write_export
from tillworks.sources.tables import read_parquet, write_parquet
from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)

PROFILE_COLUMNS = export_columns(DIM_CUSTOMERS)
PREVIEW_ROWS = 5


def web_activity(hits: DataFrame) -> DataFrame:
    """Compute web metrics per customer. ``total_sessions`` counts hits with a session ID.

    Two distinct counts make Spark expand the input threefold, so hits are pre-aggregated first.
    """
    pre_aggregated = hits.groupBy("customer_id", "page", "device").agg(
        count("session_id").alias("sessions"),
        F.sum(col("response_time_ms").cast("double")).alias("response_time"),
        count("response_time_ms").alias("responses"),
    )
    return pre_aggregated.groupBy("customer_id").agg(
        F.sum("sessions").alias("total_sessions"),
        count_distinct("page").alias("unique_pages_visited"),
        try_divide(F.sum("response_time"), F.sum("responses")).alias(
            "avg_response_time"
        ),
        count_distinct("device").alias("device_count"),
    )


def order_activity(orders: DataFrame) -> DataFrame:
    """Compute order metrics per customer."""
    totals = orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        exact_sum("total_amount").alias("spent"),
        F.max("total_amount").alias("max_order_value"),
        count_distinct("category").alias("categories_purchased"),
    )
    return totals.select(
        "customer_id",
        "total_orders",
        round_total("spent").alias("total_spent"),
        mean_amount("spent", "total_orders").alias("avg_order_value"),
        "max_order_value",
        "categories_purchased",
    )


def review_activity(reviews: DataFrame) -> DataFrame:
    """Compute review metrics per customer."""
    return reviews.groupBy("customer_id").agg(
        count("*").alias("total_reviews"),
        mean(F.sum("rating"), count("*")).alias("avg_rating_given"),
        F.sum("helpful_votes").alias("total_helpful_votes"),
    )


def social_activity(posts: DataFrame) -> DataFrame:
    """Compute social media metrics per customer."""
    return posts.groupBy("customer_id").agg(
        count("*").alias("total_posts"),
        count_distinct("platform").alias("platforms_used"),
        F.sum("likes").alias("total_likes_received"),
        F.sum("shares").alias("total_shares"),
    )


ACTIVITY_AGGREGATORS = {
    WEBLOGS: web_activity,
    TRANSACTIONS: order_activity,
    REVIEWS: review_activity,
    SOCIAL: social_activity,
}


def customer_profiles(clean_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build a profile per web visitor. Metrics are null for feeds with no matching rows."""
    profiles = web_activity(clean_dfs[WEBLOGS])
    for feed in (TRANSACTIONS, REVIEWS, SOCIAL):
        if feed in clean_dfs:
            profiles = profiles.join(
                ACTIVITY_AGGREGATORS[feed](clean_dfs[feed]), "customer_id", "left"
            )
    return profiles


def profile_job(spark: SparkSession, clean_dir: str, output_dir: str) -> int:
    """Rebuild ``output_dir/profiles`` and its CSV export; return the number of profiles."""
    clean_dfs = {feed: read_clean(spark, clean_dir, feed) for feed in FEEDS}
    row_count = write_parquet(customer_profiles(clean_dfs), f"{output_dir}/profiles")
    profiles = read_profiles(spark, output_dir)
    write_export(profiles, f"{output_dir}/exports/{DIM_CUSTOMERS.name}")
    log.info("%d customer profiles", row_count)
    profiles.show(PREVIEW_ROWS, truncate=False)
    return row_count


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the Parquet profiles written by ``profile_job``."""
    return read_parquet(spark, f"{output_dir}/profiles", PROFILE_COLUMNS)


def run_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four feeds, then build, store and export the customer profiles."""
    output_dir = new_workspace_path(spark, "customer-360")
    profile_job(spark, write_clean_history(spark, data_dir, FEEDS), output_dir)
    return read_profiles(spark, output_dir)


def run_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate web logs by customer."""
    return web_activity(read_clean_history(spark, data_dir, WEBLOGS))


def run_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by customer, including buyers who have no web profile."""
    return order_activity(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by customer."""
    return review_activity(read_clean_history(spark, data_dir, REVIEWS))


def run_social_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate social media posts by customer."""
    return social_activity(read_clean_history(spark, data_dir, SOCIAL))
