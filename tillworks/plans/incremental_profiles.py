"""Customer profiles updated incrementally from new uploads.

Rounded means and distinct counts are not additive, so the store keeps their underlying state:
exact sums per customer, and the pages, devices, categories and platforms seen so far. Customers
without a web hit are tracked too, so their first hit yields a profile with their full history.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from tillworks.functions.money import (
    TOTAL_TYPE,
    exact_sum,
    mean,
    mean_amount,
    round_total,
    sum_totals,
)
from tillworks.operators.keyed import anti_join, union_by_name
from tillworks.plans.increments import IncrementalJob
from tillworks.plans.profiles import PROFILE_COLUMNS
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed, Table
from tillworks.sources.store import Transaction, Store
from tillworks.sources.workspace import materialize

CUSTOMER_TOTALS = Table(
    "customer_totals",
    {
        "customer_id": "string",
        "hits": "bigint",
        "total_sessions": "bigint",
        "response_time": "double",
        "total_orders": "bigint",
        "spent": TOTAL_TYPE,
        "max_order_value": "double",
        "total_reviews": "bigint",
        "stars": "bigint",
        "total_helpful_votes": "bigint",
        "total_posts": "bigint",
        "total_likes_received": "bigint",
        "total_shares": "bigint",
        "distinct_page": "bigint",
        "distinct_device": "bigint",
        "distinct_category": "bigint",
        "distinct_platform": "bigint",
    },
    key=("customer_id",),
)

SEEN_VALUES = Table(
    "seen_values", {"customer_id": "string", "trait": "string", "value": "string"}
)

# The columns whose distinct values a profile counts.
_DISTINCT_COUNT_COLUMNS = {
    WEBLOGS: ("page", "device"),
    TRANSACTIONS: ("category",),
    REVIEWS: (),
    SOCIAL: ("platform",),
}


def merge_profiles(
    change: Transaction, clean: Mapping[Feed, DataFrame], uploaded: bool
) -> None:
    """Upsert totals only for the customers who have new rows."""
    distinct_cols = [name for feed in clean for name in _DISTINCT_COUNT_COLUMNS[feed]]
    activity_df = materialize(
        union_by_name(_partial_aggregates(df, feed) for feed, df in clean.items())
    )
    delta_dfs = [activity_df.drop(*distinct_cols)]
    if distinct_cols:
        values_df = (
            activity_df.unpivot("customer_id", distinct_cols, "trait", "value")
            .dropna()
            .distinct()
        )
        new_values_df = anti_join(
            values_df, change.read(SEEN_VALUES), list(SEEN_VALUES.columns)
        )
        count_increments = [
            (col("trait") == c).cast("bigint").alias(f"distinct_{c}")
            for c in distinct_cols
        ]
        delta_dfs.append(
            change.append(SEEN_VALUES, new_values_df).select(
                "customer_id", *count_increments
            )
        )
    change.accumulate(
        CUSTOMER_TOTALS,
        union_by_name(delta_dfs),
        max_order_value=F.max,
        spent=sum_totals,
    )


INCREMENTAL_PROFILES_JOB = IncrementalJob(FEEDS, merge_profiles)


def current_profiles(store: Store) -> DataFrame:
    """Return the stored profiles, identical to a full rebuild over the same records."""

    def get_distinct_count(col_name: str, row_count_col: str) -> Column:
        return when(isnotnull(row_count_col), zeroifnull(f"distinct_{col_name}"))

    derived_cols = {
        "unique_pages_visited": get_distinct_count("page", "hits"),
        "avg_response_time": col("response_time") / col("hits"),
        "device_count": get_distinct_count("device", "hits"),
        "total_spent": round_total("spent"),
        "avg_order_value": mean_amount("spent", "total_orders"),
        "categories_purchased": get_distinct_count("category", "total_orders"),
        "avg_rating_given": mean("stars", "total_reviews"),
        "platforms_used": get_distinct_count("platform", "total_posts"),
    }
    visitors_df = store.read(CUSTOMER_TOTALS).filter(isnotnull("hits"))
    return visitors_df.withColumns(derived_cols).select(*PROFILE_COLUMNS)


def run_customer_360_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles from historical data, then merge in the uploads in two increments."""
    return current_profiles(
        INCREMENTAL_PROFILES_JOB.build(spark, data_dir, increments=2)
    )


def _partial_aggregates(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute a feed's mergeable aggregates, grouped by customer and distinct-count columns."""
    grouped = df.groupBy("customer_id", *_DISTINCT_COUNT_COLUMNS[feed])
    if feed is WEBLOGS:
        return grouped.agg(
            count("*").alias("hits"),
            count("session_id").alias("total_sessions"),
            F.sum(col("response_time_ms").cast("double")).alias("response_time"),
        )
    if feed is TRANSACTIONS:
        return grouped.agg(
            count("*").alias("total_orders"),
            exact_sum("total_amount").alias("spent"),
            F.max("total_amount").alias("max_order_value"),
        )
    if feed is REVIEWS:
        return grouped.agg(
            count("*").alias("total_reviews"),
            F.sum("rating").alias("stars"),
            F.sum("helpful_votes").alias("total_helpful_votes"),
        )
    return grouped.agg(
        count("*").alias("total_posts"),
        F.sum("likes").alias("total_likes_received"),
        F.sum("shares").alias("total_shares"),
    )
