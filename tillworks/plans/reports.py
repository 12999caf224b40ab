"""Standard reports on customer profiles and marts.

Each report takes a DataFrame, which can come from a warehouse table, an export or a fresh build.
Descending sorts put nulls first by default, as SQL warehouses do, and break ties by ascending key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    zeroifnull,
)

from tillworks.functions.money import percent
from tillworks.plans.cleaning import read_clean_history
from tillworks.plans.marts import (
    DEVICES,
    PAYMENTS,
    PRODUCTS,
    SALES,
    build_mart_from_history,
)
from tillworks.plans.profiles import customer_profiles
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed
from tillworks.sources.workspace import materialize

REPORT_SIZE = 10
HIGH_VALUE_SPEND = 50_000


def sort_descending(
    df: DataFrame, by: Column | str, key: str, nulls_first: bool = True
) -> DataFrame:
    """Sort on ``by`` in descending order, breaking ties by ascending ``key``."""
    sort_order = desc_nulls_first(by) if nulls_first else desc_nulls_last(by)
    return df.orderBy(sort_order, asc_nulls_last(key))


def share_of_total(df: DataFrame, measure: str) -> Column:
    """Return each row's ``measure`` as a percentage of the column total.

    The total is a scalar subquery because an unpartitioned window would move all rows to one task.
    """
    return percent(measure, df.agg(F.sum(measure)).scalar())


def top_customers(
    profiles: DataFrame, size: int = REPORT_SIZE, buyers_first: bool = False
) -> DataFrame:
    """Return the top profiles by spend. Non-buyers sort first unless ``buyers_first`` is set."""
    return (
        sort_descending(
            profiles, "total_spent", "customer_id", nulls_first=not buyers_first
        )
        .limit(size)
        .select(
            "customer_id",
            "total_spent",
            "total_orders",
            "avg_order_value",
            "avg_rating_given",
            "total_posts",
        )
    )


def top_spenders(profiles: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the profiles with the highest spend, sorting visitors without orders last."""
    return top_customers(profiles, size, buyers_first=True)


def high_value_customers(
    profiles: DataFrame, threshold: float = HIGH_VALUE_SPEND
) -> DataFrame:
    """Return all profiles with spend strictly above the threshold, highest first."""
    high_value = profiles.filter(col("total_spent") > threshold).select(
        "customer_id",
        "total_spent",
        "total_orders",
        "categories_purchased",
        "avg_rating_given",
    )
    return sort_descending(high_value, "total_spent", "customer_id")


def engaged_customers(profiles: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the profiles with the highest combined review and post count."""
    engagement = zeroifnull("total_reviews") + zeroifnull("total_posts")
    return (
        sort_descending(profiles, engagement, "customer_id")
        .limit(size)
        .select(
            "customer_id",
            "total_reviews",
            "avg_rating_given",
            "total_posts",
            "total_likes_received",
            "total_shares",
        )
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Return all categories, highest revenue first."""
    return sort_descending(sales, "total_revenue", "category").select(
        "category", "total_revenue", "total_orders", "avg_order_value", "avg_discount"
    )


def top_products(products: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the products with the highest revenue."""
    return sort_descending(products, "total_revenue", "product_id").limit(size)


def payment_share(payments: DataFrame) -> DataFrame:
    """Return each payment method's share of orders by count, not by value."""
    shares = payments.withColumn(
        "pct_share", share_of_total(payments, "total_transactions")
    )
    return sort_descending(shares, "total_transactions", "payment_method")


def device_share(devices: DataFrame) -> DataFrame:
    """Return each device's share of traffic and its average response time."""
    shares = devices.select(
        "device",
        "total_sessions",
        F.round("avg_response_time", 2).alias("avg_ms"),
        share_of_total(devices, "total_sessions").alias("pct_share"),
    )
    return sort_descending(shares, "total_sessions", "device")


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first ten profiles by descending spend, visitors without orders first."""
    return top_customers(
        _build_profiles(spark, data_dir, TRANSACTIONS, REVIEWS, SOCIAL)
    )


def run_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten customer profiles with the highest spend."""
    return top_spenders(_build_profiles(spark, data_dir, TRANSACTIONS, REVIEWS, SOCIAL))


def run_high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all customer profiles with total spend above 50,000."""
    return high_value_customers(_build_profiles(spark, data_dir, TRANSACTIONS, REVIEWS))


def run_engaged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten customers with the most reviews and posts."""
    return engaged_customers(_build_profiles(spark, data_dir, REVIEWS, SOCIAL))


def run_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per category."""
    return category_revenue(build_mart_from_history(spark, data_dir, SALES))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten products with the highest revenue."""
    return top_products(build_mart_from_history(spark, data_dir, PRODUCTS))


def run_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment method's share of orders."""
    return payment_share(
        materialize(build_mart_from_history(spark, data_dir, PAYMENTS))
    )


def run_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's share of traffic."""
    return device_share(materialize(build_mart_from_history(spark, data_dir, DEVICES)))


def _build_profiles(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    """Build profiles using only the web logs and the given feeds."""
    return customer_profiles(
        {f: read_clean_history(spark, data_dir, f) for f in (WEBLOGS, *feeds)}
    )
