"""Build the category sales, product, payment method and device marts and export them as CSV.

All order statuses are included, even cancelled and refunded, and null keys form their own
group, so each order mart accounts for every cleaned order.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnan,
    lit,
    when,
)

from tillworks.functions.money import (
    as_double,
    exact_sum,
    mean,
    mean_amount,
    round_total,
)
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_clean_history, read_clean, write_clean_history
from tillworks.schemas import (
    DIM_PAYMENT_METHODS,
    DIM_TRAFFIC_BY_DEVICE,
    FACT_PRODUCT_PERFORMANCE,
    FACT_SALES_BY_CATEGORY,
    REVIEWS,
    TRANSACTIONS,
    WEBLOGS,
    Feed,
    Table,
)
from tillworks.session import map_concurrently
from tillworks.sources.exports import export_columns, read_export, write_export
from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)


def sales_by_category(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, average order value and average discount by category."""
    totals = orders.groupBy("category").agg(
        count("*").alias("total_orders"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("discount_pct").alias("discounts"),
        count("discount_pct").alias("discounted"),
        bool_or(isnan("discount_pct")).alias("any_nan"),
    )
    avg_discount = mean_amount("discounts", "discounted", places=4)
    return totals.select(
        "category",
        "total_orders",
        round_total("revenue").alias("total_revenue"),
        mean_amount("revenue", "total_orders").alias("avg_order_value"),
        when(col("any_nan"), float("nan"))
        .otherwise(avg_discount)
        .alias("avg_discount"),
    )


def orders_and_revenue(
    orders: DataFrame, key: str, count_alias: str, revenue_alias: str
) -> DataFrame:
    """Aggregate order count and rounded revenue by ``key``."""
    totals = orders.groupBy(key).agg(
        count("*").alias(count_alias), exact_sum("total_amount").alias(revenue_alias)
    )
    return totals.withColumn(revenue_alias, round_total(revenue_alias))


def product_sales(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by product. ``total_sold`` counts orders, not units."""
    return orders_and_revenue(orders, "product_id", "total_sold", "total_revenue")


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the average rating and review count per product."""
    return reviews.groupBy("product_id").agg(
        mean(F.sum("rating"), count("*")).alias("avg_rating"),
        count("*").alias("review_count"),
    )


def product_performance(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join product sales to ratings, keeping sold products that have no reviews."""
    return product_sales(orders).join(product_ratings(reviews), "product_id", "left")


def payment_methods(orders: DataFrame) -> DataFrame:
    """Aggregate order count and total value by payment method."""
    return orders_and_revenue(
        orders, "payment_method", "total_transactions", "total_value"
    )


def traffic_by_device(hits: DataFrame) -> DataFrame:
    """Count hits with a non-null session ID and compute the average response time per device."""
    return hits.groupBy("device").agg(
        count("session_id").alias("total_sessions"),
        avg("response_time_ms").alias("avg_response_time"),
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition: its build function, sort order and control total columns."""

    table: Table
    build: Callable[..., DataFrame]
    feeds: tuple[Feed, ...]
    count_column: str
    amount_column: str | None = None
    descending_by: str | None = None

    @property
    def name(self) -> str:
        return self.build.__name__

    def rows(self, read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
        """Build the mart from the cleaned feeds returned by ``read_feed``."""
        return self.build(*map(read_feed, self.feeds))

    def in_order(self, df: DataFrame) -> DataFrame:
        """Apply the mart's export sort order, if one is defined."""
        if self.descending_by is None:
            return df
        return df.orderBy(desc(self.descending_by), *self.table.key)


SALES = Mart(
    FACT_SALES_BY_CATEGORY,
    sales_by_category,
    (TRANSACTIONS,),
    count_column="total_orders",
    amount_column="total_revenue",
    descending_by="total_revenue",
)
PRODUCTS = Mart(
    FACT_PRODUCT_PERFORMANCE,
    product_performance,
    (TRANSACTIONS, REVIEWS),
    count_column="total_sold",
    amount_column="total_revenue",
)
PAYMENTS = Mart(
    DIM_PAYMENT_METHODS,
    payment_methods,
    (TRANSACTIONS,),
    count_column="total_transactions",
    amount_column="total_value",
    descending_by="total_transactions",
)
DEVICES = Mart(
    DIM_TRAFFIC_BY_DEVICE, traffic_by_device, (WEBLOGS,), count_column="total_sessions"
)

MARTS = (SALES, PRODUCTS, PAYMENTS, DEVICES)


def export_mart(mart: Mart, df: DataFrame, output_dir: str) -> int:
    """Overwrite a mart's export and return the number of rows written."""
    row_count = write_export(
        mart.in_order(df), f"{output_dir}/exports/{mart.table.name}"
    )
    log.info("%s: %d rows written", mart.table.name, row_count)
    return row_count


def read_mart(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read the CSV export of a mart or of the customer profiles."""
    return read_export(
        spark, f"{output_dir}/exports/{table.name}", export_columns(table)
    )


def marts_job(spark: SparkSession, clean_dir: str, output_dir: str) -> dict[str, int]:
    """Rebuild the four exports in ``output_dir/exports`` and return their row counts."""

    def build_and_export(mart: Mart) -> tuple[str, int]:
        mart_df = mart.rows(lambda feed: read_clean(spark, clean_dir, feed))
        return mart.table.name, export_mart(mart, mart_df, output_dir)

    return dict(map_concurrently(spark, build_and_export, MARTS))


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back each export and return its row count, source row count and total amount."""

    def compute_totals(mart: Mart) -> DataFrame:
        amount_aggs = (
            [exact_sum(mart.amount_column).alias("amount")]
            if mart.amount_column
            else []
        )
        return read_mart(spark, output_dir, mart.table).agg(
            lit(mart.table.name).alias("mart"),
            count("*").alias("rows_written"),
            coalesce(F.sum(mart.count_column), lit(0)).alias("source_rows"),
            *amount_aggs,
        )

    return union_by_name(map(compute_totals, MARTS)).withColumn(
        "amount", as_double("amount")
    )


def build_mart_from_history(
    spark: SparkSession, data_dir: str, mart: Mart
) -> DataFrame:
    """Build a mart directly from the raw tables, cleaning them on read."""
    return mart.rows(lambda feed: read_clean_history(spark, data_dir, feed))


def run_build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feeds, export all four marts and return their control totals."""
    clean_dir = write_clean_history(spark, data_dir, [WEBLOGS, TRANSACTIONS, REVIEWS])
    output_dir = new_workspace_path(spark, "marts")
    marts_job(spark, clean_dir, output_dir)
    return control_totals(spark, output_dir)


def run_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales mart, highest revenue first."""
    return _export_and_read_mart(spark, data_dir, SALES)


def run_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product mart."""
    return _export_and_read_mart(spark, data_dir, PRODUCTS)


def run_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payment mart, most used method first."""
    return _export_and_read_mart(spark, data_dir, PAYMENTS)


def run_traffic_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the device mart."""
    return _export_and_read_mart(spark, data_dir, DEVICES)


def run_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by product."""
    return product_sales(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by product, including products that were never sold."""
    return product_ratings(read_clean_history(spark, data_dir, REVIEWS))


def _export_and_read_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    output_dir = new_workspace_path(spark, "marts")
    export_mart(mart, build_mart_from_history(spark, data_dir, mart), output_dir)
    return mart.in_order(read_mart(spark, output_dir, mart.table))
