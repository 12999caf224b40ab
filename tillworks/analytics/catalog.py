"""Product dimension derived from orders, since the feeds include no product master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tillworks.functions.columns import finite_or_null
from tillworks.operators.percentiles import with_cumulative_counts, percentile
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import TRANSACTIONS
from tillworks.sources.workspace import materialize


def build_product_catalog(orders_df: DataFrame) -> DataFrame:
    """Return one row per product sold, with its name, category, price and first and last sale.

    Product attributes vary across orders, so name and category use the mode (smallest value on
    ties) and price uses the median. ``*_variants`` count distinct labels to show what needs cleanup.
    """
    price = finite_or_null("unit_price").alias("price")
    variants_df = materialize(
        orders_df.dropna(subset="product_id")
        .groupBy("product_id", "product_name", "category", price)
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )
    sales_df = variants_df.groupBy("product_id").agg(
        F.sum("units").alias("units_sold"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )
    prices_df = with_cumulative_counts(
        _count_orders_by_label(variants_df, "price"), ["product_id"], "price", "orders"
    )
    medians_df = prices_df.groupBy("product_id").agg(
        percentile("price", 50).alias("median_price")
    )
    return (
        sales_df.join(
            _get_most_common_label(variants_df, "product_name"), "product_id", "left"
        )
        .join(_get_most_common_label(variants_df, "category"), "product_id", "left")
        .join(medians_df, "product_id", "left")
        .fillna(0, ["product_name_variants", "category_variants"])
    )


def run_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a product dimension from the orders, so that reports can show names and prices."""
    return build_product_catalog(read_clean_history(spark, data_dir, TRANSACTIONS))


def _count_orders_by_label(variants_df: DataFrame, label_col: str) -> DataFrame:
    """Count orders per product and non-null value of ``label_col``."""
    grouped = variants_df.dropna(subset=label_col).groupBy("product_id", label_col)
    return grouped.agg(F.sum("orders").alias("orders"))


def _get_most_common_label(variants_df: DataFrame, label_col: str) -> DataFrame:
    most_common = min_by(label_col, struct(-col("orders"), label_col))
    by_product = _count_orders_by_label(variants_df, label_col).groupBy("product_id")
    return by_product.agg(
        most_common.alias(label_col), count("*").alias(f"{label_col}_variants")
    )
