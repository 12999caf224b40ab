"""Data quality checks: order totals, duplicate ids and batch/live reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillworks.functions.columns import first_matching_label, with_column_no_pushdown
from tillworks.functions.money import as_double, check_total, exact_sum, round_total
from tillworks.operators.cleaning import UNKNOWN_STATUS
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import COMPLETED, REVIEWS, SOCIAL, TRANSACTIONS, Feed
from tillworks.sources.tables import read_message_log
from tillworks.streaming.messages import accepted, build_live_rows


def check_order_totals(orders: DataFrame) -> DataFrame:
    """Compare each order's amount with the total expected from its quantity, price and discount."""
    total_check = check_total("quantity", "unit_price", "discount_pct", "total_amount")
    expected = col("checked.expected")
    is_match = col("checked.agrees")
    return with_column_no_pushdown(orders, "checked", total_check).select(
        "transaction_id",
        "total_amount",
        expected.alias("expected_total"),
        first_matching_label(
            {"unknown": expected.isNull(), "match": is_match}, "mismatch"
        ).alias("verdict"),
    )


def find_duplicate_ids(clean_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find duplicate ids and classify them as exact copies, edits or cross-customer collisions."""

    def count_per_id(feed: Feed, df: DataFrame) -> DataFrame:
        versions = df.groupBy(*df.columns).count()
        record_keys = [
            lit(feed.name).alias("feed"),
            col(feed.id_column).alias("record_id"),
        ]
        return versions.groupBy(*record_keys).agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            count_distinct("customer_id").alias("customers"),
        )

    kind_rules = {"copy": col("versions") == 1, "collision": col("customers") > 1}
    id_counts = union_by_name(
        count_per_id(feed, df) for feed, df in clean_feeds.items()
    )
    return id_counts.filter("row_count > 1").withColumn(
        "kind", first_matching_label(kind_rules, "edit")
    )


def reconcile_orders(batch_orders: DataFrame, live_orders: DataFrame) -> DataFrame:
    """Reconcile batch and live orders by id. Batch rows are summed per id before the full join."""
    batch = batch_orders.groupBy("transaction_id").agg(
        count("*").alias("batch_rows"),
        as_double(exact_sum("total_amount")).alias("summed"),
        F.max("total_amount").alias("largest"),
        F.max("status").alias("batch_status"),
    )
    live = live_orders.select(
        "transaction_id",
        col("total_amount").alias("live_amount"),
        coalesce("status", lit(UNKNOWN_STATUS)).alias("live_status"),
    )
    has_duplicates = col("batch_rows") > 1
    verdict_rules = {
        "live_only": isnull("batch_rows"),
        "batch_only": isnull("live_status"),
        "repeated": has_duplicates,
        "amount_differs": ~col("live_amount").eqNullSafe(col("largest")),
        "status_differs": col("live_status") != col("batch_status"),
    }
    return batch.join(live, "transaction_id", "full").select(
        "transaction_id",
        zeroifnull("batch_rows").alias("batch_rows"),
        when(has_duplicates, col("summed"))
        .otherwise(col("largest"))
        .alias("batch_amount"),
        "live_amount",
        first_matching_label(verdict_rules, "equal").alias("verdict"),
    )


def compute_unified_revenue(
    batch_orders: DataFrame, live_orders: DataFrame
) -> DataFrame:
    """Compute completed revenue per category across batch and live orders.

    Batch records take precedence for ids that appear in both.
    """
    batch_ids = batch_orders.select("transaction_id").distinct()
    live_only = live_orders.join(batch_ids, "transaction_id", "left_anti")
    orders = union_by_name(
        df.filter(col("status") == COMPLETED).select(
            "category", "total_amount", lit(df is live_only).alias("is_live")
        )
        for df in (batch_orders, live_only)
    )
    return orders.groupBy("category").agg(
        count_if(~col("is_live")).alias("batch_orders"),
        count_if("is_live").alias("live_orders"),
        round_total(exact_sum("total_amount")).alias("revenue"),
    )


def run_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total, and flag amounts that are more than a cent off."""
    return check_order_totals(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order, review and post ids that the batch path counts more than once."""
    feeds = (TRANSACTIONS, REVIEWS, SOCIAL)
    return find_duplicate_ids(
        {feed: read_clean_history(spark, data_dir, feed) for feed in feeds}
    )


def run_batch_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and live paths order by order."""
    return reconcile_orders(
        read_clean_history(spark, data_dir, TRANSACTIONS),
        _load_live_orders(spark, data_dir),
    )


def run_unified_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed revenue per category over batch and live orders without double counting."""
    batch_orders = read_clean_history(spark, data_dir, TRANSACTIONS)
    return compute_unified_revenue(batch_orders, _load_live_orders(spark, data_dir))


def _load_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log in one batch to rebuild the order rows that the consumer stores."""
    return build_live_rows(
        accepted(read_message_log(spark, data_dir), [TRANSACTIONS]), TRANSACTIONS
    )
