"""A sales mart by day and category, restated for late-arriving orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillworks.functions.columns import first_matching_label
from tillworks.functions.money import TOTAL_TYPE, exact_sum, round_total, sum_totals
from tillworks.functions.times import day_of
from tillworks.plans.increments import IncrementalJob
from tillworks.schemas import TRANSACTIONS, Feed, Table
from tillworks.sources.store import Transaction, Store
from tillworks.sources.workspace import materialize

# Revenue is stored unrounded so that repeated restatements do not accumulate rounding error.
DAILY_SALES = Table(
    "daily_sales",
    {
        "order_day": "date",
        "category": "string",
        "total_orders": "bigint",
        "uploaded_orders": "bigint",
        "revenue": TOTAL_TYPE,
    },
    key=("order_day", "category"),
)


def merge_daily_sales(
    change: Transaction, clean: Mapping[Feed, DataFrame], uploaded: bool
) -> None:
    """Add orders to the totals by order date and category, writing only the affected groups."""
    grouped = clean[TRANSACTIONS].groupBy(
        day_of("order_date").alias("order_day"), "category"
    )
    sales_df = grouped.agg(
        count("*").alias("total_orders"),
        count_if(lit(uploaded)).alias("uploaded_orders"),
        exact_sum("total_amount").alias("revenue"),
    )
    change.accumulate(
        DAILY_SALES, materialize(sales_df) if uploaded else sales_df, revenue=sum_totals
    )


DAILY_SALES_JOB = IncrementalJob((TRANSACTIONS,), merge_daily_sales)


def daily_sales(store: Store) -> DataFrame:
    """Read the mart, labeling each group as unchanged, inserted or restated by the uploads."""
    outcomes = {
        "unchanged": col("uploaded_orders") == 0,
        "inserted": col("uploaded_orders") == col("total_orders"),
    }
    return store.read(DAILY_SALES).select(
        "order_day",
        "category",
        "total_orders",
        round_total("revenue").alias("total_revenue"),
        first_matching_label(outcomes, "restated").alias("outcome"),
    )


def run_daily_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build historical daily sales, then merge in new and late-arriving orders from uploads."""
    return daily_sales(DAILY_SALES_JOB.build(spark, data_dir))
