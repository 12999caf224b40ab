"""Sales analytics: revenue trends, the sales cube and delivery times by destination."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    getbit,
    lit,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillworks.functions.money import (
    exact_sum,
    mean,
    percent_change,
    round_total,
    sum_totals,
)
from tillworks.functions.times import day_of
from tillworks.operators.keyed import union_by_name
from tillworks.operators.percentiles import with_cumulative_counts, percentile
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import COMPLETED, LOST_STATUSES, TRANSACTIONS
from tillworks.sources.tables import overwrite_table
from tillworks.sources.workspace import new_workspace_path

CUBE_DIMENSIONS = ("order_month", "category", "payment_method", "shipping_country")


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with trailing totals and week-over-week change.

    The windows run over one row per category and day and use date range frames rather than row
    frames, so days without orders need no gap filling.
    """
    daily_sales = (
        orders.dropna(subset="order_date")
        .groupBy("category", day_of("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("total_orders"),
            exact_sum("total_amount").alias("amount"),
        )
    )
    epoch_day = unix_date("order_day")
    category_window = Window.partitionBy("category").orderBy(epoch_day)
    month_window = Window.partitionBy("category", trunc("order_day", "month")).orderBy(
        epoch_day
    )
    totals = {
        "week_before": sum_totals("amount", category_window.rangeBetween(-7, -7)),
        "last_week": sum_totals("amount", category_window.rangeBetween(-6, 0)),
        "this_month": sum_totals("amount", month_window),
    }
    return daily_sales.withColumns(totals).select(
        "category",
        "order_day",
        "total_orders",
        round_total("amount").alias("revenue"),
        round_total("last_week").alias("revenue_7d"),
        round_total("this_month").alias("revenue_mtd"),
        percent_change("amount", "week_before").alias("week_change_pct"),
    )


def sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue over all 16 grouping sets of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with month as the highest bit, which
    distinguishes subtotal nulls from nulls in the data. ``cube`` with a distinct count would
    shuffle every order 16 times. Instead, sums are rolled up from the finest grain, and each
    customer's cells are expanded and deduplicated within one partition, so only per-cell counts
    are shuffled.
    """
    orders = orders.withColumn("order_month", trunc(day_of("order_date"), "month"))
    completed_amount = when(col("status") == COMPLETED, col("total_amount"))
    base_aggregates = orders.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("total_orders"),
        count_if(col("status").isin(*LOST_STATUSES)).alias("lost_orders"),
        exact_sum("total_amount").alias("gross"),
        exact_sum(completed_amount).alias("completed"),
    )
    cell_keys = ["rolled_up", *CUBE_DIMENSIONS]
    customer_cells = (
        orders.select("customer_id", *CUBE_DIMENSIONS)
        .distinct()
        .repartition("customer_id")
    )
    buyers = (
        _expand_grouping_sets(customer_cells)
        .distinct()
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("buyers"))
    )
    return (
        union_by_name([_expand_grouping_sets(base_aggregates), buyers])
        .groupBy(*cell_keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("total_orders", "buyers", "lost_orders")
            ],
            round_total(sum_totals("gross")).alias("gross_revenue"),
            zeroifnull(round_total(sum_totals("completed"))).alias("completed_revenue"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per ``rolled_up`` bitmask, setting the rolled-up dimensions to null."""
    grouping_ids = explode(lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    masked_dimensions = {
        name: when(getbit("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dimensions)


def compute_delivery_times(orders: DataFrame) -> DataFrame:
    """Compute calendar days to delivery per city; count orders with missing or invalid dates."""
    destination_keys = ["shipping_country", "shipping_city"]
    has_valid_dates = col("delivery_date") >= col("order_date")
    delivery_days = when(
        has_valid_dates, datediff(day_of("delivery_date"), day_of("order_date"))
    )
    counts = {
        "total_orders": F.count("*"),
        "undated_orders": count_if(has_valid_dates.isNull()),
        "impossible_orders": count_if(~has_valid_dates),
    }
    histogram = orders.groupBy(*destination_keys, delivery_days.alias("days")).agg(
        *[count.alias(name) for name, count in counts.items()],
        count_if(has_valid_dates).alias("delivered"),
    )
    return (
        with_cumulative_counts(histogram, destination_keys, "days", "delivered")
        .groupBy(*destination_keys)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            mean(F.sum(col("days") * col("delivered")), F.sum("delivered")).alias(
                "avg_days"
            ),
            percentile("days", 90).alias("p90_days"),
        )
    )


def run_category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily revenue per category, with seven-day and month-to-date totals."""
    return compute_revenue_trend(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard mart of sales and lost orders for every combination of its dimensions."""
    cube = sales_cube(read_clean_history(spark, data_dir, TRANSACTIONS))
    return overwrite_table(cube, new_workspace_path(spark, "sales-cube"))


def run_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery speed per shipping country and city."""
    return compute_delivery_times(read_clean_history(spark, data_dir, TRANSACTIONS))
