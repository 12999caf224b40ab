"""Forecast daily orders per category from the recent demand level and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    median,
    pmod,
    when,
    zeroifnull,
)

from tillworks.functions.times import day_of
from tillworks.models.training import DEFAULT_CUTOFF
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import TRANSACTIONS
from tillworks.sources.workspace import materialize

HORIZON_DAYS = 14
LEVEL_WEEKS = 4
PATTERN_WEEKS = 8

# Order count at which a category's own seasonality has the same weight as the shop-wide prior.
PATTERN_PRIOR_WEIGHT = 20_000


def demand_forecast(orders: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return forecast and actual daily orders per category for two weeks from the cutoff date.

    ``day`` is the offset from the cutoff date, and its weekly ``slot`` is that offset modulo 7.
    """
    cutoff_date = lit(cutoff.date())
    day = col("day")
    order_count = col("count")
    daily_orders = materialize(
        orders.dropna(subset=["category", "order_date"])
        .groupBy("category", datediff(day_of("order_date"), cutoff_date).alias("day"))
        .count()
    )
    history = daily_orders.filter(day < 0).withColumn("slot", pmod(day, 7))
    in_pattern_window = day >= -7 * PATTERN_WEEKS

    def sum_orders_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, order_count)))

    category_stats = history.groupBy("category").agg(
        (sum_orders_if(day >= -7 * LEVEL_WEEKS) / LEVEL_WEEKS).alias("weekly_orders"),
        sum_orders_if(in_pattern_window).alias("evidence"),
        array(
            *[sum_orders_if(in_pattern_window & (col("slot") == s)) for s in range(7)]
        ).alias("own"),
    )
    prior_shares = lit(_weekly_seasonality(history.filter(in_pattern_window)))
    weekday_share = (
        col("own")[day % 7] + PATTERN_PRIOR_WEIGHT * prior_shares[day % 7]
    ) / (col("evidence") + PATTERN_PRIOR_WEIGHT)
    return (
        category_stats.withColumn("day", explode(lit(list(range(HORIZON_DAYS)))))
        .join(daily_orders, ["category", "day"], "left")
        .select(
            "category",
            date_add(cutoff_date, day).alias("order_day"),
            zeroifnull(order_count).alias("actual_orders"),
            (col("weekly_orders") * weekday_share).alias("forecast_orders"),
        )
    )


def run_category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each category's daily orders for two weeks, alongside the actuals."""
    return demand_forecast(read_clean_history(spark, data_dir, TRANSACTIONS), cutoff)


def _weekly_seasonality(history: DataFrame) -> list[float]:
    """Return each slot's share of shop-wide weekly orders, using medians to ignore one-day sale spikes."""
    daily_totals = history.groupBy("slot", "day").agg(F.sum("count").alias("count"))
    median_by_slot = dict(daily_totals.groupBy("slot").agg(median("count")).collect())
    smoothed = [median_by_slot.get(slot, 0.0) + 1 for slot in range(7)]
    return [orders / sum(smoothed) for orders in smoothed]
