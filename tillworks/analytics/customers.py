"""Customer analytics over time and across feeds, including duplicates and all order statuses."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    nullif,
    product,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tillworks.functions.money import exact_sum, percent, round_total, sum_totals
from tillworks.functions.times import day_of, seconds_between
from tillworks.operators.cleaning import with_event_time
from tillworks.operators.keyed import union_by_name, top_per_key
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.percentiles import with_cumulative_counts, percentile
from tillworks.plans.cleaning import read_all_clean_history, read_clean_history
from tillworks.plans.reports import HIGH_VALUE_SPEND
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed
from tillworks.sources.tables import overwrite_table
from tillworks.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_workspace_path,
)

_PRESENCE_COLUMNS = {
    WEBLOGS: "in_web",
    TRANSACTIONS: "in_transactions",
    REVIEWS: "in_reviews",
    SOCIAL: "in_social",
}

_QUINTILES = (20, 40, 60, 80)


def spend_history(orders_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 spend history with one version per customer and order date.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Each category is counted on its
    first purchase date, which turns the distinct count into a running sum. The window input has
    one row per customer and day, so partition size is bounded by the number of days.
    """
    dated_df = orders_df.dropna(subset="order_date").withColumn(
        "day", day_of("order_date")
    )
    by_day = ["customer_id", "day"]
    by_category = ["customer_id", "category"]
    totals_df = dated_df.groupingSets(
        [by_day, by_category], "customer_id", "day", "category"
    ).agg(
        F.min(day_of("order_date")).alias("valid_from"),
        count("*").alias("orders"),
        exact_sum("total_amount").alias("spent"),
    )
    is_daily_total = isnotnull("day")
    daily_df = totals_df.groupBy("customer_id", "valid_from").agg(
        F.sum(when(is_daily_total, col("orders"))).alias("orders"),
        sum_totals(when(is_daily_total, col("spent"))).alias("spent"),
        count("category").alias("new_categories"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return daily_df.select(
        "customer_id",
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
        F.sum("orders").over(customer_window).alias("total_orders"),
        round_total(sum_totals("spent", customer_window)).alias("total_spent"),
        F.sum("new_categories").over(customer_window).alias("categories_purchased"),
    ).withColumn("high_value", col("total_spent") > HIGH_VALUE_SPEND)


def get_spend_as_of(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's :func:`spend_history` version valid at the end of ``as_of_date``."""
    is_superseded = coalesce(col("valid_to") <= lit(as_of_date), lit(False))
    return history_df.filter((col("valid_from") <= lit(as_of_date)) & ~is_superseded)


def compute_feed_coverage(clean_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate customers and their spend by the combination of feeds they appear in."""
    presence_df = union_by_name(
        df.select(
            "customer_id", *(["total_amount"] if feed is TRANSACTIONS else [])
        ).withColumns(
            {flag: lit(other is feed) for other, flag in _PRESENCE_COLUMNS.items()}
        )
        for feed, df in clean_dfs.items()
    )
    customers_df = presence_df.groupBy("customer_id").agg(
        *[bool_or(flag).alias(flag) for flag in _PRESENCE_COLUMNS.values()],
        count("total_amount").alias("orders"),
        exact_sum("total_amount").alias("spent"),
    )
    return customers_df.groupBy(*_PRESENCE_COLUMNS.values()).agg(
        count("*").alias("customers"),
        F.sum("orders").alias("total_orders"),
        zeroifnull(round_total(sum_totals("spent"))).alias("total_spent"),
    )


def build_customer_timeline(clean_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union timestamped events from all feeds and add per-customer sequence numbers and gaps."""
    events_df = union_by_name(
        with_event_time(df, feed).select(
            "customer_id",
            "event_time",
            lit(feed.name).alias("feed"),
            col(feed.id_column).alias("record_id"),
        )
        for feed, df in clean_dfs.items()
    )
    sequenced_df = with_running_measures(
        materialize(events_df),
        ["customer_id"],
        ["event_time", "feed", asc_nulls_last("record_id")],
        so_far={"seq": lit(1)},
        previous={"time_before": "event_time"},
    )
    gap_micros = (seconds_between("time_before", "event_time") * 1_000_000).cast(
        "bigint"
    )
    return sequenced_df.select(
        "customer_id",
        "seq",
        "event_time",
        "feed",
        "record_id",
        gap_micros.alias("gap_micros"),
    )


def compute_rfm_scores(orders_df: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value; ties share a score.

    A score is 1 plus the number of exact quintile boundaries that the value exceeds, so only
    twelve boundaries are collected to the driver and no single-partition ranking is needed.
    """
    totals_df = (
        orders_df.dropna(subset="order_date")
        .groupBy("customer_id")
        .agg(
            unix_date(day_of(F.max("order_date"))).alias("last_day"),
            count("*").alias("total_orders"),
            round_total(exact_sum("total_amount")).alias("total_spent"),
        )
    )
    buyers_df, metrics = materialize_with_metrics(
        totals_df, today=zeroifnull(F.max("last_day"))
    )
    score_measures = {
        "r_score": "last_day",
        "f_score": "total_orders",
        "m_score": "total_spent",
    }
    values_df = buyers_df.unpivot(
        [], list(score_measures.values()), "measure", "value"
    ).dropna()
    histogram_df = with_cumulative_counts(
        values_df.groupBy("measure", "value").count(), ["measure"], "value", "count"
    )
    quintiles = array(*[percentile("value", pct) for pct in _QUINTILES])
    boundaries = dict(histogram_df.groupBy("measure").agg(quintiles).collect())

    def compute_score(measure: str) -> Column:
        exceeded = [
            (col(measure) > bound).cast("int") for bound in boundaries.get(measure, [])
        ]
        return sum(exceeded, lit(1))

    return buyers_df.select(
        "customer_id",
        (metrics["today"] - col("last_day")).alias("recency_days"),
        "total_orders",
        "total_spent",
        *[
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ],
    )


def compute_cohort_retention(orders_df: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the week of first order."""
    day = day_of("order_date")
    weekly_df = (
        orders_df.dropna(subset="order_date")
        .groupBy("customer_id", date_sub(day, weekday(day)).alias("week"))
        .agg(exact_sum("total_amount").alias("spent"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity_df = weekly_df.groupBy("cohort_week", week_no.alias("week_no")).agg(
        count("*").alias("active_customers"),
        round_total(sum_totals("spent")).alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity_df.withColumn("cohort_size", cohort_size).select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "revenue",
    )


def compute_second_order_curve(orders_df: DataFrame) -> DataFrame:
    """Estimate the share of buyers who have reordered on a later day, by days since first order.

    Returns one Kaplan-Meier curve per first-purchase category (the smallest if there are several).
    Buyers who have not reordered by the last day of the data are right-censored (``waiting``): they
    stay in the risk set (``watched``) up to their current tenure rather than counting as churned.
    """
    order_days_df = (
        orders_df.dropna(subset="order_date")
        .groupBy("customer_id", unix_date(day_of("order_date")).alias("day"))
        .agg(F.min("category").alias("category"))
    )
    first_two_days = top_per_key(order_days_df, ["customer_id"], ["day"], 2).groupBy(
        "customer_id"
    )
    buyers_df = first_two_days.agg(
        min_by("category", "day").alias("first_category"),
        F.min("day").alias("first_day"),
        nullif(F.max("day"), F.min("day")).alias("second_day"),
    )
    last_day = orders_df.agg(unix_date(day_of(F.max("order_date")))).scalar()
    durations_df = buyers_df.withColumn(
        "days", coalesce("second_day", last_day) - col("first_day")
    )
    event_counts_df = durations_df.groupBy("first_category", "days").agg(
        count("second_day").alias("returned"),
        count_if(isnull("second_day")).alias("waiting"),
    )
    window = Window.partitionBy("first_category")
    at_risk = F.sum(col("returned") + col("waiting")).over(window.orderBy(desc("days")))
    survival = product(1 - col("returned") / col("watched")).over(
        window.orderBy("days")
    )
    return event_counts_df.withColumn("watched", at_risk).withColumn(
        "returned_share", 1 - survival
    )


def run_customer_spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's spend profile."""
    history_df = spend_history(read_clean_history(spark, data_dir, TRANSACTIONS))
    return overwrite_table(history_df, new_workspace_path(spark, "spend-history"))


def run_customer_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many customers, and how much spend, the web-based profile misses."""
    return compute_feed_coverage(read_all_clean_history(spark, data_dir))


def run_customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's hits, orders, reviews and posts into one ordered timeline."""
    return build_customer_timeline(read_all_clean_history(spark, data_dir))


def run_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and monetary value, relative to all buyers."""
    return compute_rfm_scores(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new buyers."""
    return compute_cohort_retention(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_second_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to repeat purchase by first category, to help schedule win-back offers."""
    return compute_second_order_curve(read_clean_history(spark, data_dir, TRANSACTIONS))
