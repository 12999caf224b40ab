"""Approximate traffic metrics from sketches whose size does not grow with the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.times import day_of
from tillworks.operators.cleaning import with_event_time
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import TRANSACTIONS, WEBLOGS
from tillworks.session import map_concurrently
from tillworks.sources.tables import overwrite_table
from tillworks.sources.workspace import new_workspace_path

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error below 1 percent.
HLL_LG_CONFIG_K = 14
TRAILING_DAYS = 7

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

HEAVY_HITTER_MIN_SHARE = 0.005


def build_daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Count hits and build a HyperLogLog sketch of customer ids per day and country.

    Ids are hashed first because the sketch ignores empty strings.
    """
    return (
        with_event_time(hits, WEBLOGS)
        .groupBy(day_of("event_time").alias("hit_day"), "country")
        .agg(
            count("*").alias("hits"),
            hll_sketch_agg(xxhash64("customer_id"), HLL_LG_CONFIG_K).alias("visitors"),
        )
    )


def estimate_rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct visitors using only the sketches."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(TRAILING_DAYS)))))
        .groupBy(date_add("hit_day", "days_later").alias("hit_day"), "country")
        .agg(
            F.max(when(is_same_day, col("hits"))).alias("hits"),
            F.max(when(is_same_day, hll_sketch_estimate("visitors"))).alias(
                "visitors_1d"
            ),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors_7d"),
        )
        .dropna(subset="hits")
    )


def estimate_latency_percentiles(hits: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response times per page and device."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "response_time_ms", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return hits.groupBy("page", "device").agg(
        count("*").alias("hits"),
        *[
            estimates[index].alias(f"p{pct}_ms")
            for index, pct in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(
    df: DataFrame, dimension: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows.

    A Misra-Gries summary of a few hundred counters finds every such value, along with some
    false positives. A second pass counts each candidate and puts all other values in one bucket.
    """
    values = df.select(col(dimension).alias("member")).dropna()
    candidates = values.stat.freqItems(["member"], support=0.8 * min_share).first()[0]
    candidate = when(col("member").isin(candidates), col("member"))
    counts = values.groupBy(candidate.alias("member")).agg(
        count("*").alias("estimated_rows")
    )
    summary = counts.agg(
        collect_list(struct(*counts.columns)).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    return (
        summary.select(
            lit(dimension).alias("dimension"), inline("counts"), "total_rows"
        )
        .dropna(subset="member")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )


def run_approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor sketch per day and country, and estimate daily and weekly visitors."""
    sketches = build_daily_visitor_sketches(
        read_clean_history(spark, data_dir, WEBLOGS)
    )
    return estimate_rolling_visitors(
        overwrite_table(sketches, new_workspace_path(spark, "visitor-sketches"))
    )


def run_approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-time percentiles per page and device over the whole log."""
    return estimate_latency_percentiles(read_clean_history(spark, data_dir, WEBLOGS))


def run_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and IP addresses that dominate traffic, and the most ordered products."""
    feed_by_dimension = {
        "customer_id": WEBLOGS,
        "ip_address": WEBLOGS,
        "product_id": TRANSACTIONS,
    }

    def find_for_dimension(dimension: str) -> DataFrame:
        return find_heavy_hitters(
            read_clean_history(spark, data_dir, feed_by_dimension[dimension]), dimension
        )

    return union_by_name(map_concurrently(spark, find_for_dimension, feed_by_dimension))
