"""Product analytics: revenue rankings, market basket analysis and bias-adjusted ratings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from tillworks.functions.columns import first_matching_label
from tillworks.functions.money import (
    TOTAL_PART_TYPES,
    as_decimal,
    as_double,
    exact_sum,
    percent_of_total,
    round_total,
    sum_totals,
    build_total,
)
from tillworks.operators.baskets import (
    build_baskets,
    count_neighbours,
    find_frequent_pairs,
)
from tillworks.operators.keyed import join_null_safe, top_per_key
from tillworks.operators.linear import solve
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.skew import shuffled_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.plans.marts import product_ratings
from tillworks.plans.reports import REPORT_SIZE
from tillworks.schemas import REVIEWS, TRANSACTIONS
from tillworks.sources.workspace import materialize, materialize_with_metrics

# A product gets the first class whose limit exceeds the revenue share of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

DAMPING = 0.85
RATING_SHRINKAGE = 5.0


def rank_top_products_per_category(
    orders: DataFrame, reviews: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Return each category's top products by revenue, with revenue share and average rating."""
    sales = materialize(
        orders.dropna(subset="product_id")
        .groupBy("category", "product_id")
        .agg(exact_sum("total_amount").alias("amount"))
    )
    top_products = top_per_key(
        sales, ["category"], _revenue_desc_sort_keys("amount"), size
    )
    category_totals = sales.groupBy("category").agg(
        sum_totals("amount").alias("category_amount")
    )
    return (
        join_null_safe(top_products, category_totals, ["category"], "inner")
        .join(product_ratings(reviews), "product_id", "left")
        .select(
            "category",
            "place",
            "product_id",
            round_total("amount").alias("revenue"),
            percent_of_total("amount", "category_amount").alias("category_pct"),
            "avg_rating",
        )
    )


def compute_revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all products by revenue and add their cumulative share and ABC class."""
    products = materialize(
        orders.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(exact_sum("total_amount").alias("amount"))
        .withColumn(
            "amount", col("amount").withField("small", F.round("amount.small", 2))
        )
    )
    running_parts, overall_parts = (
        {f"{prefix}_{part}": f"amount.{part}" for part in TOTAL_PART_TYPES}
        for prefix in ("reached", "all")
    )
    ranking = with_running_measures(
        products,
        [],
        _revenue_desc_sort_keys("amount"),
        so_far={"place": lit(1), **running_parts},
        overall=overall_parts,
    ).withColumns(
        {"reached": build_total(*running_parts), "whole": build_total(*overall_parts)}
    )

    def is_prior_share_below(limit: int) -> Column:
        prior_totals = (
            (cast("reached") - cast("amount"), cast) for cast in (as_decimal, as_double)
        )
        return coalesce(
            *[prior * 100 < cast("whole") * limit for prior, cast in prior_totals]
        )

    class_rules = {
        name: is_prior_share_below(limit) for name, limit in ABC_LIMITS.items()
    }
    return ranking.select(
        "product_id",
        round_total("amount").alias("total_revenue"),
        "place",
        try_divide(as_double("reached"), as_double("whole")).alias("cumulative_share"),
        first_matching_label(class_rules, "C").alias("abc_class"),
    )


def find_copurchased_pairs(orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in two or more baskets, with confidence and lift."""
    baskets = build_baskets(orders)
    confidence = col("baskets_both") / col("baskets_a")
    return find_frequent_pairs(baskets.members).withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.count / col("baskets_b"),
        }
    )


def compute_product_pagerank(orders: DataFrame, max_error: float = 0.01) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets.

    The graph is undirected, so the scores come from a symmetric linear system. With W the edge
    weights and D the weighted degrees, ``(D - DAMPING * W) x = 1`` gives scores proportional to
    ``D x``; an isolated product has an unnormalized score of 1. W is the basket co-occurrence
    matrix without self-loops. The system's inverse is non-negative, so the maximum residual
    bounds the relative error of every value, and normalizing at most doubles that bound.
    """
    basket_items = build_baskets(orders).members
    copurchased = basket_items.filter("basket.size > 1").withColumnRenamed(
        "product_id", "item"
    )
    degree = F.sum(col("basket.size") - 1)
    products = copurchased.groupBy("item").agg(
        degree.alias("degree"),
        (degree + DAMPING * count("*")).alias("diagonal"),
        lit(1.0).alias("target"),
    )
    edges = copurchased.select(
        "item", col("basket.id").alias("group"), lit(math.sqrt(DAMPING)).alias("weight")
    )
    connected_scores = solve(products, edges, tolerance=max_error / 2.5).select(
        col("item").alias("product_id"), (col("degree") * col("x")).alias("score")
    )
    scores, metrics = materialize_with_metrics(
        count_neighbours(basket_items)
        .join(connected_scores, "product_id", "left")
        .fillna(1.0, ["score"]),
        total=F.sum("score"),
    )
    return scores.withColumn("score", col("score") / lit(metrics["total"]))


def compute_adjusted_ratings(
    reviews: DataFrame, max_error: float = 0.0005
) -> DataFrame:
    """Compute product ratings adjusted for customer bias and low review counts.

    A rating is modelled as the global mean plus a product bias and a customer bias, fitted by
    ridge regression. Customer biases follow from the product biases, so only the latter are
    solved for. That system is diagonally dominant by at least ``RATING_SHRINKAGE``, so the error
    in each bias is at most the maximum residual divided by ``RATING_SHRINKAGE``.
    """
    product_reviews = reviews.dropna(subset="product_id")
    pairs, metrics = materialize_with_metrics(
        product_reviews.groupBy(
            col("product_id").alias("item"), col("customer_id").alias("group")
        ).agg(count("*").alias("reviews"), F.sum("rating").alias("stars")),
        mean=zeroifnull(F.sum("stars") / F.sum("reviews")),
    )
    deviation = col("stars") - metrics["mean"] * col("reviews")
    regularized_count = F.sum("reviews") + RATING_SHRINKAGE
    customers = pairs.groupBy("group").agg(
        regularized_count.alias("evidence"),
        (F.sum(deviation) / regularized_count).alias("leniency"),
    )
    edges = materialize(
        shuffled_join(pairs, customers, ["group"]).withColumn(
            "weight", col("reviews") / sqrt("evidence")
        )
    )
    products = edges.groupBy("item").agg(
        F.sum("reviews").alias("review_count"),
        (F.sum("stars") / F.sum("reviews")).alias("avg_rating"),
        regularized_count.alias("diagonal"),
        F.sum(deviation - col("reviews") * col("leniency")).alias("target"),
    )
    return solve(products, edges, tolerance=max_error * RATING_SHRINKAGE).select(
        col("item").alias("product_id"),
        "review_count",
        "avg_rating",
        (metrics["mean"] + col("x")).alias("adjusted_rating"),
    )


def run_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products of every category."""
    orders = read_clean_history(spark, data_dir, TRANSACTIONS)
    return rank_top_products_per_category(
        orders, read_clean_history(spark, data_dir, REVIEWS)
    )


def run_product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them by cumulative share."""
    return compute_revenue_concentration(
        read_clean_history(spark, data_dir, TRANSACTIONS)
    )


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought in the same basket."""
    return find_copurchased_pairs(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return compute_product_pagerank(read_clean_history(spark, data_dir, TRANSACTIONS))


def run_adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings for customer bias and low review counts."""
    return compute_adjusted_ratings(read_clean_history(spark, data_dir, REVIEWS))


def _revenue_desc_sort_keys(total: str) -> list[Column | str]:
    """Return sort keys for rounded revenue descending, then product id.

    The decimal key breaks ties between totals that are too large for a double to distinguish.
    """
    return [
        round_total(total).desc(),
        F.round(as_decimal(total), 2).desc(),
        "product_id",
    ]
