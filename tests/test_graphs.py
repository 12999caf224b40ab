"""Test clusters, baskets, PageRank and adjusted ratings against dense brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.shop import EdgeCaseDataGenerator, at, create_clean_df, hit, order
from tillworks.analytics import products as product_analytics
from tillworks.analytics.households import build_identity_clusters
from tillworks.analytics.products import (
    compute_adjusted_ratings,
    find_copurchased_pairs,
    compute_product_pagerank,
)
from tillworks.operators import baskets as basket_operators
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import REVIEWS, TRANSACTIONS, WEBLOGS
from tillworks.sources import workspace


def create_orders_from_baskets(spark, baskets):
    rows = [
        order(
            customer_id=f"C{i % 3}", order_date=at(minutes=i // 3), product_id=product
        )
        for i, basket in enumerate(baskets)
        for product in [*basket, min(basket), None]
    ]
    return create_clean_df(
        spark, TRANSACTIONS, [*rows, order(product_id="undated", order_date=None)]
    )


def make_random_baskets():
    rng = random.Random(0)
    products = [f"P{i}" for i in range(30)]
    baskets = [
        set(rng.sample(products, rng.choice([1, 2, 2, 3, 5, 12]))) for _ in range(60)
    ]
    star_graph = [{"hub", f"leaf{i}"} for i in range(20)]
    return [*baskets, *star_graph, {"alone"}, {"left", "right"}, {"left", "right"}]


def test_identity_clusters_are_transitive_and_ignore_gateway_ips(spark):
    chain = [f"chain{i:03d}" for i in range(120)]
    random.Random(0).shuffle(chain)
    customer_ips = [
        (customer_id, f"home{n + step}")
        for n, customer_id in enumerate(chain)
        for step in (0, 1)
    ]
    customer_ips += [(f"ten{n}", "shared") for n in range(10)] * 2
    customer_ips += [
        (f"eleven{n}", address) for n in range(11) for address in ("gateway", None)
    ]
    hits_df = create_clean_df(
        spark, WEBLOGS, [hit(customer_id=c, ip_address=a) for c, a in customer_ips]
    )
    expected = [(customer_id, "chain000", 120) for customer_id in chain]
    expected += [(f"ten{n}", "ten0", 10) for n in range(10)]
    expected += [(f"eleven{n}", f"eleven{n}", 1) for n in range(11)]
    assert sorted(build_identity_clusters(hits_df).collect()) == sorted(expected)


def test_copurchased_pairs_match_brute_force_with_block_join(spark, monkeypatch):
    monkeypatch.setattr(basket_operators, "_MEMBERS_PER_BLOCK", 4)
    baskets = make_random_baskets()
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = find_copurchased_pairs(
        create_orders_from_baskets(spark, baskets)
    ).collect()
    assert sorted(tuple(row[:3]) for row in actual) == sorted(
        (*p, n) for p, n in pair_counts.items() if n > 1
    )


def test_pagerank_is_within_one_percent_of_stationary_distribution(
    spark, any_skew, monkeypatch
):
    monkeypatch.setattr(basket_operators, "_LONG_BASKET", 5)
    baskets = make_random_baskets()
    products = sorted(set().union(*baskets))
    incidence = np.array(
        [[product in basket for basket in baskets] for product in products], float
    )
    weights = incidence @ incidence.T
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(products), 1 / len(products))
    transition = np.where(
        degrees > 0, 0.85 * weights / np.maximum(degrees, 1) + 0.15 * teleport, teleport
    )
    stationary = teleport @ np.linalg.matrix_power(transition, 500)

    actual = sorted(
        compute_product_pagerank(create_orders_from_baskets(spark, baskets)).collect()
    )
    assert [row.product_id for row in actual] == products
    assert [row.neighbours for row in actual] == list((weights > 0).sum(axis=1))
    assert [row.score for row in actual] == pytest.approx(stationary, rel=0.01)
    assert sum(row.score for row in actual) == pytest.approx(1)


def test_large_basket_is_processed_without_generating_all_pairs(spark):
    size = 100_000
    product_ids = explode(sequence(lit(1), lit(size)).cast("array<string>"))
    large_basket_df = create_clean_df(
        spark, TRANSACTIONS, [order(customer_id="bulk")]
    ).withColumn("product_id", product_ids)
    orders_df = large_basket_df.unionByName(
        create_orders_from_baskets(spark, [{"1", "2", "extra"}])
    )
    assert [tuple(row[:3]) for row in find_copurchased_pairs(orders_df).collect()] == [
        ("1", "2", 2)
    ]
    degree_counts = dict(
        compute_product_pagerank(orders_df).groupBy("neighbours").count().collect()
    )
    assert degree_counts == {size - 1: size - 2, size: 2, 2: 1}


@pytest.mark.parametrize(
    "shift, expected",
    [(0, {99_999: 100_000}), (50_000, {99_999: 100_000, 149_999: 50_000})],
    ids=["identical", "half overlapping"],
)
def test_counts_neighbours_in_two_large_baskets_without_generating_pairs(
    spark, shift, expected
):
    orders_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS customer_id",
        "TIMESTAMP_NTZ '2025-03-01' AS order_date",
        f"string(id div 2 + id % 2 * {shift}) AS product_id",
    )
    counts_df = basket_operators.count_neighbours(
        basket_operators.build_baskets(orders_df).members
    )
    assert dict(counts_df.groupBy("neighbours").count().collect()) == expected


@pytest.mark.parametrize("shop", ["realistic", "odd"])
def test_adjusted_ratings_match_ridge_regression(spark, medium_shop, shop):
    if shop == "odd":
        reviews_df = create_clean_df(
            spark, REVIEWS, EdgeCaseDataGenerator(seed=2).records(REVIEWS, 600)
        )
    else:
        reviews_df = read_clean_history(spark, medium_shop, REVIEWS)
    rows = reviews_df.dropna(subset="product_id").collect()
    products = sorted({row.product_id for row in rows})
    customers = sorted({row.customer_id for row in rows})
    design = np.zeros((len(rows), len(products) + len(customers)))
    for design_row, row in zip(design, rows):
        design_row[
            [
                products.index(row.product_id),
                len(products) + customers.index(row.customer_id),
            ]
        ] = 1
    ratings = np.array([row.rating for row in rows])
    regularized_gram = design.T @ design + 5 * np.eye(design.shape[1])
    product_biases = np.linalg.solve(
        regularized_gram, design.T @ (ratings - ratings.mean())
    )[: len(products)]
    product_indicators = design[:, : len(products)]

    actual = sorted(compute_adjusted_ratings(reviews_df).collect())
    assert [row.product_id for row in actual] == products
    assert [row.review_count for row in actual] == list(product_indicators.sum(axis=0))
    assert [row.avg_rating for row in actual] == pytest.approx(
        ratings @ product_indicators / product_indicators.sum(axis=0)
    )
    assert [row.adjusted_rating for row in actual] == pytest.approx(
        ratings.mean() + product_biases, abs=5e-4
    )


def test_adjusted_ratings_broadcast_only_hot_keys(spark, any_skew, monkeypatch, capsys):
    original_materialize = workspace.materialize

    def explain_and_materialize(df, session=None):
        df.explain()
        return original_materialize(df, session)

    for module in (workspace, product_analytics):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    reviews_df = spark.range(60).selectExpr(
        "string(id % 7) AS product_id",
        "string(id % 9) AS customer_id",
        "id % 5 + 1 AS rating",
    )
    assert compute_adjusted_ratings(reviews_df).count() == 7
    plans = capsys.readouterr().out
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans)) <= {"_fingerprint"}
    assert set(re.findall(r"SortMergeJoin \[(\w+)", plans)) == {"item", "group"}
