"""Market basket analysis that scales to very large baskets.

A basket is the set of products ordered by one customer at one timestamp. Pair generation is
quadratic in basket size, so each product's largest basket is skipped when generating its pairs.
That basket's contribution is computed exactly from its size, or with one lookup per pair.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.columns import any_of
from tillworks.operators.keyed import union_by_name
from tillworks.operators.skew import salted_join
from tillworks.sources.workspace import materialize, materialize_with_count

_MEMBERS_PER_BLOCK = 1_000
_LONG_BASKET = 100


class Baskets(NamedTuple):
    """A materialized DataFrame with one row per basket and product, and the total basket count.

    ``basket`` is a struct of ``size`` and ``id``, so baskets sort by size. ``baskets`` is the
    number of baskets containing the product, and ``largest`` is their maximum in that ordering.
    """

    members: DataFrame
    count: int


def build_baskets(orders: DataFrame) -> Baskets:
    """Group orders into baskets, dropping duplicates and rows with a null key or product."""
    basket_key = ["customer_id", "order_date"]
    order_lines = materialize(
        orders.select(*basket_key, "product_id").dropna().distinct()
    )
    basket = struct(
        col("count").alias("size"), monotonically_increasing_id().alias("id")
    )
    baskets, num_baskets = materialize_with_count(
        order_lines.groupBy(*basket_key)
        .count()
        .select(*basket_key, basket.alias("basket"))
    )
    members = materialize(
        salted_join(order_lines, baskets, basket_key).drop(*basket_key)
    )
    product_stats = members.groupBy("product_id").agg(
        F.count("*").alias("baskets"), F.max("basket").alias("largest")
    )
    return Baskets(
        materialize(salted_join(members, product_stats, ["product_id"])), num_baskets
    )


def find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Return product pairs that share at least two baskets, with their basket counts.

    Such a pair must co-occur in a basket that is neither product's largest, so candidates come
    only from those baskets. Of the two products' largest baskets, only the smaller can contain
    both, and it is checked with a lookup.
    """
    non_largest = _exclude_largest_basket(members)
    a, b = col("a"), col("b")
    pair_counts = (
        _join_on_basket(non_largest, non_largest)
        .filter(a.product_id < b.product_id)
        .groupBy(a, b)
        .count()
    )
    pairs = pair_counts.select(
        a.product_id.alias("product_a"),
        b.product_id.alias("product_b"),
        a.baskets.alias("baskets_a"),
        b.baskets.alias("baskets_b"),
        "count",
        least(a.largest, b.largest).alias("basket"),
        when(a.largest < b.largest, b.product_id)
        .otherwise(a.product_id)
        .alias("product_id"),
    )
    membership_lookup = members.select(
        "basket", "product_id", lit(1).alias("in_largest")
    )
    shared_count = col("count") + zeroifnull("in_largest")
    return (
        pairs.join(membership_lookup, ["basket", "product_id"], "left")
        .select(
            "product_a",
            "product_b",
            shared_count.alias("baskets_both"),
            "baskets_a",
            "baskets_b",
        )
        .filter("baskets_both >= 2")
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct other products that share a basket with each product.

    Neighbours are the rest of the product's largest basket, plus any additional products from its
    other baskets. Long baskets are paired by equivalence class (``kind``) rather than by product:
    one representative stands in for all products that appear in exactly the same long baskets.
    """
    is_long = col("basket.size") > _LONG_BASKET
    product_classes = _group_equivalent_products(members.filter(is_long))
    representatives = product_classes.filter("product_id = kind")
    long_pairs = materialize(
        _pairs_outside_largest_basket(
            salted_join(members.filter(is_long), representatives, ["product_id"]),
            members,
        )
    )
    by_class = salted_join(long_pairs, representatives, ["product_id"]).groupBy(
        col("own_id").alias("kind")
    )
    long_counts = salted_join(
        product_classes, by_class.agg(F.sum("products").alias("neighbours")), ["kind"]
    )

    short_pairs = _pairs_outside_largest_basket(members.filter(~is_long), members)
    if not long_pairs.isEmpty():
        for id_col in long_pairs.columns:
            class_lookup = product_classes.select("product_id", "kind").toDF(
                id_col, f"{id_col}_kind"
            )
            short_pairs = short_pairs.join(class_lookup, id_col, "left")
        class_cols = [f"{id_col}_kind" for id_col in long_pairs.columns]
        unmatched = short_pairs.dropna(subset=class_cols).join(
            long_pairs.toDF(*class_cols), class_cols, "left_anti"
        )
        short_pairs = unmatched.unionByName(
            short_pairs.filter(any_of(map(isnull, class_cols)))
        )
    short_counts = short_pairs.selectExpr("own_id AS product_id", "1 AS neighbours")
    largest_basket_counts = members.filter("basket = largest").selectExpr(
        "product_id", "basket.size - 1 AS neighbours"
    )
    counts = union_by_name([largest_basket_counts, long_counts, short_counts]).groupBy(
        "product_id"
    )
    return counts.agg(F.sum("neighbours").alias("neighbours"))


def _group_equivalent_products(members: DataFrame) -> DataFrame:
    """Group products that appear in exactly the same baskets.

    Returns ``product_id``, the group's lowest product id (``kind``) and its size (``products``).
    """
    hashes = [bit_xor(xxhash64(lit(seed), "basket.id")) for seed in (0, 1)]
    signatures = materialize(
        members.groupBy("product_id").agg(array(*hashes).alias("signature"))
    )
    classes = signatures.groupBy("signature").agg(
        F.min("product_id").alias("kind"), F.count("*").alias("products")
    )
    return materialize(
        salted_join(signatures, classes, ["signature"]).drop("signature")
    )


def _pairs_outside_largest_basket(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Return co-occurring ``own_id, product_id`` pairs not found in ``own_id``'s largest basket."""
    return (
        _join_on_basket(
            _exclude_largest_basket(candidates), candidates.filter("basket.size > 1")
        )
        .filter("a.largest != b.largest")
        .selectExpr("a.product_id AS own_id", "a.largest AS basket", "b.product_id")
        .distinct()
        .join(members, ["basket", "product_id"], "left_anti")
        .select("own_id", "product_id")
    )


def _exclude_largest_basket(members: DataFrame) -> DataFrame:
    return members.filter("basket.size > 1 AND basket != largest")


def _join_on_basket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair basket members as ``a`` and ``b``, salting large baskets to spread them across tasks."""
    member = struct("product_id", "baskets", "largest")
    num_blocks = ceil(col("basket.size") / _MEMBERS_PER_BLOCK)
    block_id = pmod(xxhash64("product_id"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    return left.select("basket.id", block_id.alias("block"), member.alias("a")).join(
        right.select("basket.id", all_block_ids.alias("block"), member.alias("b")),
        ["id", "block"],
    )
