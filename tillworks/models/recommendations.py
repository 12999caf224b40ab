"""Product recommendations based on the purchases of similar customers.

Customers are clustered into communities by purchase history. A product's score is its number of
buyers in the community, plus a small global popularity term. The top-scoring products are
computed exactly, without scoring every customer-product pair.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from tillworks.functions.times import timestamp_literal
from tillworks.models.training import DEFAULT_CUTOFF
from tillworks.operators.communities import member_communities
from tillworks.operators.keyed import union_by_name, top_per_key
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.skew import salted_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import TRANSACTIONS
from tillworks.sources.workspace import materialize, materialize_with_count

log = logging.getLogger(__name__)

LIST_SIZE = 10
COMMUNITY_PASSES = 3

# Weight of a product's global purchase share, in units of within-community purchases.
POPULARITY_WEIGHT = 20.0

_PURCHASE_KEY = ["customer_id", "product_id"]


def recommend(orders: DataFrame, top_k: int = LIST_SIZE) -> DataFrame:
    """Return each customer's ``top_k`` highest-scoring products that they have not yet bought.

    A customer who has bought n products has ``top_k`` new ones in the first ``top_k + n`` of any
    ranking, so candidates are limited to that many entries of the community and global rankings.
    """
    purchases, num_purchases = materialize_with_count(
        orders.select(*_PURCHASE_KEY).dropna().distinct()
    )
    links = purchases.toDF("member", "item").withColumn("all_links", lit(num_purchases))
    buyers = member_communities(links, COMMUNITY_PASSES).withColumnRenamed(
        "member", "customer_id"
    )
    numbered = with_running_measures(
        purchases, ["customer_id"], ["product_id"], so_far={"number": lit(1)}
    )
    community_purchases = materialize(salted_join(numbered, buyers, ["customer_id"]))

    order_by = [desc("score"), "product_id"]
    rank = {"rank": lit(1)}
    popularity = count("*") * (POPULARITY_WEIGHT / max(num_purchases, 1))
    global_scores = materialize(
        purchases.groupBy("product_id").agg(popularity.alias("score"))
    )
    community_scores = materialize(
        salted_join(community_purchases, global_scores, ["product_id"])
        .groupBy("community", "product_id")
        .agg((count("*") + F.max("score")).alias("score"))
    )
    candidate_ranks = union_by_name(
        [
            buyers.withColumn("rank", explode(sequence(lit(1), lit(top_k)))),
            community_purchases.select(
                *buyers.columns, (col("number") + top_k).alias("rank")
            ),
        ]
    )
    candidates = union_by_name(
        salted_join(
            candidate_ranks,
            with_running_measures(scores, keys, order_by, so_far=rank),
            [*keys, "rank"],
        )
        for scores, keys in ((community_scores, ["community"]), (global_scores, []))
    )
    scored = candidates.groupBy(*_PURCHASE_KEY).agg(F.max("score").alias("score"))
    unpurchased = scored.join(purchases, _PURCHASE_KEY, "left_anti")
    recommendations = top_per_key(unpurchased, ["customer_id"], order_by, top_k)
    return recommendations.select("customer_id", "place", "product_id", "score")


def hit_rate(
    recommendations: DataFrame, train_orders: DataFrame, test_orders: DataFrame
) -> tuple[int, int]:
    """Count returning customers who bought a recommended product, and who bought any new one."""
    flagged = union_by_name(
        df.select(*_PURCHASE_KEY, lit(True).alias(name)).dropna()
        for name, df in (
            ("offered", recommendations),
            ("before", train_orders),
            ("after", test_orders),
        )
    ).fillna(False)
    pairs = flagged.groupBy(*_PURCHASE_KEY).agg(
        *[bool_or(name).alias(name) for name in ("offered", "before", "after")]
    )
    customers = pairs.groupBy("customer_id").agg(
        expr("bool_or(before) AND bool_or(after AND NOT before)").alias("tested"),
        expr("bool_or(after AND offered)").alias("hit"),
    )
    return tuple(customers.agg(count_if("hit"), count_if("tested")).first())


def run_product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each pre-cutoff buyer, and log the hit rate on later orders."""
    orders = read_clean_history(spark, data_dir, TRANSACTIONS)
    is_training = col("order_date") < timestamp_literal(cutoff)
    recommendations = materialize(recommend(orders.filter(is_training)))
    hits, num_evaluated = hit_rate(
        recommendations, orders.filter(is_training), orders.filter(~is_training)
    )
    log.info(
        "hit rate %.3f: %d of %d customers",
        hits / max(num_evaluated, 1),
        hits,
        num_evaluated,
    )
    return recommendations
