"""Topic modelling for reviews, showing which topics are linked to each product's low ratings.

Words are clustered by co-occurrence in reviews, separately for each language. No stop-word lists
are needed, because a word that occurs everywhere favours no cluster. Clusters that express
sentiment (praise or complaints) rather than a topic are excluded.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.functions.text import distinct_words
from tillworks.operators.communities import item_communities
from tillworks.operators.keyed import join_null_safe, top_per_key
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.skew import salted_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import REVIEWS
from tillworks.sources.workspace import materialize

WORDS_PER_LABEL = 8
LOW_RATING = 2

# A keyword's share of occurrences within its cluster must exceed chance by at least this much.
MIN_WORD_SURPLUS = 0.25

# Smaller groups of reviews with the same words are more likely duplicates than a topic.
MIN_TOPIC_REVIEWS = 5

MIN_SENTIMENT_BIAS = 0.1


def review_topics(reviews: DataFrame) -> DataFrame:
    """Aggregate ratings by language, topic and product, matching reviews to topics by keyword.

    ``topic`` ranks a language's topics by descending review count, and ``topic_words`` lists the
    most distinctive keywords; both are null for reviews that match no topic. A review counts
    towards every topic it mentions, so a delivery complaint is not absorbed by a negative
    sentiment cluster. ``rating_gap`` is the row's mean rating minus the product's overall mean,
    so a negative value indicates a topic that lowers the product's rating.
    """
    texts = materialize(
        reviews.select(
            monotonically_increasing_id().alias("member"),
            xxhash64("language").alias("language_id"),
            "language",
            "product_id",
            "rating",
            distinct_words("review_text").alias("words"),
        )
    )
    language_stats = materialize(
        texts.groupBy("language_id").agg(
            F.count("*").alias("all_reviews"),
            F.sum(size("words")).alias("all_links"),
            _rating_shares().alias("all_shares"),
        )
    )
    tokens = texts.select(
        "member", "language_id", "rating", explode("words").alias("word")
    )
    links = salted_join(
        tokens, language_stats.select("language_id", "all_links"), ["language_id"]
    )
    links = materialize(links.withColumn("item", xxhash64("language_id", "word")))
    mentions = materialize(salted_join(links, _find_cluster_keywords(links), ["item"]))
    review_clusters = mentions.select(
        "member", "community", "language_id", "rating"
    ).distinct()
    review_clusters = materialize(review_clusters)
    topics = _select_topics(
        _filter_significant_clusters(mentions, review_clusters, language_stats),
        review_clusters,
    )
    labels = salted_join(
        review_clusters.select("member", "community"), topics, ["community"]
    )
    return _ratings_by_product(texts, labels)


def run_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics for each language and summarise each product's ratings by topic."""
    return review_topics(read_clean_history(spark, data_dir, REVIEWS))


def _find_cluster_keywords(links: DataFrame) -> DataFrame:
    """Return ``item, community, gain`` for words strongly associated with a cluster."""
    words = item_communities(links)
    return words.filter(col("gain") >= MIN_WORD_SURPLUS * col("links")).drop("links")


def _filter_significant_clusters(
    mentions: DataFrame, review_clusters: DataFrame, language_stats: DataFrame
) -> DataFrame:
    """Return clusters whose words co-occur more than expected by chance, with their rating bias.

    Uses a minimum description length test: knowing which reviews mention a cluster must save more
    in encoding its word occurrences than it costs to encode those reviews and words. The bias,
    ``lean``, is the total variation distance (0 to 1) between the rating distributions of those
    reviews and of all reviews in the same language.
    """
    words = mentions.groupBy("community", "word", "gain").agg(
        F.count("*").alias("uses")
    )
    clusters = review_clusters.groupBy("community", "language_id").agg(
        F.count("*").alias("reviews"), _rating_shares().alias("shares")
    )
    clusters = materialize(clusters.filter(col("reviews") >= MIN_TOPIC_REVIEWS))
    share_diffs = zip_with(
        "shares", "all_shares", lambda share, baseline: F.abs(share - baseline) / 2
    )
    clusters = salted_join(clusters, language_stats, ["language_id"]).withColumn(
        "lean", aggregate(share_diffs, lit(0.0), lambda acc, x: acc + x)
    )
    words = materialize(words)
    nats_saved = (
        _description_length("uses", "all_reviews")
        - _description_length("uses", "reviews")
        - log("all_links")
    )
    top_words = top_per_key(
        words, ["community"], [desc("gain"), "word"], WORDS_PER_LABEL
    )
    label = array_join(array_sort(collect_list(struct("place", "word")))["word"], " ")
    return materialize(
        salted_join(words, clusters, ["community"])
        .groupBy("community", "language_id", "reviews", "all_reviews", "lean")
        .agg(F.sum(greatest(nats_saved, lit(0))).alias("saved"))
        .filter(col("saved") > _description_length("reviews", "all_reviews"))
        .join(
            top_words.groupBy("community").agg(label.alias("topic_words")), "community"
        )
    )


def _select_topics(clusters: DataFrame, review_clusters: DataFrame) -> DataFrame:
    """Return ``community, topic, topic_words``, excluding sentiment clusters.

    A sentiment cluster has biased ratings, and most of its reviews also mention a much less biased
    cluster. A real topic with consistently low ratings is retained, because it occurs alone or
    alongside sentiment clusters.
    """
    rating_biases = salted_join(
        review_clusters, clusters.select("community", "lean"), ["community"]
    )
    cooccurs_with_topic = col("lean") > 2 * F.min("lean").over(
        Window.partitionBy("member")
    )
    sentiment_clusters = (
        rating_biases.withColumn("accompanies", cooccurs_with_topic.cast("int"))
        .groupBy("community", "lean")
        .agg(avg("accompanies").alias("accompanies"))
        .filter((col("lean") >= MIN_SENTIMENT_BIAS) & (col("accompanies") > 0.5))
    )
    topics = materialize(clusters.join(sentiment_clusters, "community", "left_anti"))
    order_by = [desc("reviews"), "topic_words"]
    ranked = with_running_measures(
        topics, ["language_id"], order_by, so_far={"topic": lit(1)}
    )
    return ranked.select("community", col("topic").cast("int"), "topic_words")


def _rating_shares() -> Column:
    return array(*[avg((col("rating") == stars).cast("int")) for stars in range(1, 6)])


def _description_length(count_col: str, total_col: str) -> Column:
    """Return the cost, in nats, of encoding a subset of ``count_col`` of ``total_col`` items."""
    counts = (col(count_col), col(total_col) - col(count_col))
    return -sum(zeroifnull(count * log(count / col(total_col))) for count in counts)


def _ratings_by_product(texts: DataFrame, labels: DataFrame) -> DataFrame:
    topic_ratings = (
        texts.join(labels, "member", "left")
        .groupBy("language", "topic", "topic_words", "product_id")
        .agg(
            F.count("*").alias("reviews"),
            count_if(col("rating") <= LOW_RATING).alias("low_ratings"),
            avg("rating").alias("avg_rating"),
        )
    )
    product_ratings = texts.groupBy("product_id").agg(avg("rating").alias("usual"))
    joined = join_null_safe(topic_ratings, product_ratings, ["product_id"], "inner")
    return joined.withColumn("rating_gap", col("avg_rating") - col("usual")).drop(
        "usual"
    )
