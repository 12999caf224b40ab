"""Social media analytics: reach and sentiment by hashtag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    zeroifnull,
)

from tillworks.functions.columns import distinct_lowercase
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import SOCIAL


def compute_hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Compute reach and net sentiment per hashtag and platform.

    Hashtags are deduplicated case-insensitively within each post.
    """
    net_sentiment = (col("positive_posts") - col("negative_posts")) / col("posts")
    return (
        posts.withColumn("hashtag", explode(distinct_lowercase("hashtags")))
        .groupBy("hashtag", "platform")
        .agg(
            count("*").alias("posts"),
            count_distinct("customer_id").alias("authors"),
            zeroifnull(F.sum("likes")).alias("total_likes"),
            count_if(col("sentiment") == "positive").alias("positive_posts"),
            count_if(col("sentiment") == "negative").alias("negative_posts"),
        )
        .withColumn("net_sentiment", net_sentiment)
    )


def run_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach and net sentiment per hashtag and platform."""
    return compute_hashtag_sentiment(read_clean_history(spark, data_dir, SOCIAL))
