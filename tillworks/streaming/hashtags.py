"""Maintain a streaming ranking of each day's top hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from tillworks.functions.columns import distinct_lowercase
from tillworks.functions.json_records import extract_string_elements
from tillworks.functions.times import day_of
from tillworks.operators.keyed import top_per_key
from tillworks.plans.reports import REPORT_SIZE
from tillworks.schemas import SOCIAL, Table
from tillworks.sources.store import Transaction
from tillworks.streaming.messages import accepted
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import deduplicate_by_arrival

TAG_COUNTS = Table(
    "tag_counts",
    {
        "post_day": "date",
        "hashtag": "string",
        "posts": "bigint",
        "previous_posts": "bigint",
    },
    key=("post_day", "hashtag"),
)

TAG_RANKING = Table(
    "tag_ranking",
    {
        "post_day": "date",
        "place": "int",
        "hashtag": "string",
        "posts": "bigint",
        "previous_posts": "bigint",
    },
    key=("post_day",),
)


def tagged_posts(messages: DataFrame) -> DataFrame:
    """Return deduplicated posts with their day and distinct lowercase tags, ignoring non-strings."""
    posts = accepted(messages, [SOCIAL], extras=["hashtags"]).withColumns(
        {
            "post_day": day_of("timestamp"),
            "tags": distinct_lowercase(extract_string_elements(col("hashtags"))),
        }
    )
    return deduplicate_by_arrival(posts, ["post_id"], ["post_day", "tags"])


def update_ranking(change: Transaction, posts: DataFrame) -> None:
    """Add new posts to their day's counts and the next day's ``previous_posts``, then rerank both.

    Counts never decrease, so only a day's current top tags and its updated tags need ranking.
    """
    post_tags = posts.select("post_day", explode("tags").alias("hashtag"))
    daily_increments = array(
        struct("post_day", col("count").alias("posts"), lit(0).alias("previous_posts")),
        struct(
            date_add("post_day", 1).alias("post_day"),
            lit(0).alias("posts"),
            col("count").alias("previous_posts"),
        ),
    )
    counts = (
        post_tags.groupBy(*TAG_COUNTS.key)
        .count()
        .select("hashtag", inline(daily_increments))
    )
    updated_counts = change.accumulate(TAG_COUNTS, counts).filter("posts > 0")
    candidates = (
        updated_counts.unionByName(
            change.lookup(TAG_RANKING, updated_counts).drop("place")
        )
        .groupBy(*TAG_COUNTS.key)
        .agg(
            F.max("posts").alias("posts"),
            F.max("previous_posts").alias("previous_posts"),
        )
    )
    order_by = [desc("posts"), "hashtag"]
    change.upsert(
        TAG_RANKING, top_per_key(candidates, ["post_day"], order_by, REPORT_SIZE)
    )


TRENDING_HASHTAGS_JOB = LiveJob((SOCIAL,), tagged_posts, update_ranking)


def run_stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream social posts and return the top ten hashtags for each day."""
    return replay(spark, data_dir, TRENDING_HASHTAGS_JOB).read(TAG_RANKING)
