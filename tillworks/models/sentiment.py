"""Sentiment classification (negative, neutral or positive) for reviews and social posts.

Both models are bag-of-words naive Bayes classifiers. They need no lexicon, so they are
language-agnostic, and training takes a single pass to count words.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.columns import distinct_lowercase, first_matching_label
from tillworks.functions.text import distinct_words
from tillworks.functions.times import parse_timestamp, timestamp_literal
from tillworks.models.training import DEFAULT_CUTOFF
from tillworks.operators.skew import salted_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import REVIEWS, SOCIAL
from tillworks.sources.workspace import materialize, materialize_with_metrics

SENTIMENTS = ("negative", "neutral", "positive")


def classify(train_df: DataFrame, scoring_df: DataFrame, label_col: str) -> DataFrame:
    """Train on ``train_df`` and return ``scoring_df`` with ``words`` replaced by ``predicted``.

    The model is a DataFrame with one row per word, so the vocabulary size is unbounded, and texts
    are scored by joining to it. A text with no known words gets the majority class.
    """
    has_label = {name: col(label_col) == name for name in SENTIMENTS}
    class_counts = train_df.agg(
        *[count_if(has_label[name]).alias(name) for name in SENTIMENTS]
    ).first()
    classes = [name for name in SENTIMENTS if class_counts[name]] or ["neutral"]
    word_counts, word_totals = materialize_with_metrics(
        train_df.select(label_col, explode("words").alias("word"))
        .groupBy("word")
        .agg(*[(count_if(has_label[name]) + 1).alias(name) for name in classes]),
        **{name: coalesce(F.sum(name), lit(1)) for name in classes},
    )
    passthrough_cols = [name for name in scoring_df.columns if name != "words"]
    indexed_df = materialize(
        scoring_df.withColumn("text_no", monotonically_increasing_id())
    )
    tokens = indexed_df.select("text_no", explode("words").alias("word"))
    log_likelihoods = (
        salted_join(tokens, word_counts, ["word"])
        .groupBy("text_no")
        .agg(
            *[F.sum(log(col(name) / word_totals[name])).alias(name) for name in classes]
        )
    )
    log_posteriors = [
        struct(
            zeroifnull(name) + math.log(class_counts[name] + 1), lit(name).alias("name")
        )
        for name in classes
    ]
    prediction = array_max(array(*log_posteriors))["name"].alias("predicted")
    return indexed_df.join(log_likelihoods, "text_no", "left").select(
        *passthrough_cols, prediction
    )


def predict_review_polarity(
    reviews: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on pre-cutoff reviews labelled by rating, and predict later reviews' polarity."""
    polarity_rules = {"negative": col("rating") < 3, "neutral": col("rating") == 3}
    texts = reviews.select(
        "review_id",
        first_matching_label(polarity_rules, "positive").alias("polarity"),
        distinct_words("review_text").alias("words"),
        (parse_timestamp("review_date") < timestamp_literal(cutoff)).alias("is_older"),
    )
    predictions = classify(
        texts.filter("is_older"), texts.filter("NOT is_older"), "polarity"
    )
    return predictions.select("review_id", "polarity", "predicted")


def predict_post_sentiment(
    posts: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled pre-cutoff posts, score all other posts, and impute missing labels."""
    label = when(col("sentiment").isin(*SENTIMENTS), col("sentiment"))
    tags = coalesce(distinct_lowercase("hashtags"), array())
    is_training = label.isNotNull() & (
        parse_timestamp("posted_at") < timestamp_literal(cutoff)
    )
    texts = posts.select(
        "post_id",
        label.alias("label"),
        concat(distinct_words("content"), tags).alias("words"),
        is_training.eqNullSafe(True).alias("teaches"),
    )
    predictions = classify(
        texts.filter("teaches"), texts.filter("NOT teaches"), "label"
    )
    final_sentiment = coalesce("label", "predicted").alias("final_sentiment")
    return predictions.select("post_id", "label", "predicted", final_sentiment)


def run_review_polarity_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a polarity model using star ratings as labels, and score the newer reviews."""
    return predict_review_polarity(read_clean_history(spark, data_dir, REVIEWS), cutoff)


def run_post_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a sentiment model on labelled posts, and impute missing or invalid labels."""
    return predict_post_sentiment(read_clean_history(spark, data_dir, SOCIAL), cutoff)
