"""Predict the probability that a buyer orders again within two weeks."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from tillworks.functions.times import day_of
from tillworks.models.training import DEFAULT_CUTOFF, predict_probability
from tillworks.operators.cleaning import with_event_time
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_all_clean_history
from tillworks.schemas import FEEDS, TRANSACTIONS, Feed
from tillworks.sources.workspace import materialize

HORIZON_DAYS = 14
LOOK_BACK_DAYS = (7, 28)


def predict_repeat_propensity(
    clean_feeds: Mapping[Feed, DataFrame], cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score every customer who ordered before the cutoff date, alongside the actual outcome.

    The model is trained on a snapshot from one horizon earlier, so all training labels are
    known by the cutoff. ``bought_again`` is returned for evaluation only.
    """
    events = union_by_name(
        with_event_time(df, feed).select(
            "customer_id",
            lit(feed.name).alias("feed"),
            datediff(lit(cutoff.date()), day_of("event_time")).alias("days_before"),
        )
        for feed, df in clean_feeds.items()
    )
    daily_counts = materialize(events.groupBy(*events.columns).count())
    training = materialize(_build_buyer_features(daily_counts, HORIZON_DAYS))
    scoring = _build_buyer_features(daily_counts, 0)
    output_cols = ["customer_id", "prior_orders", "bought_again"]
    assembler = VectorAssembler(
        inputCols=scoring.drop(*output_cols).columns, outputCol="features"
    )
    scored = predict_probability(
        training, scoring, assembler, "bought_again", "probability"
    )
    return scored.select(*output_cols, "probability")


def run_repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which buyers will order again, so those likely to churn can be targeted for retention."""
    return predict_repeat_propensity(read_all_clean_history(spark, data_dir), cutoff)


def _build_buyer_features(daily_counts: DataFrame, offset_days: int) -> DataFrame:
    """Build each buyer's features and repeat-purchase label as of ``offset_days`` before the cutoff."""
    age_days = col("days_before") - offset_days
    is_order = col("feed") == TRANSACTIONS.name
    is_prior_order = is_order & (age_days > 0)
    active_days = [
        log1p(
            count_if((col("feed") == feed.name) & age_days.between(1, window_days))
        ).alias(f"{feed.name}_days_in_{window_days}")
        for feed in FEEDS
        for window_days in LOOK_BACK_DAYS
    ]
    features = daily_counts.groupBy("customer_id").agg(
        F.sum(when(is_prior_order, col("count"))).alias("prior_orders"),
        bool_or(is_order & age_days.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
        log(F.min(when(is_prior_order, age_days))).alias("days_since_order"),
        *active_days,
    )
    return features.dropna(subset="prior_orders")
