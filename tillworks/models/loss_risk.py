"""Predict the probability of cancellation or refund from features known at order time."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, log1p, nanvl, when

from tillworks.functions.times import timestamp_literal
from tillworks.models.training import DEFAULT_CUTOFF, predict_probability
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import COMPLETED, LOST_STATUSES, TRANSACTIONS

# Categorical features are hashed to keep the model size fixed and handle unseen values.
_CATEGORICAL_COLUMNS = ["payment_method", "category"]
_NUM_HASHED_FEATURES = 2**12


def predict_loss_risk(
    orders: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on pre-cutoff orders with a final status, and score orders at or after the cutoff."""
    status = col("status")
    numeric_features = {
        "discount_steps": _clip("discount_pct", 0.0, 0.5) * 10,
        "log_amount": log1p(_clip("total_amount", 0.0, 1e9)),
    }
    features = orders.withColumns(numeric_features).select(
        "transaction_id",
        "order_date",
        when(status.isin(*LOST_STATUSES), True)
        .when(status == COMPLETED, False)
        .alias("lost"),
        *_CATEGORICAL_COLUMNS,
        *numeric_features,
    )
    is_before_cutoff = col("order_date") < timestamp_literal(cutoff)
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, *numeric_features],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    training = features.filter(is_before_cutoff).dropna(subset="lost")
    scored = predict_probability(
        training, features.filter(~is_before_cutoff), hasher, "lost", "risk"
    )
    return scored.select("transaction_id", "lost", "risk")


def run_order_loss_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which orders placed at or after the cutoff will be cancelled or refunded."""
    return predict_loss_risk(read_clean_history(spark, data_dir, TRANSACTIONS), cutoff)


def _clip(col_name: str, low: float, high: float) -> Column:
    """Clip a column to ``[low, high]`` so data entry errors cannot dominate. Null and NaN become ``low``."""
    return least(greatest(nanvl(col_name, lit(low)), lit(low)), lit(high))
