"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    lit,
    log1p,
    map_from_arrays,
    sqrt,
    stddev_pop,
    zeroifnull,
)

from tillworks.plans.cleaning import read_all_clean_history
from tillworks.plans.profiles import customer_profiles
from tillworks.sources.workspace import materialize_with_metrics

NUM_SEGMENTS = 5
FEATURES = (
    "total_sessions",
    "total_orders",
    "total_spent",
    "total_reviews",
    "total_posts",
)

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_SPREAD = 1e-12


def segment_customers(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's segment and their distance from its centroid.

    The features are heavy-tailed, so each is transformed with ``ln(1 + x)`` and then standardised.
    """
    log_features, metrics = materialize_with_metrics(
        profiles.select(
            "customer_id", *[log1p(zeroifnull(f)).alias(f) for f in FEATURES]
        ),
        means=array(*map(avg, FEATURES)),
        spreads=array(*[zeroifnull(stddev_pop(name)) for name in FEATURES]),
    )
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, metrics["means"], metrics["spreads"])
        if stddev > _MIN_SPREAD
    ]
    if not scaled_cols:
        return log_features.select(
            "customer_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    features_df = log_features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.005, seed=0
    )
    assignments = k_means.fit(features_df).transform(features_df)
    centroids = dict(
        assignments.groupBy("segment").agg(array(*map(avg, scaled_cols))).collect()
    )
    centroid = map_from_arrays(lit(list(centroids)), lit(list(centroids.values())))[
        F.col("segment")
    ]
    squared_distance = sum(
        (col - centroid[index]) ** 2 for index, col in enumerate(scaled_cols)
    )
    return assignments.select(
        "customer_id", "segment", sqrt(squared_distance).alias("distance")
    )


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five segments to the customer profiles and assign every customer to one."""
    return segment_customers(customer_profiles(read_all_clean_history(spark, data_dir)))
