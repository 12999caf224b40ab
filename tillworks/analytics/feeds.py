"""Data quality monitoring for feeds: column profiling and drift detection on new uploads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    min_by,
    nanvl,
    struct,
    trim,
    try_divide,
)

from tillworks.operators.cleaning import clean
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_all_clean_history, unpack_uploads
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed
from tillworks.sources.tables import read_raw_feed
from tillworks.sources.uploads import read_uploads
from tillworks.sources.workspace import materialize

# Columns whose value distribution should stay stable across uploads.
DRIFT_COLUMNS = {
    WEBLOGS: ("page", "method", "status_code", "device", "browser", "country"),
    TRANSACTIONS: (
        "category",
        "quantity",
        "payment_method",
        "status",
        "shipping_country",
    ),
    REVIEWS: ("rating", "verified_purchase", "language"),
    SOCIAL: ("platform", "sentiment", "country"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, using a single scan that shuffles only aggregates.

    ``blank_rows`` counts non-null empty values: empty or space-only strings, empty arrays and NaN.
    ``lowest`` and ``highest`` are the min and max of a number, or of a string's or array's length.
    """
    stats = [_column_stats(name, sql_type) for name, sql_type in df.dtypes]
    return df.agg(array(*stats).alias("figures")).select(inline("figures"))


def compute_label_drift(
    history_dfs: Mapping[Feed, DataFrame], upload_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Measure distribution drift between history and uploads for each monitored column.

    ``distance`` is the total variation distance between the two distributions, from 0 to 1, or
    null if either side is empty. ``new_values`` counts values absent from the history, and
    ``most_shifted`` is the value whose share changed most. Null is treated as a distinct value.
    """
    values_df = union_by_name(
        _unpivot_labels(df, feed).withColumn("is_new", lit(is_new))
        for is_new, feed_dfs in ((False, history_dfs), (True, upload_dfs))
        for feed, df in feed_dfs.items()
    )
    key_cols = ["feed", "column_name"]
    counts_df = materialize(
        values_df.groupBy(*key_cols, "value").agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("now")
        )
    )
    # Safe to broadcast: one row per monitored column, regardless of data volume.
    totals_df = counts_df.groupBy(*key_cols).agg(
        F.sum("before").alias("history_rows"), F.sum("now").alias("uploaded_rows")
    )
    # Compare shares over a common denominator so that differences and ties stay exact.
    abs_diff = F.abs(
        _multiply_counts("now", "history_rows")
        - _multiply_counts("before", "uploaded_rows")
    )
    max_total_diff = 2.0 * col("history_rows") * col("uploaded_rows")
    return (
        counts_df.join(broadcast(totals_df), key_cols)
        .groupBy(*totals_df.columns)
        .agg(
            count_if(col("before") == 0).alias("new_values"),
            try_divide(F.sum(abs_diff).cast("double"), max_total_diff).alias(
                "distance"
            ),
            min_by("value", struct(-abs_diff, "value")).alias("most_shifted"),
        )
    )


def run_feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks and range of every raw column, to help define validation rules."""
    return union_by_name(
        profile_columns(read_raw_feed(spark, data_dir, feed)).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    )


def run_upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clean uploads with the history to detect upstream changes before a refresh."""
    upload_dir = unpack_uploads(spark, data_dir)
    upload_dfs = {
        feed: clean(read_uploads(spark, upload_dir, feed), feed) for feed in FEEDS
    }
    return compute_label_drift(read_all_clean_history(spark, data_dir), upload_dfs)


def _column_stats(name: str, sql_type: str) -> Column:
    value = col(name)
    if sql_type == "string":
        measure = length(value)
        is_blank = trim(value) == ""
    elif sql_type.startswith("array"):
        measure = array_size(value)
        is_blank = array_size(value) == 0
    elif sql_type in ("int", "bigint", "double"):
        measure = nanvl(value, lit(None))
        is_blank = isnan(value)
    else:
        measure, is_blank = lit(None), lit(False)
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_rows"),
        count_if(is_blank).alias("blank_rows"),
        F.min(measure.cast("double")).alias("lowest"),
        F.max(measure.cast("double")).alias("highest"),
    )


def _unpivot_labels(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot the monitored columns into ``feed, column_name, value`` rows."""
    labels_df = df.select(*[col(name).cast("string") for name in DRIFT_COLUMNS[feed]])
    return labels_df.unpivot([], None, "column_name", "value").withColumn(
        "feed", lit(feed.name)
    )


def _multiply_counts(left_col: str, right_col: str) -> Column:
    """Multiply two row counts as decimals to avoid 64-bit overflow."""
    return col(left_col).cast("decimal(18,0)") * col(right_col).cast("decimal(18,0)")
