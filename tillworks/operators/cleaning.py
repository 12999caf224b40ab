"""Data quality rules for validating and cleaning raw feeds.

Cleaning drops rows that fail a rule and normalises a few columns. It never deduplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, trim

from tillworks.functions.columns import (
    all_of,
    first_matching_label,
    with_column_no_pushdown,
)
from tillworks.functions.times import parse_timestamp
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed


def present(value: Column) -> Column:
    """Check that the value is not null. Empty strings pass."""
    return value.isNotNull()


def positive(value: Column) -> Column:
    """Check that the value is positive and not NaN, which Spark orders above every number."""
    return value.isNotNull() & (value > 0) & ~isnan(value)


def star_rating(value: Column) -> Column:
    """Check that the value is a rating from 1 to 5."""
    return value.isNotNull() & value.between(1, 5)


# Validation rules per feed. Order matters: the audit reports the first rule that a row fails.
RULES: dict[Feed, dict[str, Callable[[Column], Column]]] = {
    WEBLOGS: {
        "customer_id": present,
        "timestamp": present,
        "page": present,
        "status_code": present,
        "response_time_ms": positive,
    },
    TRANSACTIONS: {
        "transaction_id": present,
        "customer_id": present,
        "total_amount": positive,
        "quantity": positive,
    },
    REVIEWS: {
        "review_id": present,
        "customer_id": present,
        "rating": star_rating,
        "review_text": present,
    },
    SOCIAL: {
        "post_id": present,
        "customer_id": present,
        "platform": present,
        "content": present,
    },
}

UNKNOWN_STATUS = "unknown"


def clean_columns(feed: Feed) -> dict[str, str]:
    """Return the schema of a cleaned feed. Only the web log's ``timestamp`` changes type."""
    return {
        **feed.columns,
        **({"timestamp": "timestamp_ntz"} if feed is WEBLOGS else {}),
    }


def clean(raw_df: DataFrame, feed: Feed, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows of a raw feed, with ``customer_id`` trimmed.

    Web log rows with an unparseable timestamp are kept with a null timestamp, and a null order
    status defaults to ``unknown``. ``extra_cols`` are additional columns to pass through.
    """
    transforms = {"customer_id": trim("customer_id")}
    if feed is WEBLOGS:
        transforms["timestamp"] = parse_timestamp("timestamp")
    if feed is TRANSACTIONS:
        transforms["status"] = coalesce("status", lit(UNKNOWN_STATUS))
    is_valid = all_of(rule(col(name)) for name, rule in RULES[feed].items())
    return (
        raw_df.select(*feed.columns, *extra_cols)
        .filter(is_valid)
        .withColumns(transforms)
    )


def audit(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a raw feed's rows by outcome: ``kept``, or the first column that fails its rule."""
    failures = {name: ~rule(col(name)) for name, rule in RULES[feed].items()}
    outcomes = raw_df.groupBy(
        lit(feed.name).alias("feed"),
        first_matching_label(failures, "kept").alias("outcome"),
    )
    return outcomes.agg(count("*").alias("row_count"))


def with_feed_totals(audit_df: DataFrame) -> DataFrame:
    """Add each feed's total row count, ``raw_rows``, to the small :func:`audit` output."""
    return audit_df.withColumn(
        "raw_rows", F.sum("row_count").over(Window.partitionBy("feed"))
    )


def event_time(feed: Feed) -> Column:
    """Return a cleaned row's event timestamp, or null if it is missing or unparseable."""
    time_col = col(feed.time_column)
    return (
        parse_timestamp(time_col)
        if clean_columns(feed)[feed.time_column] == "string"
        else time_col
    )


def with_event_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``event_time`` to a cleaned feed and drop rows where it is null."""
    return with_column_no_pushdown(df, "event_time", event_time(feed)).filter(
        "event_time IS NOT NULL"
    )
