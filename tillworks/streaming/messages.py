"""Decode messages and validate them against the live table schemas.

Live data is stored as received: the batch cleaning rules do not apply, so a negative amount or a
rating of 9 is accepted. A message is rejected only if it violates its live table's schema. All
functions here support both streaming and static DataFrames.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct

from tillworks.functions.columns import with_column_no_pushdown
from tillworks.functions.json_records import (
    may_contain_non_string,
    struct_ddl,
    with_parsed_json_object,
)
from tillworks.functions.times import parse_timestamp
from tillworks.operators.keyed import first_per_key
from tillworks.schemas import Feed
from tillworks.sources.tables import MESSAGE_COLUMNS
from tillworks.sources.topics import ARRIVAL_ORDER


def filter_by_topics(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter messages to the topics of the given feeds."""
    return messages.filter(col("topic").isin([feed.name for feed in feeds]))


def decode(
    messages: DataFrame, feeds: Sequence[Feed], extras: Sequence[str] = ()
) -> DataFrame:
    """Parse each payload into typed fields, and add ``record_id`` and a rejection ``reason``.

    The reason is null or the first failed check: ``bad_json``, ``missing_field`` (an explicit
    null counts as present), ``bad_time``, ``bad_value`` (wrong JSON type or 32-bit integer
    overflow), ``too_long`` or ``null_key``. All topics are decoded in one pass, and fields outside
    a topic's schema are null. ``extras`` are optional fields to pass through as variants.
    """
    fields = {n: t for feed in feeds for n, t in feed.message_fields.items()}
    record_schema = struct_ddl(
        {**fields, "timestamp": "string", **dict.fromkeys(extras, "variant")}
    )
    parsed = with_parsed_json_object(
        messages, "record", "payload", record_schema
    ).selectExpr(
        *MESSAGE_COLUMNS,
        "record IS NULL AS unparsed",
        *[_feed_field_sql(name, feeds) for name in fields],
        *[f"record.`{name}`" for name in extras],
    )

    # A null may mean a missing field or a type mismatch, and "7" may be coerced from the number 7.
    # Reparse only messages with such ambiguous values, using variants to preserve the JSON types.
    string_fields = [name for name, sql_type in fields.items() if sql_type == "string"]
    needs_reparse = _case_by_topic(feeds, _any_null_sql) | may_contain_non_string(
        string_fields
    )
    variant_schema = struct_ddl(dict.fromkeys(fields, "variant"))
    record_id = _case_by_topic(feeds, lambda feed: feed.id_column)
    typed = with_parsed_json_object(
        parsed, "sent", "payload", variant_schema, only_if=needs_reparse
    ).withColumns({"timestamp": parse_timestamp("timestamp"), "record_id": record_id})
    return with_column_no_pushdown(
        typed, "reason", _case_by_topic(feeds, _rejection_reason_sql)
    ).drop("unparsed", "sent")


def accepted(
    messages: DataFrame, feeds: Sequence[Feed], extras: Sequence[str] = ()
) -> DataFrame:
    """Return the feeds' decoded messages that pass validation, including duplicates."""
    decoded = decode(filter_by_topics(messages, feeds), feeds, extras)
    return decoded.filter(isnull("reason")).drop("reason", "payload")


def build_live_rows(messages: DataFrame, feed: Feed) -> DataFrame:
    """Build live-table rows from a static DataFrame of accepted messages, keeping the first per key."""
    candidates = filter_by_topics(messages, [feed]).select(
        *feed.message_fields, *ARRIVAL_ORDER
    )
    deduplicated = first_per_key(candidates, feed.live.key, struct(*ARRIVAL_ORDER))
    return deduplicated.withColumnRenamed("arrived_at", "ingested_at").select(
        *feed.live.columns
    )


def _feed_field_sql(name: str, feeds: Sequence[Feed]) -> str:
    topics = ", ".join(
        f"'{feed.name}'" for feed in feeds if name in feed.message_fields
    )
    return f"IF(topic IN ({topics}), record.`{name}`, NULL) AS `{name}`"


def _case_by_topic(feeds: Sequence[Feed], build_sql: Callable[[Feed], str]) -> Column:
    cases = " ".join(f"WHEN '{feed.name}' THEN {build_sql(feed)}" for feed in feeds)
    return expr(f"CASE topic {cases} END")


def _any_of_sql(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(conditions) + ")"


def _any_null_sql(feed: Feed) -> str:
    return _any_of_sql(f"`{name}` IS NULL" for name in feed.message_fields)


def _rejection_reason_sql(feed: Feed) -> str:
    """Build the rejection reason SQL from the typed fields and, if present, the ``sent`` variants.

    A field is null in ``sent`` if it is missing or contains an object with duplicate keys.
    """
    fields = feed.message_fields
    has_unparsed_field = "sent IS NOT NULL AND " + _any_of_sql(
        f"sent.`{name}` IS NULL" for name in fields
    )
    missing_fields = f"array_except(array({', '.join(map(repr, fields))}), json_object_keys(payload))"
    string_variants = ", ".join(
        f"sent.`{name}`" for name, t in fields.items() if t == "string"
    )
    failed_casts = ", ".join(
        f"nvl2(`{n}`, NULL, sent.`{n}`)" for n, t in fields.items() if t != "string"
    )
    too_long = _any_of_sql(
        f"length(`{name}`) > {limit}" for name, limit in feed.live.max_lengths.items()
    )
    return f"""CASE
        WHEN unparsed THEN 'bad_json'
        WHEN {has_unparsed_field} AND size({missing_fields}) > 0 THEN 'missing_field'
        WHEN `timestamp` IS NULL THEN 'bad_time'
        WHEN {has_unparsed_field} OR sent IS NOT NULL AND (
            exists(array({string_variants}), v -> schema_of_variant(v) NOT IN ('STRING', 'VOID'))
            OR exists(array({failed_casts}), v -> v IS NOT NULL AND NOT is_variant_null(v))
        ) THEN 'bad_value'
        WHEN {too_long} THEN 'too_long'
        WHEN record_id IS NULL THEN 'null_key'
    END"""
