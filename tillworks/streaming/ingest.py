"""Ingest message topics into insert-only live tables and a quarantine table.

Only the first accepted message for each key is stored. Keys are tracked in Spark's state store,
so micro-batches need no table scans and their cost does not grow over time. After an external
write or a lost checkpoint, the state is seeded once with the stored keys on the next start.
Invalid messages are quarantined with a rejection reason and do not fail the stream.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from tillworks.operators.keyed import anti_join, union_by_name
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed, Table
from tillworks.session import map_concurrently
from tillworks.sources.folders import Folder
from tillworks.sources.store import Transaction, Store
from tillworks.sources.topics import ARRIVAL_ORDER
from tillworks.streaming.messages import decode, filter_by_topics
from tillworks.streaming.replay import replay
from tillworks.streaming.runner import LiveJob
from tillworks.streaming.state import deduplicate_by_arrival

log = logging.getLogger(__name__)

QUARANTINE = Table(
    "quarantine",
    {
        "topic": "string",
        "partition_no": "bigint",
        "offset_no": "bigint",
        "reason": "string",
        "payload": "string",
    },
)


class IngestJob(LiveJob):
    """A streaming job that seeds its deduplication state with the keys already in the live tables."""

    def writer(self, messages: DataFrame, store: Store) -> DataStreamWriter:
        decoded = decode(filter_by_topics(messages, self.feeds), self.feeds)
        return super().writer(
            union_by_name([decoded, _read_seed_keys(store, self.feeds)]), store
        )


def create_ingest_job(feeds: Sequence[Feed] = FEEDS) -> IngestJob:
    """Create the job that ingests the given feeds into their live tables."""

    def count_by_topic(entry_type: str) -> Column:
        count_exprs = [
            f"'{feed.name}', sum(IF(entry = '{entry_type}' AND topic = '{feed.name}', messages, 0))"
            for feed in feeds
        ]
        return expr(f"map({', '.join(count_exprs)})")

    metrics = {name: count_by_topic(name) for name in ("accepted", "rejected")}
    metrics["seeded"] = expr("max(IF(entry = 'seeded', int(name), 0))")
    return IngestJob(
        tuple(feeds), partial(_build_ingest_entries, feeds=feeds), store_batch, metrics
    )


def record_external_write(change: Transaction) -> None:
    """Record that a transaction adds live-table keys that are missing from the consumer's state."""
    change.notes["outside_writes"] = change.notes.get("outside_writes", 0) + 1


def store_batch(
    change: Transaction,
    entries: DataFrame,
    accepted: Mapping[str, int],
    rejected: Mapping[str, int],
    seeded: int,
) -> None:
    """Route a micro-batch to the live tables and the quarantine, and update the per-topic counts.

    Rows are anti-joined against the live tables only between an external write and the next start.
    """
    change.notes["seeded"] = max(seeded, change.notes.get("seeded", 0))
    is_state_stale = change.notes["seeded"] < change.notes.get("outside_writes", 0)

    def get_new_records(feed: Feed) -> DataFrame:
        records = (
            filter_by_topics(entries, [feed])
            .filter("entry = 'record'")
            .select(*feed.live.columns)
        )
        return (
            anti_join(records, change.read(feed.live), feed.live.key)
            if is_state_stale
            else records
        )

    inserts = {
        feed.live: get_new_records(feed) for feed in FEEDS if accepted.get(feed.name)
    }
    if any(rejected.values()):
        inserts[QUARANTINE] = entries.filter("entry = 'reject'").hint("rebalance")
    map_concurrently(
        change.spark, lambda insert: change.append(*insert), inserts.items()
    )

    for name, counts in (("accepted", accepted), ("rejected", rejected)):
        change.notes[name] = dict(Counter(change.notes.get(name)) + Counter(counts))
        log.info("%s so far: %s", name, change.notes[name])


def compute_ingest_totals(store: Store) -> DataFrame:
    """Return received, accepted (including duplicates), rejected and stored counts per topic."""
    snapshot = store.snapshot()

    def compute_feed_totals(feed: Feed) -> DataFrame:
        accepted, rejected = (
            lit(snapshot.notes.get(name, {}).get(feed.name, 0)).cast("bigint")
            for name in ("accepted", "rejected")
        )
        return snapshot.read(feed.live).agg(
            lit(feed.name).alias("topic"),
            (accepted + rejected).alias("received"),
            accepted.alias("accepted"),
            rejected.alias("rejected"),
            count("*").alias("stored_rows"),
        )

    return union_by_name(map(compute_feed_totals, FEEDS))


def replay_live_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Replay the full message log through the ingest job and return the feed's live table."""
    return replay(spark, data_dir, create_ingest_job([feed])).read(feed.live)


def run_ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four topics into their live tables, and report the totals per topic."""
    return compute_ingest_totals(replay(spark, data_dir, create_ingest_job()))


def run_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into their live table, keeping the first message per order id."""
    return replay_live_table(spark, data_dir, TRANSACTIONS)


def run_ingest_weblogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream web hits into their live table, keeping the first hit per session."""
    return replay_live_table(spark, data_dir, WEBLOGS)


def run_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into their live table, keeping the first message per review id."""
    return replay_live_table(spark, data_dir, REVIEWS)


def run_ingest_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream social posts into their live table, keeping the first message per post id."""
    return replay_live_table(spark, data_dir, SOCIAL)


def run_ingest_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and summarize the four live tables, deduplicating in state without table lookups."""
    snapshot = replay(spark, data_dir, create_ingest_job()).snapshot()
    return union_by_name(
        snapshot.read(feed.live).agg(
            lit(feed.name).alias("topic"),
            count("*").alias("stored_rows"),
            count_distinct("customer_id").alias("customers"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for feed in FEEDS
    )


def _read_seed_keys(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Stream the stored keys as ``topic, record_id, seed_no`` when the state needs seeding.

    The seed files are stored in the checkpoint directory, so losing it also triggers reseeding.
    """
    snapshot = store.snapshot()
    path = f"{store.root}/checkpoint/stored-keys"
    folder = Folder(store.spark, path)
    seed_no = snapshot.notes.get("outside_writes", 0)
    if not folder.has(f"ready/{seed_no}"):
        staging_dir = f"draft-{uuid.uuid4().hex}"
        for name in (staging_dir, "ready"):
            Folder(store.spark, f"{path}/{name}").create()
        for feed in (feed for feed in feeds if snapshot.locations(feed.live)):
            columns = (lit(feed.name), feed.id_column, lit(seed_no))
            keys = (
                snapshot.read(feed.live)
                .select(*columns)
                .toDF("topic", "record_id", "seed_no")
            )
            keys.write.parquet(f"{path}/{staging_dir}/{feed.name}")
        folder.move(staging_dir, f"ready/{seed_no}")
    reader = store.spark.readStream.schema(
        "topic string, record_id string, seed_no int"
    )
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        f"{path}/ready"
    )


def _build_ingest_entries(decoded: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Build a micro-batch's new ``record`` rows, ``reject`` rows and ``messages`` counts.

    Each message is expanded into a data row and a per-batch counter row for a single aggregation,
    so it is parsed only once and duplicates are still counted. Seed keys have a null arrival
    time, so they sort before any message with the same key.
    """
    fields = sorted({name for feed in feeds for name in feed.message_fields})
    detail_columns = [
        *fields,
        "arrived_at AS ingested_at",
        "partition_no",
        "offset_no",
        "reason",
    ]
    stack_expr = f"""stack(
        2,
        nvl2(reason, 'reject', 'record'),
        nvl2(reason, concat_ws(':', partition_no, offset_no), record_id),
        struct({", ".join(detail_columns)}, nvl2(reason, payload, NULL) AS payload),
        nvl2(seed_no, 'seeded', nvl2(reason, 'rejected', 'accepted')),
        string(coalesce(seed_no, unix_micros(current_timestamp()))),
        NULL
    ) AS (entry, name, details)"""
    # The state key's nullability must not depend on which of the two sources has rows in a batch.
    entries = decoded.fillna("", ["topic"]).selectExpr(
        "topic", *ARRIVAL_ORDER, stack_expr
    )
    deduplicated = deduplicate_by_arrival(
        entries, ["topic", "entry", "name"], ["details"], messages=count("*")
    )
    return deduplicated.select(
        "topic", "entry", "name", "messages", "details.*"
    ).filter("entry != 'record' OR ingested_at IS NOT NULL")
