"""Backfill of the live order table from the batch feed."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.functions.columns import nulls_last_sort_key
from tillworks.functions.times import timestamp_literal
from tillworks.operators.keyed import anti_join, first_per_key
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import TRANSACTIONS
from tillworks.sources.store import Store
from tillworks.sources.tables import stored_transactions
from tillworks.sources.workspace import new_workspace_path
from tillworks.streaming.ingest import record_external_write

log = logging.getLogger(__name__)

LIVE_ORDERS = TRANSACTIONS.live


def adopt_live_orders(store: Store, orders_df: DataFrame) -> DataFrame:
    """Import an existing live order table into a store and return the newly inserted rows."""
    with store.change() as txn:
        record_external_write(txn)
        new_orders_df = anti_join(orders_df, txn.read(LIVE_ORDERS), LIVE_ORDERS.key)
        return txn.append(LIVE_ORDERS, new_orders_df)


def backfill_orders(store: Store, orders_df: DataFrame) -> DataFrame:
    """Insert one row for each order ID that is not already stored, and return the inserted rows.

    Deduplication keeps the earliest row per ID and breaks ties on the remaining columns, so the
    result never depends on partitioning. ``ingested_at`` is set to the load time in UTC.
    """
    fields = TRANSACTIONS.message_fields
    incoming_df = orders_df.withColumnRenamed("order_date", "timestamp").select(*fields)
    tie_breakers = [
        name for name in fields if name not in ("timestamp", *LIVE_ORDERS.key)
    ]
    deduplicated_df = first_per_key(
        incoming_df, LIVE_ORDERS.key, nulls_last_sort_key("timestamp", *tie_breakers)
    )
    now = timestamp_literal(datetime.now(timezone.utc).replace(tzinfo=None))
    with store.change() as txn:
        record_external_write(txn)
        new_orders_df = deduplicated_df.join(
            txn.read(LIVE_ORDERS), list(LIVE_ORDERS.key), "left_anti"
        )
        inserted_df = txn.append(
            LIVE_ORDERS, new_orders_df.withColumn("ingested_at", now)
        )
    log.info("%d orders backfilled", txn.rows_written[LIVE_ORDERS.name])
    return inserted_df


def run_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored live orders and label each row with its origin."""
    store = Store(spark, new_workspace_path(spark, "backfill"))
    existing_df = adopt_live_orders(store, stored_transactions(spark, data_dir))
    inserted_df = backfill_orders(
        store, read_clean_history(spark, data_dir, TRANSACTIONS)
    )
    return (
        existing_df.withColumn("origin", lit("stored"))
        .unionByName(inserted_df.withColumn("origin", lit("inserted")))
        .drop("ingested_at")
    )
