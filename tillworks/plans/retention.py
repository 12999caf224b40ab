"""Enforce data retention by writing new copies of the tables without inactive customers.

The purged tables are written to a new directory with no version history and validated there. The
source tables are not modified, so an interrupted run cannot lose data. The library never deletes
caller-supplied directories: their owner must delete them once readers have migrated.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    trim,
    zeroifnull,
)

from tillworks.functions.times import timestamp_literal
from tillworks.operators.cleaning import event_time
from tillworks.operators.keyed import union_by_name
from tillworks.operators.skew import salted_join
from tillworks.plans.backfill import LIVE_ORDERS, adopt_live_orders
from tillworks.plans.cleaning import read_clean, read_clean_by_file, store_clean_feeds
from tillworks.plans.profiles import customer_profiles, read_profiles
from tillworks.schemas import FEEDS
from tillworks.session import map_concurrently
from tillworks.sources.folders import Folder
from tillworks.sources.store import Store
from tillworks.sources.tables import (
    read_raw_feed,
    read_parquet,
    stored_transactions,
    write_parquet,
)
from tillworks.sources.workspace import (
    materialize,
    new_workspace_path,
    temporary_folder,
    temporary_steps,
)

PROFILES = "customer_360"
LIVE = "stored_transactions"

_COUNT_COLUMNS = ("rows_before", "rows_erased", "customers_erased", "rows_after")
AUDIT_COLUMNS = {"dataset": "string"} | dict.fromkeys(_COUNT_COLUMNS, "bigint")

_FEEDS_BY_CLEAN_TABLE = {f"clean_{feed.name}": feed for feed in FEEDS}


@dataclass(frozen=True)
class CustomerTables:
    """Storage locations of the four cleaned feeds, the profiles and the live order table."""

    clean_dir: str
    output_dir: str
    store_dir: str

    @classmethod
    def under(cls, base_dir: str) -> "CustomerTables":
        return cls(f"{base_dir}/clean", f"{base_dir}/output", f"{base_dir}/live")

    def folders(self) -> list[str]:
        """Return every directory containing data for any version of these tables."""
        live_dir = f"{self.store_dir}/{LIVE_ORDERS.name}"
        return [self.clean_dir, f"{self.output_dir}/profiles", live_dir]

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            **{
                name: read_clean_by_file(spark, self.clean_dir, f)
                for name, f in _FEEDS_BY_CLEAN_TABLE.items()
            },
            PROFILES: read_profiles(spark, self.output_dir),
            LIVE: Store(spark, self.store_dir).read(LIVE_ORDERS),
        }

    def write(self, dataset: str, rows: DataFrame) -> None:
        """Write one of the tables. The write is idempotent."""
        if dataset == LIVE:
            adopt_live_orders(Store(rows.sparkSession, self.store_dir), rows)
        elif dataset == PROFILES:
            write_parquet(rows, f"{self.output_dir}/profiles")
        else:
            write_parquet(
                rows, f"{self.clean_dir}/{_FEEDS_BY_CLEAN_TABLE[dataset].name}"
            )


def purge_inactive(
    spark: SparkSession, source: CustomerTables, cutoff: datetime, target_dir: str
) -> DataFrame:
    """Write the tables to ``target_dir``, excluding customers with no activity since the cutoff.

    Rows with a null customer ID are retained. The returned audit contains no customer IDs and is
    written last. If it already exists, the purge is complete and is not run again.
    """
    target = CustomerTables.under(target_dir)
    audit_dir = f"{target_dir}/audit"
    uri_sets = [
        {Folder(spark, path).uri for path in tables.folders()}
        for tables in (source, target)
    ]
    if set.intersection(*uri_sets):
        raise ValueError("The purged tables need a folder of their own")
    if not Folder(spark, audit_dir).has("_SUCCESS"):
        # The purged customer IDs are personal data too, so delete them with the temporary results.
        with temporary_steps(spark):
            source_dfs = source.read(spark)
            counts_before = materialize(_count_customer_rows(source_dfs, cutoff))
            inactive_customers = materialize(
                counts_before.groupBy("customer")
                .agg((~bool_or("is_recent")).alias("erased"))
                .filter("erased AND customer IS NOT NULL")
            )

            def purge_table(dataset: str) -> None:
                df = source_dfs[dataset].withColumn("customer", trim("customer_id"))
                retained = salted_join(
                    df, inactive_customers, ["customer"], "left"
                ).filter(isnull("erased"))
                target.write(dataset, retained.select(*source_dfs[dataset].columns))

            map_concurrently(spark, purge_table, source_dfs)
            counts_after = _count_customer_rows(target.read(spark), cutoff)
            write_parquet(
                _audit(counts_before, counts_after, inactive_customers), audit_dir
            )
    return read_parquet(spark, audit_dir, AUDIT_COLUMNS)


def run_purge_inactive_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Write the six tables, purge them, delete the pre-purge copies and return the audit."""
    with temporary_folder(spark) as temp_dir:
        tables = CustomerTables.under(temp_dir)
        store_clean_feeds(
            spark, lambda feed: read_raw_feed(spark, data_dir, feed), tables.clean_dir
        )
        clean_dfs = {feed: read_clean(spark, tables.clean_dir, feed) for feed in FEEDS}
        tables.write(PROFILES, customer_profiles(clean_dfs))
        tables.write(LIVE, stored_transactions(spark, data_dir))
        return purge_inactive(
            spark, tables, cutoff, new_workspace_path(spark, "purged")
        )


def _count_customer_rows(tables: dict[str, DataFrame], cutoff: datetime) -> DataFrame:
    """Count rows per dataset and customer; ``is_recent`` flags activity at or after the cutoff."""

    def get_event_time(dataset: str) -> Column:
        if dataset in _FEEDS_BY_CLEAN_TABLE:
            return event_time(_FEEDS_BY_CLEAN_TABLE[dataset])
        return col("timestamp") if dataset == LIVE else lit(None)

    return union_by_name(
        df.groupBy(
            lit(name).alias("dataset"), trim("customer_id").alias("customer")
        ).agg(
            count("*").alias("rows"),
            (count_if(get_event_time(name) >= timestamp_literal(cutoff)) > 0).alias(
                "is_recent"
            ),
        )
        for name, df in tables.items()
    )


def _audit(
    before: DataFrame, after: DataFrame, inactive_customers: DataFrame
) -> DataFrame:
    """Reconcile per-customer row counts and return the audit counts for each table.

    Raise ``RuntimeError`` if an inactive customer still has rows or any other count changed.
    """
    combined = union_by_name(
        [
            before.withColumnRenamed("rows", "had"),
            after.withColumnRenamed("rows", "has"),
        ]
    )
    customer_counts = materialize(
        combined.groupBy("dataset", "customer")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in ("had", "has")])
        .join(inactive_customers, "customer", "left")
    )
    if not customer_counts.filter("has != IF(erased, 0, had)").isEmpty():
        raise RuntimeError("The purged tables lack kept rows or still hold erased ones")
    datasets = before.sparkSession.range(1).select(
        explode(lit([*_FEEDS_BY_CLEAN_TABLE, PROFILES, LIVE]))
    )
    agg_exprs = ("sum(had)", "sum(IF(erased, had, 0))", "count(erased)", "sum(has)")
    return (
        union_by_name([customer_counts, datasets.toDF("dataset")])
        .groupBy("dataset")
        .agg(
            *[
                zeroifnull(F.expr(expr)).alias(name)
                for name, expr in zip(_COUNT_COLUMNS, agg_exprs)
            ]
        )
    )
