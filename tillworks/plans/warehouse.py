"""The warehouse: nine typed catalog tables and the validated load of the five mart exports."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, when

from tillworks.functions.columns import any_of
from tillworks.operators.constraints import row_checks, count_violations
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_all_clean_history
from tillworks.plans.marts import MARTS
from tillworks.plans.profiles import customer_profiles
from tillworks.schemas import DIM_CUSTOMERS, FEEDS, MART_TABLES, Table, to_ddl
from tillworks.session import map_concurrently
from tillworks.sources.exports import export_columns, read_export, write_export
from tillworks.sources.folders import Folder
from tillworks.sources.store import VERSION_COLUMN, Store
from tillworks.sources.tables import empty_dataframe
from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)

_MALFORMED = "malformed_line"


class LoadResult(NamedTuple):
    """The outcome of loading one export. ``causes`` maps each rule to its violation count."""

    table_name: str
    offered_rows: int
    bad_rows: int
    causes: dict[str, int]

    @property
    def loaded(self) -> bool:
        return self.bad_rows == 0


class Warehouse:
    """A catalog database whose tables can be queried with plain SQL."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = Folder(spark, location).uri

    def create_tables(self) -> None:
        """Create the database, mart tables and live tables if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.location)}"
        )
        for table in MART_TABLES:
            self._create(table)
        for feed in FEEDS:
            self._create(feed.live, f"PARTITIONED BY ({VERSION_COLUMN} string)")

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns of a warehouse table."""
        return self.spark.table(self._name(table)).select(*table.columns)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against this database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.sql(f"USE `{self.database}`")
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def load(self, table: Table, export_path: str, replace: bool = False) -> LoadResult:
        """Append an export to its table, or leave the table unchanged if any row is invalid.

        With ``replace``, a valid export overwrites the table, as in a full refresh.
        """
        df = read_export(
            self.spark, export_path, export_columns(table), _MALFORMED
        ).persist()
        try:
            existing_df = (
                empty_dataframe(self.spark, table.types)
                if replace
                else self.read(table)
            )
            result = check_load(df, existing_df, table)
            if result.loaded:
                typed_cols = [
                    col(name).cast(sql_type) for name, sql_type in table.types.items()
                ]
                df.select(*typed_cols).write.insertInto(
                    self._name(table), overwrite=replace
                )
                log.info("%s: %d rows loaded", table.name, result.offered_rows)
            else:
                log.warning("%s: load refused, %s", table.name, result.causes)
            return result
        finally:
            df.unpersist()

    def attach_live_tables(self, store: Store) -> None:
        """Sync the live tables' partitions with the consumer's latest committed snapshot."""
        snapshot = store.snapshot()
        for feed in FEEDS:
            name = self._name(feed.live)
            locations = snapshot.locations(feed.live)
            partitions = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            registered_versions = {row.partition.split("=")[1] for row in partitions}
            for version in registered_versions - locations.keys():
                self.spark.sql(
                    f"ALTER TABLE {name} DROP PARTITION ({VERSION_COLUMN}='{version}')"
                )
            for version in locations.keys() - registered_versions:
                location = _quote_literal(Folder(self.spark, locations[version]).uri)
                partition_clause = (
                    f"PARTITION ({VERSION_COLUMN}='{version}') LOCATION {location}"
                )
                self.spark.sql(f"ALTER TABLE {name} ADD {partition_clause}")

    def _create(self, table: Table, partition_clause: str = "") -> None:
        # An explicit location makes the table external, so the catalog never deletes its files.
        table_path = f"{self.location}/{table.name}"
        Folder(self.spark, table_path).create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({to_ddl(table.columns)})"
            f" USING parquet {partition_clause} LOCATION {_quote_literal(table_path)}"
        )

    def _name(self, table: Table) -> str:
        return f"`{self.database}`.{table.name}"


def check_load(
    incoming_df: DataFrame, existing_df: DataFrame, table: Table
) -> LoadResult:
    """Count incoming rows that are malformed, violate a constraint or have a duplicate key."""
    (key,) = table.key
    checks = {
        f"{name} {rule}": failed
        for (name, rule), failed in row_checks(incoming_df, table).items()
    }
    checks["malformed line"] = isnotnull(_MALFORMED)
    counts_df = incoming_df.groupBy(key).agg(
        F.count("*").alias("offered"),
        count_if(any_of(checks.values())).alias("flawed"),
        *[count_if(failed).alias(cause) for cause, failed in checks.items()],
    )
    counts_df = counts_df.join(
        existing_df.select(key, lit(True).alias("taken")), key, "left"
    )
    dups = when(isnotnull(key), col("offered") - 1)
    conflicts = when(col("taken"), col("offered"))
    causes = {cause: col(cause) for cause in checks}
    causes |= {f"{key} repeated_key": dups, f"{key} already_stored": conflicts}
    total_rows, invalid_rows, *counts = counts_df.agg(
        F.sum("offered"),
        F.sum(greatest("flawed", dups, conflicts)),
        *map(F.sum, causes.values()),
    ).first()
    violation_counts = {cause: count for cause, count in zip(causes, counts) if count}
    return LoadResult(table.name, total_rows or 0, invalid_rows or 0, violation_counts)


def load_job(
    warehouse: Warehouse, output_dir: str, replace: bool = False
) -> list[LoadResult]:
    """Load the five exports in ``output_dir/exports``. A rejected load does not stop the others."""
    warehouse.create_tables()

    def load_table(table: Table) -> LoadResult:
        return warehouse.load(table, f"{output_dir}/exports/{table.name}", replace)

    return map_concurrently(warehouse.spark, load_table, MART_TABLES)


def run_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles and marts, load them into a new warehouse and report on each load."""
    output_dir = new_workspace_path(spark, "warehouse")
    map_concurrently(
        spark,
        lambda mart: write_export(mart.rows, f"{output_dir}/exports/{mart.table.name}"),
        _mart_datasets(spark, data_dir),
    )
    warehouse = Warehouse(spark, f"shop_{uuid.uuid4().hex}", f"{output_dir}/tables")
    return union_by_name(
        warehouse.read(table).agg(
            lit(result.table_name).alias("table_name"),
            lit(result.offered_rows).cast("bigint").alias("offered_rows"),
            lit(result.bad_rows).cast("bigint").alias("bad_rows"),
            lit(result.loaded).alias("loaded"),
            F.count("*").alias("stored_rows"),
        )
        for table, result in zip(MART_TABLES, load_job(warehouse, output_dir))
    )


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the marts and clean feeds against the warehouse constraints without loading them."""
    feed_datasets = [
        _Dataset(f"clean_{feed.name}", df, feed.live)
        for feed, df in read_all_clean_history(spark, data_dir).items()
    ]
    return union_by_name(
        count_violations(df, table).select(lit(name).alias("dataset"), "*")
        for name, df, table in [*_mart_datasets(spark, data_dir), *feed_datasets]
    )


class _Dataset(NamedTuple):
    name: str
    rows: DataFrame
    table: Table


def _mart_datasets(spark: SparkSession, data_dir: str) -> list[_Dataset]:
    clean_dfs = read_all_clean_history(spark, data_dir)
    marts = [
        _Dataset(mart.name, mart.rows(clean_dfs.get), mart.table) for mart in MARTS
    ]
    return [
        _Dataset("customer_360", customer_profiles(clean_dfs), DIM_CUSTOMERS),
        *marts,
    ]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
