"""Parquet tables with one atomic multi-table commit per micro-batch or upload.

Plain Parquet has no transactions, but an incremental job must update several tables and record
its progress atomically. Each transaction therefore writes to new directories, then commits a
journal record listing the directories of every table. Readers use the latest record and never
see uncommitted data; a job that fails before committing simply reruns the step. A store
supports one writer at a time and never modifies or deletes existing files.
"""

import itertools
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, rank

from tillworks.functions.times import day_number
from tillworks.operators.keyed import semi_join, union_by_name
from tillworks.schemas import Table, to_ddl
from tillworks.sources.folders import Folder, Journal
from tillworks.sources.tables import RowCounter, empty_dataframe

# Compact this many directories of one generation into one of the next. This keeps the directory
# count low for a long-running stream while rewriting each row only a few times.
FOLDERS_PER_MERGE = 16

VERSION_COLUMN = "stored_as"
DAY_COLUMN = "day_no"

Days = Collection[int] | None


def affected_days(rows: DataFrame, *time_cols: Column | str) -> list[int]:
    """Collect the distinct day numbers in ``time_cols``. The date range bounds the result size."""
    days_df = (
        rows.select(explode(array(*map(day_number, time_cols)))).dropna().distinct()
    )
    return [row[0] for row in days_df.collect()]


class Snapshot:
    """A point-in-time view of a store's tables, with the job's progress metadata in ``notes``."""

    def __init__(self, spark: SparkSession, root: str, record: dict):
        self.spark = spark
        self.root = root
        self.notes: dict = record.get("notes", {})
        self._tables: dict[str, list[dict]] = record.get("tables", {})

    def read(self, table: Table, days: Days = None) -> DataFrame:
        """Read a table, optionally limited to ``days``, excluding rows superseded by an upsert."""
        return self._current(table, self._folders(table), days=days)

    def lookup(self, table: Table, keys_df: DataFrame, days: Days = None) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, using null-safe equality."""
        return self._current(table, self._folders(table), keys_df, days)

    def locations(self, table: Table) -> dict[str, str]:
        """Return the table's directory paths keyed by version."""
        versions = [folder["version"] for folder in self._folders(table)]
        return {version: self._path(table, version) for version in versions}

    def _folders(self, table: Table) -> list[dict]:
        return self._tables.setdefault(table.name, [])

    def _path(self, table: Table, version: str) -> str:
        return f"{self.root}/{table.name}/{VERSION_COLUMN}={version}"

    def _current(
        self,
        table: Table,
        folders: list[dict],
        keys_df: DataFrame | None = None,
        days: Days = None,
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, table.types)
        partition_types = {VERSION_COLUMN: "string"} | (
            {DAY_COLUMN: "int"} if table.by_day else {}
        )
        df = (
            self.spark.read.schema(to_ddl(table.types | partition_types))
            .option("basePath", f"{self.root}/{table.name}")
            .parquet(*[self._path(table, folder["version"]) for folder in folders])
        )
        if days is not None:
            df = df.filter(col(DAY_COLUMN).isin(list(days)))
        if keys_df is not None:
            df = semi_join(df, keys_df, table.key)
        if any(folder["supersedes"] for folder in folders[1:]):
            version_window = Window.partitionBy(*table.key).orderBy(
                desc(VERSION_COLUMN)
            )
            df = df.withColumn("_age", rank().over(version_window)).filter("_age = 1")
        return df.select(*table.columns)


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which others see only after the commit.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, record: dict, number: int):
        super().__init__(spark, root, record)
        self.number = number
        self.rows_written: dict[str, int] = {}
        self._writes = itertools.count()

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored."""
        return self._add(table, rows, supersedes=False)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows, superseding all earlier rows with the same key; return them as stored."""
        return self._add(table, rows, supersedes=True)

    def accumulate(
        self, table: Table, rows: DataFrame, days: Days = None, **aggregates: Callable
    ) -> DataFrame:
        """Sum new rows with the matching stored rows by key, then upsert and return the totals.

        ``aggregates`` overrides the aggregate function per column, e.g. ``last_seen=F.max``.
        """
        value_cols = [name for name in table.columns if name not in table.key]
        agg_exprs = [
            aggregates.get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        combined_df = union_by_name([self.lookup(table, rows, days), rows])
        return self.upsert(table, combined_df.groupBy(*table.key).agg(*agg_exprs))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        self._folders(table).clear()
        return self.append(table, rows)

    def record(self) -> dict:
        """Return the journal record that commits this transaction."""
        return {"notes": self.notes, "tables": self._tables}

    def _add(self, table: Table, rows: DataFrame, supersedes: bool) -> DataFrame:
        folder, row_count = self._write(table, rows, supersedes, generation=0)
        self.rows_written[table.name] = self.rows_written.get(table.name, 0) + row_count
        if not row_count:
            return empty_dataframe(self.spark, table.types)
        self._folders(table).append(folder)
        if not table.partition_by:
            self._merge_newest_folders(table)
        return self._current(table, [folder])

    def _merge_newest_folders(self, table: Table) -> None:
        folders = self._folders(table)
        while len(folders) >= FOLDERS_PER_MERGE:
            candidates = folders[-FOLDERS_PER_MERGE:]
            if candidates[0]["generation"] != candidates[-1]["generation"]:
                return
            compacted, _ = self._write(
                table,
                self._current(table, candidates).hint("rebalance"),
                supersedes=any(folder["supersedes"] for folder in candidates),
                generation=candidates[0]["generation"] + 1,
            )
            folders[-FOLDERS_PER_MERGE:] = [compacted]

    def _write(
        self, table: Table, rows: DataFrame, supersedes: bool, generation: int
    ) -> tuple[dict, int]:
        # Versions sort in write order; the random suffix avoids collisions with failed attempts.
        version = f"{self.number:010d}-{next(self._writes):06d}-{uuid.uuid4().hex[:8]}"
        cast_exprs = [
            f"CAST(`{name}` AS {t}) AS `{name}`" for name, t in table.types.items()
        ]
        rows = rows.selectExpr(*cast_exprs)
        partition_cols = table.partition_by
        if table.by_day:
            with_day_df = rows.withColumn(DAY_COLUMN, day_number(table.by_day))
            rows = with_day_df.hint("rebalance", DAY_COLUMN)
            partition_cols = [DAY_COLUMN]
        counter = RowCounter(rows)
        counter.rows.write.partitionBy(*partition_cols).parquet(
            self._path(table, version)
        )
        folder = {
            "version": version,
            "supersedes": supersedes,
            "generation": generation,
        }
        return folder, counter.count


class Store:
    """The transactional tables of one incremental job, stored under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._journal = Journal(spark, f"{root}/journal")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self.spark, self.root, self._journal.newest()[1])

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of a table. Safe to call while a job is writing."""
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List directories left unreferenced by compaction, overwrites or failed attempts.

        The store never deletes them itself. They are safe to delete once all readers of earlier
        snapshots have finished. Directories of an in-progress transaction are excluded.
        """
        seq_no, record = self._journal.newest()
        used = {
            part["version"]
            for parts in record.get("tables", {}).values()
            for part in parts
        }
        paths = Folder(self.spark, self.root).find(f"*/{VERSION_COLUMN}=*")
        versions = {path: path.rpartition("=")[2] for path in paths}
        return [
            p
            for p, v in versions.items()
            if v not in used and int(v.split("-")[0]) <= seq_no
        ]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically on exit, unless the block raises."""
        seq_no, record = self._journal.newest()
        transaction = Transaction(self.spark, self.root, record, seq_no + 1)
        yield transaction
        self._journal.add(transaction.number, transaction.record())
