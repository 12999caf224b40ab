from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.shop import create_df
from tillworks.schemas import Table
from tillworks.sources import store as store_module
from tillworks.sources.folders import Journal
from tillworks.sources.store import Store
from tillworks.sources.workspace import materialize, new_workspace_path, temporary_steps

TOTALS_TABLE = Table("totals", {"key": "string", "value": "bigint"}, key=("key",))
LOG_TABLE = Table("log", TOTALS_TABLE.columns)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def rows(store, *pairs):
    return create_df(
        store.spark,
        TOTALS_TABLE.columns,
        [dict(zip(TOTALS_TABLE.columns, pair)) for pair in pairs],
    )


def content(source, table):
    return sorted(map(tuple, source.read(table).collect()), key=repr)


def test_transaction_is_visible_to_readers_only_after_commit(store):
    with store.change() as txn:
        txn.append(LOG_TABLE, rows(store, ("a", 1)))
        txn.upsert(TOTALS_TABLE, rows(store, ("a", 1)))
        assert content(txn, LOG_TABLE) == [("a", 1)]
        assert content(store, LOG_TABLE) == content(store, TOTALS_TABLE) == []
    assert content(store, LOG_TABLE) == content(store, TOTALS_TABLE) == [("a", 1)]


def test_failed_transaction_is_rolled_back(store):
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.append(LOG_TABLE, rows(store, ("lost", 1)))
        txn.notes["done"] = True
        raise InterruptedError
    with store.change() as txn:
        txn.append(LOG_TABLE, rows(store, ("kept", 1)))
    assert (content(store, LOG_TABLE), store.snapshot().notes) == ([("kept", 1)], {})


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.append(LOG_TABLE, rows(store, ("slow", 1)))
        with Store(store.spark, store.root).change() as fast_txn:
            fast_txn.append(LOG_TABLE, rows(store, ("fast", 1)))
    assert content(store, LOG_TABLE) == [("fast", 1)]


def test_upsert_replaces_all_rows_for_matching_keys_only(store):
    with store.change() as txn:
        txn.upsert(TOTALS_TABLE, rows(store, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
        txn.upsert(TOTALS_TABLE, rows(store, ("a", 5), (None, 6)))
    assert content(store, TOTALS_TABLE) == [("a", 5), ("b", 3), (None, 6)]


def test_compaction_limits_folder_count_and_preserves_data(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    for i in range(1, 6):
        with store.change() as txn:
            txn.append(LOG_TABLE, rows(store, ("same", 1)))
            txn.accumulate(TOTALS_TABLE, rows(store, (None, 1), (str(i % 2), i)))
    assert content(store, LOG_TABLE) == [("same", 1)] * 5
    assert content(store, TOTALS_TABLE) == [("0", 6), ("1", 9), (None, 5)]
    assert (
        len(store.snapshot().locations(LOG_TABLE))
        == len(store.snapshot().locations(TOTALS_TABLE))
        == 2
    )


def test_upsert_after_compaction_takes_precedence(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    descending_uuids = (SimpleNamespace(hex=str(i)) for i in range(99, 9, -1))
    monkeypatch.setattr(
        store_module, "uuid", SimpleNamespace(uuid4=lambda: next(descending_uuids))
    )
    with store.change() as txn:
        for value in (1, 2, 3):
            txn.upsert(TOTALS_TABLE, rows(store, ("a", value)))
    assert content(store, TOTALS_TABLE) == [("a", 3)]


def test_only_unreferenced_folders_are_listed_as_unused(store):
    assert store.unused_folders() == []
    with store.change() as txn:
        txn.append(LOG_TABLE, rows(store, ("replaced", 1)))
    (replaced_path,) = store.snapshot().locations(LOG_TABLE).values()
    with store.change() as txn:
        txn.replace(LOG_TABLE, rows(store, ("current", 2)))
        assert store.unused_folders() == []
    assert store.unused_folders() == [f"file:{replaced_path}"]


def test_filtered_read_prunes_partitions(store):
    daily_table = Table(
        "daily", {**LOG_TABLE.columns, "day": "date"}, partition_by=("day",)
    )
    for day in (date(2025, 3, 1), None):
        with store.change() as txn:
            txn.append(daily_table, rows(store, ("a", 1)).withColumn("day", lit(day)))
    for path in Path(store.root).rglob("day=2025-03-01/*.parquet"):
        path.write_text("made-up damage that would fail any read of this file")
    assert store.read(daily_table).filter("day IS NULL").collect() == [("a", 1, None)]


def test_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).newest() == (0, {})
    for version in range(1, 20):
        Journal(spark, str(tmp_path)).add(version, {"at": version})
        assert Journal(spark, str(tmp_path)).newest() == (version, {"at": version})


def test_temporary_steps_cleans_up_only_its_own_folders(spark):
    retained_df = materialize(spark.range(3))
    with temporary_steps(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in temp_files
    )
    assert retained_df.count() == 3


def test_workspace_path_is_under_shared_checkpoint_dir(spark):
    assert new_workspace_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(SimpleNamespace(conf={}, sparkContext=context), "test")
