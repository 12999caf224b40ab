import uuid

import pytest

from tests.shop import create_clean_df, order
from tillworks.plans.backfill import backfill_orders
from tillworks.plans.warehouse import Warehouse
from tillworks.schemas import DIM_TRAFFIC_BY_DEVICE, TRANSACTIONS
from tillworks.sources import store
from tillworks.sources.store import Store


@pytest.fixture
def warehouse(spark, tmp_path):
    instance = Warehouse(
        spark, f"shop_{uuid.uuid4().hex}", f"{tmp_path}/the shop's tables"
    )
    instance.create_tables()
    return instance


def load(warehouse, tmp_path, *files, replace=False):
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    for index, lines in enumerate(files):
        (folder / f"{index}.csv").write_text(
            "\n".join(["a,b,c", *lines]) + "\n", encoding="utf-8"
        )
    return warehouse.load(DIM_TRAFFIC_BY_DEVICE, str(folder), replace)


def stored(warehouse):
    return sorted(map(tuple, warehouse.read(DIM_TRAFFIC_BY_DEVICE).collect()))


def test_loads_all_files_by_column_position_and_create_tables_is_idempotent(
    warehouse, tmp_path
):
    result = load(warehouse, tmp_path, ['"",2147483647,0.1'], ["😀" * 20 + ",,"])
    assert (result.offered_rows, result.loaded) == (2, True)
    warehouse.create_tables()
    assert stored(warehouse) == [("", 2**31 - 1, 0.1), ("😀" * 20, None, None)]
    assert warehouse.sql("SHOW TABLES").count() == 9


def test_rejects_entire_load_with_invalid_rows_and_reports_causes(warehouse, tmp_path):
    load(warehouse, tmp_path, ["taken,1,1.0"])
    # Synthetic lines that each violate one validation rule.
    invalid_lines = [
        ",1,1.0",
        "x" * 21 + ",1,1.0",
        "big,2147483648,1.0",
        "taken,2,2.0",
        "fine,3,3.0",
        "odd,two,1",
    ]
    result = load(warehouse, tmp_path, ["fine,1,1.0", *invalid_lines])
    assert (result.offered_rows, result.bad_rows, result.loaded) == (7, 6, False)
    assert result.causes == {
        "device null_key": 1,
        "device too_long": 1,
        "total_sessions out_of_range": 1,
        "device already_stored": 1,
        "device repeated_key": 1,
        "malformed line": 1,
    }
    assert stored(warehouse) == [("taken", 1, 1.0)]


def test_load_rejects_existing_keys_and_appends_new_keys(warehouse, tmp_path):
    outcomes = [
        load(warehouse, tmp_path, [line]).loaded for line in ("a,1,1", "a,1,1", "b,2,2")
    ]
    assert outcomes == [True, False, True]
    assert stored(warehouse) == [("a", 1, 1.0), ("b", 2, 2.0)]


def test_replace_overwrites_table_only_if_export_is_valid(warehouse, tmp_path):
    load(warehouse, tmp_path, ["a,1,1", "b,2,2"])
    assert not load(warehouse, tmp_path, ["a,3,3", "a,4,4"], replace=True).loaded
    assert stored(warehouse) == [("a", 1, 1.0), ("b", 2, 2.0)]
    assert load(warehouse, tmp_path, ["a,3,3"], replace=True).loaded
    assert stored(warehouse) == [("a", 3, 3.0)]


def test_sql_reads_committed_live_rows_before_and_after_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    live_store = Store(spark, f"{tmp_path}/live")
    for count in (1, 2, 3):
        backfill_orders(
            live_store,
            create_clean_df(spark, TRANSACTIONS, [order(transaction_id=f"T{count}")]),
        )
        warehouse.attach_live_tables(live_store)
        assert warehouse.sql("SELECT * FROM live_transactions").count() == count
