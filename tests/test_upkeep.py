"""Tests for table maintenance jobs: star schema loads, archive replay and purges."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.shop import (
    START,
    at,
    hit,
    make_message,
    order,
    payload,
    post,
    review,
    write_shop_tables,
)
from tillworks.plans.archive_replay import replay_archive
from tillworks.plans.cleaning import (
    read_all_clean_history,
    read_clean,
    write_clean_history,
)
from tillworks.plans.profiles import customer_profiles
from tillworks.plans.retention import LIVE, PROFILES, CustomerTables, purge_inactive
from tillworks.schemas import SOCIAL, TRANSACTIONS, WEBLOGS
from tillworks.sources.tables import stored_transactions
from tillworks.streaming.archive import archive_log


def test_replay_idempotently_inserts_first_valid_record_per_missing_event(
    spark, tmp_path
):
    records = [
        (TRANSACTIONS, order(total_amount=99.0)),
        (TRANSACTIONS, order(transaction_id="T2", total_amount=-1.0)),
        (TRANSACTIONS, order(transaction_id="T2", total_amount=2.0, status=None)),
        (TRANSACTIONS, order(transaction_id="T2", total_amount=3.0)),
        (WEBLOGS, hit(customer_id=" C1 ")),
        (WEBLOGS, hit(at(days=1))),
        (SOCIAL, post(hashtags=["#a"])),
        (SOCIAL, post(post_id=None)),
    ]
    messages = [
        make_message(feed.name, n, payload(feed, record))
        for n, (feed, record) in enumerate(records)
    ]
    data_dir = write_shop_tables(
        tmp_path,
        raw_transactions=[order()] * 2,
        raw_weblogs=[hit()],
        topic_messages=messages,
    )
    clean_dir = write_clean_history(
        spark, data_dir, list(read_all_clean_history(spark, data_dir))
    )
    lake_dir = archive_log(spark, data_dir)
    day = START.date()
    assert sorted(replay_archive(spark, lake_dir, clean_dir).collect()) == [
        ("social", day, 0, 1, 1),
        ("transactions", day, 2, 1, 1),
        ("weblogs", day, 1, 0, 1),
        ("weblogs", day + timedelta(1), 0, 1, 1),
    ]
    assert not any(
        row.rows_added for row in replay_archive(spark, lake_dir, clean_dir).collect()
    )
    added = (
        read_clean(spark, clean_dir, TRANSACTIONS)
        .filter("transaction_id = 'T2'")
        .first()
    )
    assert (added.total_amount, added.status, added.order_date) == (
        2.0,
        "unknown",
        START,
    )
    assert read_clean(spark, clean_dir, SOCIAL).first().hashtags == ["#a"]


def test_interrupted_purge_completes_on_retry_and_omits_purged_customers(
    spark, tmp_path, monkeypatch
):
    stale_time = at(microseconds=-1)
    live_orders = [
        order(transaction_id=f"T{number}", customer_id=customer, timestamp=time)
        for number, customer, time in (
            (1, " gone ", stale_time),
            (2, None, stale_time),
            (3, "C1 ", START),
        )
    ]
    data_dir = write_shop_tables(
        tmp_path / "data",
        raw_weblogs=[
            hit(stale_time),
            hit(stale_time),
            *[hit(stale_time, customer_id="gone")] * 2,
        ],
        raw_reviews=[review(customer_id="gone", review_date="soon")],
        stored_transactions=live_orders,
    )
    clean_dfs = read_all_clean_history(spark, data_dir)
    clean_dir = write_clean_history(spark, data_dir, list(clean_dfs))
    tables = CustomerTables(clean_dir, f"{tmp_path}/output", f"{tmp_path}/live")
    tables.write(PROFILES, customer_profiles(clean_dfs))
    tables.write(LIVE, stored_transactions(spark, data_dir))
    with pytest.raises(ValueError, match="folder of their own"):
        purge_inactive(spark, tables, START, str(tmp_path))

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("tillworks.plans.retention._audit", None)
        purge_inactive(spark, tables, START, f"{tmp_path}/purged")
    audit = purge_inactive(spark, tables, START, f"{tmp_path}/purged").collect()
    assert {row[0]: row[1:] for row in audit} == {
        "clean_weblogs": (4, 2, 1, 2),
        "clean_transactions": (0, 0, 0, 0),
        "clean_reviews": (1, 1, 1, 0),
        "clean_social": (0, 0, 0, 0),
        PROFILES: (2, 1, 1, 1),
        LIVE: (3, 1, 1, 2),
    }
    files = Path(tmp_path / "purged").rglob("*.parquet")
    assert not any(
        "gone" in repr(pq.ParquetFile(path).read().to_pylist()) for path in files
    )
    assert (
        Counter(row.customer_id for row in tables.read(spark)[LIVE].collect())[" gone "]
        == 1
    )
