"""Test failure recovery and idempotency of batch jobs."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.shop import (
    START,
    at,
    create_clean_df,
    create_df,
    hit,
    order,
    post,
    review,
    write_shop_tables,
    write_upload,
)
from tillworks.plans import refresh
from tillworks.plans.backfill import LIVE_ORDERS, adopt_live_orders, backfill_orders
from tillworks.plans.daily_sales import DAILY_SALES_JOB, daily_sales
from tillworks.plans.incremental_profiles import (
    CUSTOMER_TOTALS,
    INCREMENTAL_PROFILES_JOB,
    current_profiles,
)
from tillworks.plans.weblog_lake import WEBLOG_LAKE_JOB, WEBLOG_LAKE, lake_days
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS
from tillworks.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def uploads(tmp_path):
    return tmp_path / "new uploads"


def test_refresh_resumes_from_failed_stage(spark, tmp_path, uploads, monkeypatch):
    data_dir = write_shop_tables(
        tmp_path / "data", raw_weblogs=[hit()], raw_transactions=[order()]
    )
    for feed, make_record in {
        WEBLOGS: hit,
        TRANSACTIONS: order,
        REVIEWS: review,
        SOCIAL: post,
    }.items():
        write_upload(uploads, feed, "monday", [make_record()])
    output_dir = tmp_path / "output"

    def fail_after_partial_write(*_):
        spark.range(99).write.parquet(f"{output_dir}/profiles")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "profile_job", fail_after_partial_write)
        refresh.refresh_job(spark, data_dir, str(uploads), str(output_dir))
    with pytest.raises(RuntimeError, match="not finished"):
        refresh.describe_outputs(spark, str(output_dir))

    clean_files = set((output_dir / "clean").rglob("*.parquet"))
    refresh.refresh_job(spark, data_dir, str(uploads), str(output_dir))
    assert set((output_dir / "clean").rglob("*.parquet")) == clean_files
    resumed_outputs = refresh.describe_outputs(spark, str(output_dir)).collect()
    assert ("customer_360", 1, 20.0) in resumed_outputs

    refresh.refresh_job(spark, data_dir, str(uploads), str(output_dir))
    assert set((output_dir / "clean").rglob("*.parquet")).isdisjoint(clean_files)
    assert refresh.describe_outputs(spark, str(output_dir)).collect() == resumed_outputs

    monkeypatch.setattr(
        refresh, "store_clean_feeds", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        refresh.refresh_job(spark, data_dir, str(uploads), str(output_dir))
    with pytest.raises(RuntimeError, match="not finished"):
        refresh.describe_outputs(spark, str(output_dir))


def test_upload_is_applied_exactly_once_across_failure_and_rerun(
    store, tmp_path, uploads
):
    data_dir = write_shop_tables(
        tmp_path / "data", raw_transactions=[order(total_amount=0.003, category=None)]
    )
    for name in ("a[1].csv", "b.csv"):
        write_upload(
            uploads, TRANSACTIONS, name, [order(total_amount=0.001, category=None)]
        )
    merge_results = []

    def fail_after_second_merge(*args):
        merge_results.append(DAILY_SALES_JOB.merge(*args))
        if len(merge_results) == 2:
            raise InterruptedError

    DAILY_SALES_JOB.load_history(store, data_dir)
    with pytest.raises(InterruptedError):
        failing_job = replace(DAILY_SALES_JOB, merge=fail_after_second_merge)
        failing_job.apply_uploads(store, str(uploads), increments=2)
    DAILY_SALES_JOB.load_history(store, data_dir)
    assert [DAILY_SALES_JOB.apply_uploads(store, str(uploads)) for _ in range(2)] == [
        1,
        0,
    ]
    assert daily_sales(store).collect() == [(START.date(), None, 3, 0.01, "restated")]


def test_first_hit_creates_profile_with_history_and_writes_only_that_customer(
    store, tmp_path, uploads
):
    history = {"raw_weblogs": [hit(customer_id="other")], "raw_transactions": [order()]}
    INCREMENTAL_PROFILES_JOB.load_history(
        store, write_shop_tables(tmp_path / "data", **history)
    )
    write_upload(uploads, REVIEWS, "monday", [review()])
    INCREMENTAL_PROFILES_JOB.apply_uploads(store, str(uploads))
    assert [row.customer_id for row in current_profiles(store).collect()] == ["other"]

    write_upload(uploads, WEBLOGS, "tuesday", [hit()])
    write_upload(uploads, TRANSACTIONS, "tuesday", [order()])
    INCREMENTAL_PROFILES_JOB.apply_uploads(store, str(uploads))
    profile = current_profiles(store).filter("customer_id = 'C1'").first()
    assert (
        profile.total_orders,
        profile.categories_purchased,
        profile.total_reviews,
    ) == (2, 1, 1)
    latest_path = list(store.snapshot().locations(CUSTOMER_TOTALS).values())[-1]
    assert store.spark.read.parquet(latest_path).count() == 1


def test_late_hit_is_appended_to_its_date_partition_without_rewriting_files(
    store, tmp_path, uploads
):
    data_dir = write_shop_tables(
        tmp_path / "data", raw_weblogs=[hit(), hit(at(days=1))]
    )
    WEBLOG_LAKE_JOB.load_history(store, data_dir)
    original_files = set(store.read(WEBLOG_LAKE).inputFiles())
    write_upload(uploads, WEBLOGS, "late", [hit()])
    for _ in range(2):
        WEBLOG_LAKE_JOB.apply_uploads(store, str(uploads))
    (added_file,) = set(store.read(WEBLOG_LAKE).inputFiles()) ^ original_files
    assert f"hit_day={START.date()}" in added_file
    assert [tuple(row[1:3]) for row in sorted(lake_days(store).collect())] == [
        (1, 1),
        (1, 0),
    ]


def test_backfill_inserts_earliest_row_per_new_id_and_is_idempotent(spark, store):
    adopt_live_orders(
        store, create_df(spark, LIVE_ORDERS.types, [{"transaction_id": "stored"}])
    )
    incoming = [
        order(transaction_id="stored"),
        order(order_date=None, quantity=1),
        order(order_date=at(hours=1), quantity=2),
        order(category=None, quantity=3),
        order(quantity=5),
        order(quantity=4),
    ]
    inserted = backfill_orders(
        store, create_clean_df(spark, TRANSACTIONS, incoming)
    ).collect()
    assert [(row.quantity, row.ingested_at is not None) for row in inserted] == [
        (4, True)
    ]
    stored_rows = sorted(store.read(LIVE_ORDERS).collect())
    assert set(stored_rows[1][1:]) == {None}
    assert backfill_orders(
        store, create_clean_df(spark, TRANSACTIONS, incoming)
    ).isEmpty()
    assert sorted(store.read(LIVE_ORDERS).collect()) == stored_rows
