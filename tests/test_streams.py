"""Tests for streaming jobs under failures, restarts, redelivery and late data."""

import os
import shutil
import time
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows
from tests.shop import (
    START,
    EdgeCaseDataGenerator,
    at,
    create_clean_df,
    create_df,
    hit,
    make_message,
    order,
    payload,
    post,
    write_shop_tables,
    write_upload,
)
from tillworks.plans.backfill import backfill_orders
from tillworks.plans.cleaning import read_clean
from tillworks.plans.refresh import refresh_job
from tillworks.registry import LIVE_JOBS, STORED_RESULTS
from tillworks.schemas import FEEDS, SOCIAL, TRANSACTIONS, WEBLOGS
from tillworks.sources.folders import Folder
from tillworks.sources.store import Store
from tillworks.sources.tables import MESSAGE_COLUMNS
from tillworks.sources.topics import FolderTopics
from tillworks.streaming import (
    archive,
    checkouts,
    dedup,
    hashtags,
    ingest,
    orders,
    traffic,
)
from tillworks.streaming.landing import create_cleaning_writer
from tillworks.streaming.live_reports import live_category_revenue
from tillworks.streaming.messages import accepted, build_live_rows
from tillworks.streaming.replay import BATCH_SIZE_SETTING, replay_job, replay_log
from tillworks.streaming.runner import catch_up, start
from tillworks.streaming.subscription import skip_backlog


class FakeBroker:
    """A file-backed broker that assigns sequential offsets to messages."""

    def __init__(self, spark, path):
        self.topics = FolderTopics(spark, path)
        self.sent = 0

    def send(self, feed, *records, arrived=START):
        payloads = [payload(feed, r) if isinstance(r, dict) else r for r in records]
        rows = [
            make_message(feed.name, self.sent + n, text, arrived)
            for n, text in enumerate(payloads)
        ]
        self.sent += len(rows)
        self.topics.deliver(
            create_df(self.topics.spark, MESSAGE_COLUMNS, rows[::-1]).coalesce(1)
        )

    def run(self, job, store):
        catch_up(store.spark, job.writer(self.topics.stream(), store))


class CrashingStore(Store):
    """A store that simulates a crash just before or just after a commit."""

    def __init__(self, store, moment):
        super().__init__(store.spark, store.root)
        self.moment = moment

    @contextmanager
    def change(self):
        with super().change() as change:
            yield change
            if self.moment == "before commit":
                raise InterruptedError
        raise InterruptedError


@pytest.fixture
def broker(spark, tmp_path):
    return FakeBroker(spark, f"{tmp_path}/topics")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


def content(store, table, *columns):
    return sorted(map(tuple, store.read(table).select(*columns).collect()))


@contextmanager
def unreadable(store, folders):
    """Temporarily corrupt the existing Parquet files in matching folders so that reads fail."""
    files = {
        path: path.read_bytes()
        for path in Path(store.root).glob(f"{folders}/**/*.parquet")
    }
    assert files
    for path in files:
        path.write_text("made-up damage")
    yield
    for path, original in files.items():
        path.write_bytes(original)


def run_with_crash_and_restart(broker, job, store, moment):
    with pytest.raises(StreamingQueryException):
        broker.run(job, CrashingStore(store, moment))
    broker.run(job, store)


@pytest.mark.parametrize("moment", ["before commit", "after commit"])
def test_ingest_stores_and_counts_exactly_once_after_crash(broker, store, moment):
    job = ingest.create_ingest_job([TRANSACTIONS, SOCIAL])
    # The truncated payload is synthetic test data.
    broker.send(TRANSACTIONS, order(status="pending"), '{"cut', order())
    broker.send(SOCIAL, post())
    run_with_crash_and_restart(broker, job, store, moment)
    broker.send(TRANSACTIONS, order(), order(transaction_id="T2"))
    broker.run(job, store)

    statuses = content(store, TRANSACTIONS.live, "transaction_id", "status")
    assert statuses == [("T1", "pending"), ("T2", "completed")]
    assert content(store, ingest.QUARANTINE, "offset_no", "reason") == [(1, "bad_json")]
    totals = {
        row.topic: tuple(row[1:])
        for row in ingest.compute_ingest_totals(store).collect()
    }
    assert (totals["transactions"], totals["social"]) == ((5, 4, 1, 2), (1, 1, 0, 1))


@pytest.mark.parametrize("moment", ["before commit", "after commit"])
def test_streaming_state_and_store_stay_consistent_after_crash(broker, store, moment):
    broker.send(TRANSACTIONS, order(), order(total_amount=99.0), arrived=at(hours=2))
    run_with_crash_and_restart(broker, orders.HOURLY_REVENUE_JOB, store, moment)
    broker.send(
        TRANSACTIONS,
        order(),
        order(transaction_id="late"),
        arrived=at(hours=2, seconds=1),
    )
    broker.run(orders.HOURLY_REVENUE_JOB, store)
    assert orders.hourly_revenue(store).collect() == [
        (START.replace(minute=0), "Games", 1, 1, 10.0)
    ]
    assert content(store, orders.LATE_ORDERS, "transaction_id") == [("late",)]


def test_skips_batch_with_only_unsubscribed_topics(broker, store):
    for feed, record in ((WEBLOGS, hit()), (SOCIAL, post())):
        broker.send(feed, record)
        broker.run(ingest.create_ingest_job([SOCIAL]), store)
    assert content(store, SOCIAL.live, "post_id") == [("O1",)]
    assert store.read(WEBLOGS.live).isEmpty()


def test_streaming_ingest_matches_batch_result(spark):
    messages_df = create_df(
        spark, MESSAGE_COLUMNS, EdgeCaseDataGenerator(seed=4).messages(100)
    )
    store = replay_job(messages_df, ingest.create_ingest_job())
    for feed in FEEDS:
        expected_df = build_live_rows(accepted(messages_df, [feed]), feed)
        assert_same_rows(store.read(feed.live).toArrow(), expected_df.toArrow())


def test_backfilled_keys_are_loaded_once_without_per_batch_table_scans(
    spark, broker, store
):
    job = ingest.create_ingest_job([TRANSACTIONS])
    broker.send(TRANSACTIONS, order())
    broker.run(job, store)
    backfill_orders(
        store, create_clean_df(spark, TRANSACTIONS, [order(transaction_id="filled")])
    )
    writer = job.writer(broker.topics.stream(), store)
    with unreadable(store, f"{TRANSACTIONS.live.name}/*"):
        for transaction_id in ("filled", "T1", "new"):
            broker.send(
                TRANSACTIONS, order(transaction_id=transaction_id, status="sent later")
            )
        catch_up(spark, writer)
        broker.send(TRANSACTIONS, order(transaction_id="filled", status="sent again"))
        broker.run(job, store)
    statuses = content(store, TRANSACTIONS.live, "transaction_id", "status")
    assert statuses == [
        ("T1", "completed"),
        ("filled", "completed"),
        ("new", "sent later"),
    ]


def test_first_write_wins_after_checkpoint_loss_and_backfill_after_startup(
    spark, broker, store, tmp_path
):
    job = ingest.create_ingest_job([TRANSACTIONS])
    broker.send(TRANSACTIONS, order())
    broker.run(job, store)
    shutil.copytree(
        store.root, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    restored = Store(spark, f"{tmp_path}/restored")
    writer = job.writer(broker.topics.stream(), restored)
    backfill_orders(
        restored, create_clean_df(spark, TRANSACTIONS, [order(transaction_id="filled")])
    )
    broker.send(TRANSACTIONS, order(transaction_id="filled", status="sent later"))
    catch_up(spark, writer)
    statuses = content(restored, TRANSACTIONS.live, "transaction_id", "status")
    assert statuses == [("T1", "completed"), ("filled", "completed")]


@pytest.mark.parametrize(
    "name", ["sessions", "error-alerts", "checkouts", "order-status", "live-profiles"]
)
def test_batch_does_not_read_unaffected_date_partitions(broker, store, name):
    def process_day(day):
        event_time = at(days=day)
        hit_fields = {"session_id": f"S{day}", "page": "/checkout", "status_code": 500}
        hits = [hit(at(days=day, seconds=n), **hit_fields) for n in range(3)]
        broker.send(WEBLOGS, *hits, arrived=event_time)
        order_record = order(transaction_id=f"T{day}", order_date=event_time)
        broker.send(TRANSACTIONS, order_record, arrived=event_time)
        broker.run(LIVE_JOBS[name], store)

    process_day(0)
    before = set(STORED_RESULTS[name](store).collect())
    with unreadable(store, "*/stored_as=*"):
        process_day(30)
    assert before and set(STORED_RESULTS[name](store).collect()) - before


def test_starting_stream_preserves_session_config(spark, broker, store):
    before = spark.conf.getAll
    writer = ingest.create_ingest_job().writer(broker.topics.stream(), store)
    catch_up(spark, writer, {"spark.sql.shuffle.partitions": "1"})
    assert spark.conf.getAll == before


def test_reports_update_while_consumer_is_running(spark, broker, store):
    writer = ingest.create_ingest_job([TRANSACTIONS]).writer(
        broker.topics.stream(max_files=1), store
    )
    query = start(spark, writer, every="100 milliseconds")
    try:
        for count in (1, 2):
            broker.send(TRANSACTIONS, order(transaction_id=f"T{count}"))
            deadline = time.monotonic() + 120
            while (
                store.read(TRANSACTIONS.live).count() < count
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            report_df = live_category_revenue(store.read(TRANSACTIONS.live))
            assert query.isActive and report_df.collect() == [
                ("Games", count, 10.0 * count)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize("backlog", [0, 2])
def test_consumer_skips_backlog_only_on_first_start(broker, store, backlog):
    broker.send(SOCIAL, *[post(post_id="old")] * backlog)
    skip_backlog(broker.topics, store, ingest.create_ingest_job())
    broker.send(SOCIAL, post(post_id="while stopped"))
    skip_backlog(broker.topics, store, ingest.create_ingest_job())
    broker.run(ingest.create_ingest_job(), store)
    assert content(store, SOCIAL.live, "post_id") == [("while stopped",)]


def test_tracks_order_status_within_and_across_batches(broker, store):
    for hour, statuses in enumerate(
        [["pending", "pending", None], [None], ["completed", None]]
    ):
        broker.send(
            TRANSACTIONS, *[order(status=s) for s in statuses], arrived=at(hours=hour)
        )
        broker.run(orders.LATEST_ORDER_STATUS_JOB, store)
    expected = ("T1", None, 10.0, "pending", START, at(hours=2), 6, 3)
    assert store.read(orders.ORDER_STATUS).collect() == [expected]


def test_dedup_keys_expire_and_duplicates_do_not_extend_ttl(broker, store):
    broker.send(SOCIAL, post(), post(post_id="once"))
    for elapsed in (timedelta(hours=1), timedelta(hours=1, microseconds=1)):
        broker.run(dedup.WINDOWED_DEDUP_JOB, store)
        broker.send(SOCIAL, post(), arrived=START + elapsed)
    broker.run(dedup.WINDOWED_DEDUP_JOB, store)
    assert content(store, dedup.DEDUPLICATED_MESSAGES, "offset_no") == [
        (0,),
        (1,),
        (3,),
    ]
    assert content(store, dedup.DEDUP_STATE, "offset_no") == [(3,)]


def test_late_hit_merges_session_windows(broker, store):
    broker.send(WEBLOGS, hit(), hit(), hit(at(minutes=60), page=None))
    broker.run(traffic.LIVE_SESSIONS_JOB, store)
    assert content(store, traffic.SESSION_WINDOWS, "hits", "distinct_pages") == [
        (1, 0),
        (1, 1),
    ]
    broker.send(
        WEBLOGS, hit(), hit(at(minutes=30), page="/checkout"), arrived=at(days=400)
    )
    broker.run(traffic.LIVE_SESSIONS_JOB, store)
    merged_session = ("S1", START, at(minutes=60), 3, 2, True)
    assert store.read(traffic.SESSION_WINDOWS).collect() == [merged_session]


def test_late_hit_retracts_alert(broker, store):
    hits = [hit(at(seconds=n), status_code=503 if n < 3 else 200) for n in range(31)]
    broker.send(WEBLOGS, *hits[:30])
    broker.run(traffic.ERROR_ALERTS_JOB, store)
    alerts = [
        (at(minutes=-15 * slides_back), 30, 3, 0.1, 1) for slides_back in (3, 2, 1, 0)
    ]
    assert sorted(traffic.raised_alerts(store).collect()) == alerts
    broker.send(WEBLOGS, *hits)
    broker.run(traffic.ERROR_ALERTS_JOB, store)
    assert traffic.raised_alerts(store).isEmpty()


def test_checkouts_match_orders_that_arrive_before_or_after_them(broker, store):
    def make_order(transaction_id, **elapsed):
        return order(
            transaction_id=transaction_id, customer_id=" C1", order_date=at(**elapsed)
        )

    broker.send(
        TRANSACTIONS,
        make_order("last moment", minutes=22),
        make_order("too late", minutes=22, seconds=1),
    )
    broker.run(checkouts.CHECKOUT_MATCHING_JOB, store)
    broker.send(WEBLOGS, hit(at(minutes=7), page="/checkout"))
    broker.run(checkouts.CHECKOUT_MATCHING_JOB, store)
    table_and_columns = (checkouts.CHECKOUT_MATCHES, "matched_orders", "first_order_at")
    assert content(store, *table_and_columns) == [(1, at(minutes=22))]
    broker.send(
        TRANSACTIONS,
        make_order("next period", minutes=16),
        make_order("last moment", minutes=8),
    )
    broker.run(checkouts.CHECKOUT_MATCHING_JOB, store)
    assert content(store, *table_and_columns) == [(2, at(minutes=16))]


def test_hashtag_enters_ranking_and_late_posts_update_next_day(broker, store):
    tags = [f"#{letter}" for letter in "abcdefghijk"]
    broker.send(SOCIAL, post(hashtags=tags))
    broker.run(hashtags.TRENDING_HASHTAGS_JOB, store)
    late_post = post(
        post_id="O3", hashtags=["#a", 7, None], posted_at=at(days=-1).isoformat()
    )
    broker.send(SOCIAL, post(post_id="O2", hashtags=["#K", "#k"]), late_post)
    broker.run(hashtags.TRENDING_HASHTAGS_JOB, store)
    ranking = [row[1:] for row in content(store, hashtags.TAG_RANKING, "*")]
    assert ranking[:3] == [(1, "#a", 1, 0), (1, "#k", 2, 0), (2, "#a", 1, 1)]
    assert ranking[-1] == (10, "#i", 1, 0)


def test_archive_ignores_files_from_uncommitted_batches(spark, broker, tmp_path):
    writer = archive.create_archive_writer(broker.topics.stream(), f"{tmp_path}/lake")
    broker.send(SOCIAL, None)
    catch_up(spark, writer)
    (committed_file,) = (tmp_path / "lake" / "messages").rglob("*.parquet")
    committed_file.with_name("part-unfinished.parquet").write_bytes(
        committed_file.read_bytes()
    )
    broker.send(SOCIAL, "é")
    catch_up(spark, writer)
    summary_df = archive.summarize_archive(
        archive.read_archive(spark, f"{tmp_path}/lake")
    )
    assert summary_df.collect() == [("social", START.date(), 0, 2, 1, 0, 1, 2)]


@pytest.mark.parametrize(
    "moves_at_once", [True, False], ids=["file system", "object store"]
)
def test_replay_delivers_each_message_once_in_arrival_ordered_batches(
    spark, tmp_path, monkeypatch, moves_at_once
):
    monkeypatch.setattr(Folder, "moves_at_once", moves_at_once)
    session, batches = spark.newSession(), []
    session.conf.set(BATCH_SIZE_SETTING, "10")
    messages = [
        make_message("", n, None, at(minutes=n // 2)) for n in reversed(range(40))
    ]

    def record_offsets(batch_df, _):
        batches.append(sorted(row.offset_no for row in batch_df.collect()))

    def create_writer(stream_df):
        return stream_df.writeStream.foreachBatch(record_offsets).option(
            "checkpointLocation", str(tmp_path)
        )

    replay_log(create_df(session, MESSAGE_COLUMNS, messages), create_writer)
    assert len(batches) == 4 and max(map(len, batches)) <= 12
    assert [offset for batch in batches for offset in batch] == list(range(40))


def test_each_upload_is_cleaned_once_regardless_of_file_age(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    clean_dir = f"{tmp_path}/clean"
    for name, mtime in (("fresh", time.time()), ("restored", 0)):
        write_upload(
            upload_dir,
            TRANSACTIONS,
            name,
            [order(transaction_id=name), order(quantity=0)],
        )
        os.utime(upload_dir / "transactions" / name, (mtime, mtime))
        catch_up(
            spark,
            create_cleaning_writer(spark, str(upload_dir), clean_dir, TRANSACTIONS),
        )
    clean_df = read_clean(spark, clean_dir, TRANSACTIONS)
    assert sorted(row.transaction_id for row in clean_df.collect()) == [
        "fresh",
        "restored",
    ]


def test_alternating_streaming_and_batch_refresh_yields_each_row_once(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path / "data", raw_transactions=[order(transaction_id="history")]
    )
    upload_dir = tmp_path / "uploads"
    output_dir = f"{tmp_path}/out"
    expected = ["history"]
    for feed in FEEDS:
        write_upload(upload_dir, feed, "empty", [])
    for step in ("refresh 1", "land 1", "refresh 2", "land 2"):
        write_upload(upload_dir, TRANSACTIONS, step, [order(transaction_id=step)])
        if step.startswith("land"):
            writer = create_cleaning_writer(
                spark, str(upload_dir), f"{output_dir}/clean", TRANSACTIONS
            )
            catch_up(spark, writer)
        else:
            refresh_job(spark, data_dir, str(upload_dir), output_dir)
        expected.append(step)
        clean_rows = read_clean(spark, f"{output_dir}/clean", TRANSACTIONS).collect()
        assert sorted(row.transaction_id for row in clean_rows) == sorted(expected)
