"""End-to-end tests that chain CLI commands in typical operator workflows."""

import re
import shlex
from pathlib import Path

import pytest

from tests.shop import hit, order, post, review, write_shop_tables, write_upload
from tillworks import cli, registry
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS
from tillworks.streaming.archive import read_archive
from tillworks.streaming.screening import read_quarantine

RECORDS = {
    WEBLOGS: [hit()],
    TRANSACTIONS: [
        order(total_amount=60_000.0),
        order(transaction_id="T2", total_amount=0.5),
    ],
    REVIEWS: [review()],
    SOCIAL: [post()],
}


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, checks its exit code and returns its stdout.

    ``~`` in the command expands to a temporary directory containing a small sample dataset.
    """
    write_shop_tables(
        tmp_path / "data",
        **{f"raw_{feed.name}": rows for feed, rows in RECORDS.items()},
    )
    for feed, rows in RECORDS.items():
        write_upload(tmp_path / "uploads", feed, "monday", rows)

    def run_command(command_line, status=0):
        assert (
            cli.main(shlex.split(command_line.replace("~", str(tmp_path))), spark)
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_batch_pipeline_from_uploads_to_reports_and_sql(command, tmp_path):
    command("clean --uploads ~/uploads --clean ~/clean")
    assert "C1" in command("profiles --clean ~/clean --output ~/out")
    command("marts --clean ~/clean --output ~/out")
    for name in registry.MART_REPORTS:
        assert command(f"report {name} --output ~/out").count("\n|") == 2

    warehouse_args = "--database from_files --location ~/tables"
    command(f"load --output ~/out {warehouse_args}")
    command(f"load --output ~/out {warehouse_args}", status=1)
    command(f"load --output ~/out {warehouse_args} --replace")
    assert "60000.5" in command(
        f"query 'SELECT sum(total_spent) FROM dim_customers' {warehouse_args}"
    )
    command("merge-csv ~/out/exports/dim_customers ~/merged")
    assert len(list((tmp_path / "merged").glob("*.csv"))) == 1


def test_streaming_pipeline_from_publish_to_live_reports_and_sql(command):
    command("publish --data ~/data --topics ~/topics")
    assert "stored_rows" in command("consume --topics ~/topics --store ~/live")
    reports = {
        name: command(f"live-report {name} --store ~/live")
        for name in registry.LIVE_REPORTS
    }
    assert "T2" in reports["transaction-feed"]
    assert "60000.5" in reports["category-revenue"]
    assert "100.0" in reports["sentiment-share"]
    warehouse_args = "--database from_topics --location ~/tables --store ~/live"
    assert "S1" in command(
        f"query 'SELECT session_id FROM live_weblogs' {warehouse_args}"
    )


def test_archive_screen_dedup_and_enrich_consume_same_topics(spark, command, tmp_path):
    command(
        "refresh --data ~/data --uploads ~/uploads --output ~/out --stop-after profiles"
    )
    command("publish --data ~/data --topics ~/topics")
    for job in ("archive", "screen", "stream dedup", "enrich --output ~/out"):
        command(f"{job} --topics ~/topics --store ~/{job.split()[0]}")
    assert read_archive(spark, f"{tmp_path}/archive").count() == 5
    assert read_quarantine(spark, f"{tmp_path}/screen").isEmpty()
    assert command("show dedup --store ~/stream").count("\n|") == 1 + 5
    command("show enriched-orders --store ~/enrich --save ~/enriched")
    assert spark.read.parquet(f"{tmp_path}/enriched").filter("high_value").count() == 2
    assert command("unused --store ~/stream") == ""


def test_update_applies_history_and_each_upload_exactly_once(spark, command, tmp_path):
    for _ in range(2):
        command("update daily-sales --data ~/data --uploads ~/uploads --store ~/sales")
    command("show daily-sales --store ~/sales --save ~/result")
    assert spark.read.parquet(f"{tmp_path}/result").first().total_orders == 4


def test_backfill_loads_records_skipped_by_consuming_from_latest(command):
    command(
        "refresh --data ~/data --uploads ~/uploads --output ~/out --stop-after clean"
    )
    command("publish --data ~/data --topics ~/topics")
    command("consume --topics ~/topics --store ~/live --from-latest")
    assert "Games" not in command("live-report category-revenue --store ~/live")
    command("backfill --clean ~/out/clean --store ~/live")
    assert "60000.5" in command("live-report category-revenue --store ~/live")


def test_builds_marts_from_incrementally_cleaned_uploads(command):
    for _ in range(2):
        command("land --uploads ~/uploads --clean ~/clean")
    command("marts --clean ~/clean --output ~/out")
    assert "60000.5" in command("report category-revenue --output ~/out")


def test_replays_archived_events_and_purges_inactive_customers(command, tmp_path):
    command("refresh --data ~/data --uploads ~/uploads --output ~/out")
    command("publish --data ~/data --topics ~/topics")
    command("archive --topics ~/topics --store ~/lake")
    assert "rows_added" in command("replay --archive ~/lake --clean ~/out/clean")
    table_args = "--clean ~/out/clean --output ~/out --store ~/live"
    stdout = command(f"purge {table_args} --target ~/purged --cutoff 2025-04-01")
    assert "rows_erased" in stdout and f"{tmp_path}/out/profiles" in stdout


def test_run_saves_result_and_cleans_up_checkpoints(spark, command, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    command("run payment_share --data ~/data --save ~/result")
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [
        ("card", 2, 60000.5, 100.0)
    ]


def test_only_model_jobs_accept_cutoff(command):
    assert "2025-03-10" in command(
        "run category_demand_forecast --data ~/data --cutoff 2025-03-10"
    )
    with pytest.raises(SystemExit, match="no cut-off"):
        command("run payment_share --data ~/data --cutoff 2025-03-10")
