"""Run the shop's batch jobs, live jobs and reports from the command line."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

import tillworks
from tillworks import schemas
from tillworks.plans.archive_replay import replay_archive
from tillworks.plans.backfill import backfill_orders
from tillworks.plans.cleaning import cleaning_job, read_clean
from tillworks.plans.marts import marts_job, read_mart
from tillworks.plans.profiles import profile_job, read_profiles
from tillworks.plans.refresh import STAGES, refresh_job
from tillworks.plans.retention import CustomerTables, purge_inactive
from tillworks.plans.warehouse import Warehouse, load_job
from tillworks.registry import (
    INCREMENTAL_JOBS,
    LIVE_JOBS,
    LIVE_REPORTS,
    MART_REPORTS,
    STORED_RESULTS,
    data_folder_jobs,
)
from tillworks.session import build_session
from tillworks.sources.exports import merge_export
from tillworks.sources.store import Store
from tillworks.sources.tables import read_raw_feed
from tillworks.sources.topics import FolderTopics, KafkaTopics
from tillworks.sources.workspace import temporary_steps
from tillworks.streaming import ingest, orders, subscription
from tillworks.streaming.archive import create_archive_writer
from tillworks.streaming.landing import create_cleaning_writer
from tillworks.streaming.publish import publish_job
from tillworks.streaming.runner import start
from tillworks.streaming.screening import create_quarantine_writer

log = logging.getLogger(__name__)

_FOLDER_OPTIONS = {
    "data": "folder of raw Parquet tables",
    "uploads": "folder of uploaded files, with one subfolder per feed",
    "clean": "folder of clean tables",
    "output": "folder of the profiles and the CSV exports",
    "store": "folder of the job's tables and progress",
    "archive": "folder of the archived messages",
    "target": "new folder for the rewritten tables and the audit",
}

Arguments = argparse.Namespace


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean uploaded files into one Parquet table per feed."""
    cleaning_job(spark, args.uploads, args.clean)


def land(spark: SparkSession, args: Arguments) -> None:
    """Append the uploaded files that are new to the clean tables."""
    folders = (args.uploads, args.clean)
    writers = [
        create_cleaning_writer(spark, *folders, feed, args.max_files)
        for feed in schemas.FEEDS
    ]
    _run_streams(spark, writers, args.every)


def profiles(spark: SparkSession, args: Arguments) -> None:
    """Build and export the customer profiles from the clean tables."""
    profile_job(spark, args.clean, args.output)


def marts(spark: SparkSession, args: Arguments) -> None:
    """Build and export the four marts from the clean tables."""
    marts_job(spark, args.clean, args.output)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Run cleaning, profiles and marts over history and uploads, resuming if unfinished."""
    refresh_job(spark, args.data, args.uploads, args.output, args.stop_after)


def update(spark: SparkSession, args: Arguments) -> None:
    """Merge the uploaded files that are new into a stored result."""
    job = INCREMENTAL_JOBS[args.name]
    store = Store(spark, args.store)
    job.load_history(store, args.data)
    job.apply_uploads(store, args.uploads)


def load(spark: SparkSession, args: Arguments) -> int:
    """Load the exports into the warehouse. Exits with 1 if any of them is refused."""
    results = load_job(
        Warehouse(spark, args.database, args.location), args.output, args.replace
    )
    return int(not all(result.loaded for result in results))


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the warehouse's marts and live tables."""
    warehouse = Warehouse(spark, args.database, args.location)
    warehouse.create_tables()
    if args.store:
        warehouse.attach_live_tables(Store(spark, args.store))
    _save_or_show(warehouse.sql(args.statement), args)


def merge_csv(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a CSV export as a chosen number of files."""
    log.info(
        "%d rows merged", merge_export(spark, args.source, args.target, args.files)
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Show a report on the exported profiles and marts."""
    answer, table = MART_REPORTS[args.name]
    _save_or_show(answer(read_mart(spark, args.output, table)), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Send every row of the raw tables to its topic."""
    raw = {feed: read_raw_feed(spark, args.data, feed) for feed in schemas.FEEDS}
    publish_job(raw, _create_topics_client(spark, args))


def consume(spark: SparkSession, args: Arguments) -> None:
    """Fill the four live tables and the quarantine from the topics."""
    job = ingest.create_ingest_job()
    store = Store(spark, args.store)
    if args.from_latest and args.topics:
        subscription.skip_backlog(FolderTopics(spark, args.topics), store, job)
    messages = _read_message_stream(spark, args, schemas.FEEDS, args.from_latest)
    _run_streams(spark, [job.writer(messages, store)], args.every)
    ingest.compute_ingest_totals(store).show()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep one of the derived live results current."""
    job = LIVE_JOBS[args.name]
    writer = job.writer(
        _read_message_stream(spark, args, job.feeds), Store(spark, args.store)
    )
    _run_streams(spark, [writer], args.every)


def enrich(spark: SparkSession, args: Arguments) -> None:
    """Enrich live orders with the stored customer profiles."""
    job = orders.create_enrichment_job(read_profiles(spark, args.output))
    writer = job.writer(
        _read_message_stream(spark, args, job.feeds), Store(spark, args.store)
    )
    _run_streams(spark, [writer], args.every)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Land every raw message in the lake, by topic and day."""
    writer = create_archive_writer(
        _read_message_stream(spark, args, schemas.FEEDS), args.store
    )
    _run_streams(spark, [writer], args.every)


def screen(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the messages that cannot be stored, and keep nothing else."""
    writer = create_quarantine_writer(
        _read_message_stream(spark, args, schemas.FEEDS), args.store
    )
    _run_streams(spark, [writer], args.every)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Add the clean orders that the live table lacks. Stop the consumer first."""
    backfill_orders(
        Store(spark, args.store), read_clean(spark, args.clean, schemas.TRANSACTIONS)
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Add the archived live events that no file brought to the clean tables."""
    _save_or_show(replay_archive(spark, args.archive, args.clean), args)


def purge(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the tables without inactive customers, and list the folders that this supersedes."""
    tables = CustomerTables(args.clean, args.output, args.store)
    purge_inactive(spark, tables, args.cutoff, args.target).show()
    for folder in tables.folders():
        print(folder)


def live_report(spark: SparkSession, args: Arguments) -> None:
    """Show a report on the live tables, also while the consumer runs."""
    answer, table = LIVE_REPORTS[args.name]
    _save_or_show(answer(Store(spark, args.store).read(table)), args)


def show(spark: SparkSession, args: Arguments) -> None:
    """Show what an incremental or live job has committed to its store, also while it runs."""
    _save_or_show(STORED_RESULTS[args.name](Store(spark, args.store)), args)


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that a job's store no longer needs, for a retention job to remove."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run any job, analysis or model from start to finish on a folder of raw tables."""
    job = data_folder_jobs()[args.name]
    options = {"cutoff": args.cutoff} if args.cutoff else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.name} takes no cut-off")
    _save_or_show(job(spark, args.data, **options), args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, remove the working folders that it made, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(tillworks.__name__).setLevel(logging.INFO)
    spark = spark or build_session(f"tillworks {args.command.__name__}")
    with temporary_steps(spark):
        return args.command(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable,
        *folders: str,
        names: Sequence[str] = (),
        parents: Sequence = (),
    ):
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        options.set_defaults(command=command)
        if names:
            options.add_argument(
                "name", choices=names, metavar="NAME", help="one of %(choices)s"
            )
        for folder in folders:
            options.add_argument(
                f"--{folder}",
                required=True,
                metavar="DIR",
                help=_FOLDER_OPTIONS[folder],
            )
        return options

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    result.add_argument(
        "--save", metavar="DIR", help="write all rows to a new Parquet folder"
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--database", default="shop", help="name in Spark's catalog")
    warehouse.add_argument(
        "--location", required=True, metavar="DIR", help="folder of its tables"
    )

    transport = argparse.ArgumentParser(add_help=False)
    broker = transport.add_mutually_exclusive_group(required=True)
    broker.add_argument(
        "--topics", metavar="DIR", help="folder that stands in for a broker"
    )
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    transport.add_argument(
        "--topic-prefix", default="", help="what Kafka topic names start with"
    )
    transport.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )

    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--every", help='go on at an interval such as "10 seconds" until stopped'
    )
    pace.add_argument(
        "--max-files", type=int, default=1_000, help="per batch, from a folder"
    )

    live = argparse.ArgumentParser(add_help=False, parents=[transport, pace])
    live.add_argument(
        "--max-messages", type=int, default=10**7, help="per batch, from Kafka"
    )

    add(clean, "uploads", "clean")
    add(land, "uploads", "clean", parents=[pace])
    add(profiles, "clean", "output")
    add(marts, "clean", "output")
    add(refresh, "data", "uploads", "output").add_argument(
        "--stop-after", choices=STAGES
    )
    add(update, "data", "uploads", "store", names=list(INCREMENTAL_JOBS))
    add(load, "output", parents=[warehouse]).add_argument(
        "--replace",
        action="store_true",
        help="let each export take the place of the stored rows",
    )
    querying = add(query, parents=[warehouse, result])
    querying.add_argument("statement")
    querying.add_argument(
        "--store", metavar="DIR", help="the consumer's folder, for live tables"
    )
    merging = add(merge_csv)
    merging.add_argument("source")
    merging.add_argument("target")
    merging.add_argument("--files", type=int, default=1)
    add(report, "output", names=list(MART_REPORTS), parents=[result])
    add(publish, "data", parents=[transport])
    add(consume, "store", parents=[live]).add_argument(
        "--from-latest",
        action="store_true",
        help="skip the backlog if this is the first start",
    )
    add(stream, "store", names=list(LIVE_JOBS), parents=[live])
    add(enrich, "output", "store", parents=[live])
    add(archive, "store", parents=[live])
    add(screen, "store", parents=[live])
    add(backfill, "clean", "store")
    add(replay, "archive", "clean", parents=[result])
    add(purge, "clean", "output", "store", "target").add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="first moment that counts",
    )
    add(live_report, "store", names=list(LIVE_REPORTS), parents=[result])
    add(show, "store", names=list(STORED_RESULTS), parents=[result])
    add(unused, "store")
    add(run, "data", names=sorted(data_folder_jobs()), parents=[result]).add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        metavar="DAY",
        help="first day a model predicts",
    )
    return parser


def _create_topics_client(
    spark: SparkSession, args: Arguments
) -> FolderTopics | KafkaTopics:
    if args.topics:
        return FolderTopics(spark, args.topics)
    return KafkaTopics(spark, args.kafka, args.topic_prefix, dict(args.kafka_option))


def _read_message_stream(
    spark: SparkSession,
    args: Arguments,
    feeds: Sequence[schemas.Feed],
    from_latest: bool = False,
) -> DataFrame:
    topics = _create_topics_client(spark, args)
    if isinstance(topics, FolderTopics):
        return topics.stream(args.max_files)
    return topics.stream([feed.name for feed in feeds], args.max_messages, from_latest)


def _run_streams(
    spark: SparkSession, writers: Sequence[DataStreamWriter], every: str | None
) -> None:
    """Run streams until they have caught up or, with an interval, until they are told to stop."""
    stopping = threading.Event()
    if every:
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda *_: stopping.set())
    streams = [start(spark, writer, every) for writer in writers]
    try:
        while streams and not stopping.is_set():
            streams = [
                running for running in streams if not running.awaitTermination(1)
            ]
    finally:
        for running in streams:
            running.stop()


def _save_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=False)
