"""Resumable nightly refresh that runs the cleaning, profile and mart stages in order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.functions.money import exact_sum, round_total
from tillworks.operators.keyed import union_by_name
from tillworks.plans.cleaning import read_clean, store_clean_feeds, unpack_uploads
from tillworks.plans.marts import MARTS, marts_job, read_mart
from tillworks.plans.profiles import profile_job, read_profiles
from tillworks.schemas import FEEDS, Feed
from tillworks.sources.folders import Journal
from tillworks.sources.tables import read_raw_feed
from tillworks.sources.uploads import read_uploads
from tillworks.sources.workspace import new_workspace_path

log = logging.getLogger(__name__)

STAGES = ("clean", "profiles", "marts")

_AMOUNT_COLUMNS = {"total_amount", "total_spent", "total_revenue", "total_value"}


def refresh_job(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str,
    output_dir: str,
    stop_after: str | None = None,
) -> dict[str, dict[str, int]]:
    """Rebuild every batch output from the raw history plus the uploaded files.

    A stage is committed to the journal only after all its outputs are fully written. If the last
    refresh did not finish, resume at its first incomplete stage and overwrite any partial output;
    otherwise start a new refresh. Return the row counts of the completed stages.
    """
    clean_dir = f"{output_dir}/clean"

    def read_history_and_uploads(feed: Feed) -> DataFrame:
        return union_by_name(
            [
                read_raw_feed(spark, data_dir, feed),
                read_uploads(spark, upload_dir, feed),
            ]
        )

    def run_clean_stage() -> dict[str, int]:
        counts = store_clean_feeds(spark, read_history_and_uploads, clean_dir)
        return {feed.name: count.clean_rows for feed, count in counts.items()}

    stage_runners = {
        "clean": run_clean_stage,
        "profiles": lambda: {"profiles": profile_job(spark, clean_dir, output_dir)},
        "marts": lambda: marts_job(spark, clean_dir, output_dir),
    }
    journal = Journal(spark, f"{output_dir}/journal")
    version, completed_stages = journal.newest()
    if STAGES[-1] in completed_stages:
        # Reset the completion state before overwriting any output from the previous refresh.
        version, completed_stages = version + 1, {}
        journal.add(version, completed_stages)
    for stage in STAGES:
        if stage not in completed_stages:
            completed_stages[stage] = stage_runners[stage]()
            version += 1
            journal.add(version, completed_stages)
        log.info("stage %s is finished, rows: %s", stage, completed_stages[stage])
        if stage == stop_after:
            break
    return completed_stages


def describe_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and total amount for each output of a completed refresh."""
    if STAGES[-1] not in Journal(spark, f"{output_dir}/journal").newest()[1]:
        raise RuntimeError(f"The refresh of {output_dir} has not finished")
    outputs = {
        **{
            f"clean_{f.name}": read_clean(spark, f"{output_dir}/clean", f)
            for f in FEEDS
        },
        "customer_360": read_profiles(spark, output_dir),
        **{mart.name: read_mart(spark, output_dir, mart.table) for mart in MARTS},
    }

    def summarize(name: str, df: DataFrame) -> DataFrame:
        amount_aggs = [
            exact_sum(c).alias("amount") for c in df.columns if c in _AMOUNT_COLUMNS
        ]
        return df.agg(
            lit(name).alias("dataset"), F.count("*").alias("row_count"), *amount_aggs
        )

    summary = union_by_name(summarize(name, df) for name, df in outputs.items())
    return summary.withColumn("amount", round_total("amount"))


def run_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all outputs from history and uploads, stopping and resuming after the clean stage."""
    upload_dir = unpack_uploads(spark, data_dir)
    output_dir = new_workspace_path(spark, "refresh")
    refresh_job(spark, data_dir, upload_dir, output_dir, stop_after="clean")
    refresh_job(spark, data_dir, upload_dir, output_dir)
    return describe_outputs(spark, output_dir)
