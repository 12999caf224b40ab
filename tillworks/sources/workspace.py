"""Working folders that every executor can reach, under ``spark.checkpoint.dir``."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillworks.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared workspace."""
    return f"{_step_folder.get() or _get_workspace_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary workspace directory that is deleted on exit."""
    return Folder(spark, _get_workspace_dir(spark)).temporary_child()


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not leak them."""
    with temporary_folder(spark) as temp_dir:
        token = _step_folder.set(temp_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write rows to Parquet and read them back, so they are computed once and survive executor loss.

    ``spark`` is the session used to read them back, and defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_workspace_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, spark: SparkSession | None = None, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, also returning aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs), spark), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count."""
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]


def _get_workspace_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_workspace_dir()


@cache
def _get_local_workspace_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
