"""SparkSession defaults and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# With artifact isolation, each stream start gets a new class loader and recompiles all its code.
SHARED_ARTIFACT_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# These cannot be changed after the session has started.
STARTUP_SETTINGS = {
    **SHARED_ARTIFACT_SETTINGS,
    "spark.ui.enabled": "false",
    # A micro-batch can overflow the default codegen cache of 100 classes, preventing reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence is ``settings``, then ``spark-submit``, then DEFAULTS."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that the Spark jobs share the cluster.

    Each call inherits the caller's job properties and context variables. Results are returned in
    input order, and all calls finish before any exception is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
