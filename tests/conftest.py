import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tillworks.operators.skew import HOT_KEY_SETTING
from tillworks.session import build_session

pytest.register_assert_rewrite("tests.comparing")

# Without Hadoop's native library, the default manager spawns subprocesses for every rename.
CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST; results must not depend on the time zone.

    Failed tasks are retried once to mimic a cluster. Other settings are tuned for many small jobs.
    """
    session = build_session(
        "tillworks tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_MANAGER,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["plain", "with hot keys"])
def any_skew(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with defaults, and treating keys with more than five rows as hot keys."""
    if request.param != "plain":
        spark.conf.set(HOT_KEY_SETTING, "5")
    yield
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
