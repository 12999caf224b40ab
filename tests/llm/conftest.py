import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tillworks.llm.frames import BROADCAST_ROWS_CONF


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code path used for large corpora."""
    conf_keys = (BROADCAST_ROWS_CONF, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def jvm_only(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail if the physical plan of any Parquet write contains a Python UDF or a cross join."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    yield
    assert plans
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
