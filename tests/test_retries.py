"""Test that results and row counts stay correct when tasks fail mid-partition and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tillworks.operators.ordered import with_running_measures
from tillworks.operators.skew import salted_join
from tillworks.schemas import Table
from tillworks.sources.store import Store
from tillworks.sources.tables import write_parquet

ROW_COUNT = 3_000
NUMBERS_TABLE = Table("numbers", {"id": "bigint", "key": "bigint"})


@pytest.fixture
def shaky(spark):
    """Return a DataFrame whose tasks fail late in their first attempt on every evaluation."""

    def compute_key_or_fail(row_id):
        if row_id % 1_000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return row_id % 3

    return spark.range(0, ROW_COUNT, 1, 3).withColumn(
        "key", udf(compute_key_or_fail, "bigint")("id")
    )


def test_retried_write_stores_and_counts_each_row_once(spark, shaky, tmp_path):
    assert write_parquet(shaky, f"{tmp_path}/rows") == ROW_COUNT
    assert spark.read.parquet(f"{tmp_path}/rows").count() == ROW_COUNT


def test_retried_append_is_committed_once(spark, shaky, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.append(NUMBERS_TABLE, shaky)
    assert (
        store.read(NUMBERS_TABLE).count()
        == txn.rows_written[NUMBERS_TABLE.name]
        == ROW_COUNT
    )


def test_row_numbers_have_no_gaps_or_duplicates_after_retries(shaky, any_skew):
    numbered_rows = with_running_measures(
        shaky, ["key"], ["id"], so_far={"number": lit(1)}
    ).collect()
    assert sorted(numbered_rows) == [(n, n % 3, n // 3 + 1) for n in range(ROW_COUNT)]


def test_salted_join_preserves_all_matches_after_retries(spark, shaky, any_skew):
    joined_df = salted_join(shaky, spark.range(3).toDF("key").hint("merge"), ["key"])
    assert sorted(row.id for row in joined_df.collect()) == list(range(ROW_COUNT))
