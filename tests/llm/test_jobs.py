import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tests.comparing import assert_same_rows, run_sql
from tillworks.llm import jobs, sql
from tillworks.llm.__main__ import main
from tillworks.llm.exact_copies import find_exact_duplicates

SQL_REFERENCES = {
    jobs.run_exact_copies: sql.EXACT_DUPLICATES,
    jobs.run_near_duplicates: sql.NEAR_DUPLICATE_CLUSTERS,
    jobs.run_vector_duplicates: sql.VECTOR_CLUSTERS,
}


@pytest.mark.parametrize("job", SQL_REFERENCES, ids=lambda job: job.__name__)
def test_job_matches_sql_reference(spark, small_shop, job):
    assert_same_rows(
        job(spark, small_shop).toArrow(), run_sql(small_shop, SQL_REFERENCES[job])
    )


@pytest.mark.parametrize("job", ["surrogates", "sharding", "repeated_lines"])
def test_cli_writes_one_row_per_document(spark, small_shop, tmp_path, job):
    main([job, "--data", small_shop, "--save", f"{tmp_path}/result"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/result")
    input_df = jobs.read_table(spark, small_shop)
    assert sorted(output_df.select("doc_id").collect()) == sorted(
        input_df.select("doc_id").collect()
    )


def test_task_retries_do_not_change_results(spark):
    def make_text_or_fail(doc_id):
        if doc_id % 100 == 90 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return f"text {doc_id % 70}"

    columns = {"text": udf(make_text_or_fail)("doc_id"), "source": lit("web")}
    flaky_df = spark.range(0, 300, 1, 3).toDF("doc_id").withColumns(columns)
    actual = find_exact_duplicates(flaky_df).filter("kept").collect()
    assert sorted((r.doc_id, r.group_size) for r in actual) == [
        (n, 4 + (n < 20)) for n in range(70)
    ]
    pieces = jobs.build_packed_pieces(flaky_df).collect()
    assert sorted(piece.offset for piece in pieces) == list(range(0, 900, 3))
