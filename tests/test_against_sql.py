"""Compare each job with its reference SQL query on realistic, edge-case and empty datasets.

The edge-case ("odd") dataset runs with a low hot-key threshold and small micro-batches to
exercise code paths that would otherwise require very large inputs.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.cases import JOBS_WITHOUT_SQL_REFERENCE, SQL_REFERENCES
from tests.comparing import assert_same_rows, run_sql
from tests.shop import EdgeCaseDataGenerator, write_shop_tables
from tillworks.operators.skew import HOT_KEY_SETTING
from tillworks.plans import reports
from tillworks.registry import data_folder_jobs
from tillworks.streaming import live_reports
from tillworks.streaming.replay import BATCH_SIZE_SETTING

SORTED_OUTPUT_MODULES = (reports.__name__, live_reports.__name__)


def job_name(job):
    return job.__name__.removeprefix("run_")


@pytest.fixture(scope="module")
def shops(medium_shop, tmp_path_factory):
    return {
        "realistic": medium_shop,
        "odd": write_shop_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseDataGenerator(seed=1).tables()
        ),
        "empty": write_shop_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, shops):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, shop):
        session = spark.newSession()
        if shop == "odd":
            session.conf.set(HOT_KEY_SETTING, "12")
            session.conf.set(BATCH_SIZE_SETTING, "700")
        return job(session, shops[shop]).toArrow()

    selected_cases = [
        (test.callspec.params["job"], test.callspec.params["shop"])
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures: dict[tuple, Future] = {
        case: pool.submit(run_job, *case) for case in selected_cases
    }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["realistic", "odd", "empty"])
@pytest.mark.parametrize("job", SQL_REFERENCES, ids=job_name)
def test_job_matches_sql_reference(results, shops, job, shop):
    expected = run_sql(shops[shop], SQL_REFERENCES[job])
    assert_same_rows(
        results[job, shop].result(), expected, job.__module__ in SORTED_OUTPUT_MODULES
    )


@pytest.mark.parametrize("shop", ["odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL_REFERENCE, ids=job_name)
def test_job_without_sql_reference_returns_rows_iff_input_is_nonempty(
    results, job, shop
):
    assert bool(results[job, shop].result().num_rows) == (shop != "empty")


def test_all_registered_jobs_are_covered():
    assert set(data_folder_jobs().values()) == {
        *SQL_REFERENCES,
        *JOBS_WITHOUT_SQL_REFERENCE,
    }
