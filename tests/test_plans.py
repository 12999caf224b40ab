"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tillworks.analytics import (
    customers,
    journeys,
    products,
    quality,
    sales,
    social,
    web,
)
from tillworks.plans import cleaning, files, reports
from tillworks.schemas import FEEDS
from tillworks.sources.tables import read_message_log
from tillworks.streaming.messages import accepted


@pytest.fixture
def plan(spark, small_shop, capsys):
    def explain_job(job):
        result_df = job(spark, small_shop)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        cleaning.run_cleaning_audit,
        files.run_scan_weblog_files,
        reports.run_payment_share,
        customers.run_customer_timeline,
        web.run_web_visits,
        journeys.run_order_attribution,
        sales.run_category_revenue_trend,
        products.run_products_bought_together,
        quality.run_batch_live_reconciliation,
        social.run_hashtag_sentiment,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(plan, job):
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan(job))


@pytest.mark.parametrize("job", [reports.run_top_customers, reports.run_top_products])
def test_top_n_avoids_full_sort(plan, job):
    assert "TakeOrderedAndProject" in plan(job)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(reports.run_category_revenue)
    assert re.search(r"PushedFilters:.*GreaterThan\(total_amount,0.0\)", plan_text)
    assert "product_name" not in plan_text


def test_top_n_per_category_applies_partial_limit_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(products.run_top_products_per_category)
    )


def test_global_product_ranking_avoids_single_partition(plan):
    assert "SinglePartition" not in plan(products.run_product_revenue_concentration)


@pytest.mark.parametrize("job", [web.run_web_visits, journeys.run_order_attribution])
def test_unskewed_customer_keys_require_one_shuffle(plan, job):
    assert len(re.findall(r"\(\d+\) Exchange", plan(job))) == 1


def test_topics_and_filters_do_not_duplicate_json_parsing(plan):
    def job(spark, data_dir):
        return accepted(read_message_log(spark, data_dir), FEEDS).where(
            "customer_id > 'A'"
        )

    assert plan(job).count("from_json(") == 2
