"""Compare sketch estimates with exact results on the large shop dataset plus edge-case rows."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests.shop import EdgeCaseDataGenerator, at, create_clean_df, hit
from tillworks.analytics import sketches
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import WEBLOGS


@pytest.fixture(scope="module")
def hits(spark, large_shop):
    edge_cases = [
        *EdgeCaseDataGenerator(seed=4).records(WEBLOGS, 300),
        hit(at(days=300), customer_id=" "),
    ]
    return read_clean_history(spark, large_shop, WEBLOGS).unionByName(
        create_clean_df(spark, WEBLOGS, edge_cases)
    )


def test_visitor_estimates_are_within_five_percent(hits):
    visitors = defaultdict(list)
    for timestamp, country, customer in hits.select(
        "timestamp", "country", "customer_id"
    ).collect():
        if timestamp:
            visitors[timestamp.date(), country].append(customer)
    result = sketches.estimate_rolling_visitors(
        sketches.build_daily_visitor_sketches(hits)
    ).collect()
    assert len(result) == len(visitors)
    for day, country, count, *estimates in result:
        assert count == len(visitors[day, country])
        for window_days, estimate in zip((1, 7), estimates):
            exact_count = len(
                {
                    c
                    for lag in range(window_days)
                    for c in visitors[day - timedelta(lag), country]
                }
            )
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_latency_percentiles_are_observed_values_within_rank_tolerance(hits):
    latencies = defaultdict(list)
    for page, device, latency_ms in hits.select(
        "page", "device", "response_time_ms"
    ).collect():
        latencies[page, device].append(latency_ms)
    result = sketches.estimate_latency_percentiles(hits.repartition(16)).collect()
    assert len(result) == len(latencies)
    for page, device, count, *estimates in result:
        values = sorted(latencies[page, device])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_heavy_hitter_at_threshold_is_detected_in_any_row_order(spark, order):
    name_expr = expr(
        "CASE WHEN id < 500 THEN 'heavy' WHEN id < 899 THEN 'light' ELSE string(id) END"
    )
    sort_key = expr(order)
    df = (
        spark.range(100_000)
        .repartitionByRange(5, sort_key)
        .sortWithinPartitions(sort_key)
    )
    result_df = sketches.find_heavy_hitters(df.select(name_expr.alias("name")), "name")
    assert result_df.collect() == [("name", "heavy", 500, 100_000)]
