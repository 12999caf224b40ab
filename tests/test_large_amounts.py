"""Test that large finite amounts do not overflow sums, stored totals or window aggregates."""

import pytest

from tests.shop import at, create_clean_df, create_df, hit, order
from tests.test_functions import as_printed, round_half_away_from_zero
from tillworks.analytics import journeys, products, quality, sales
from tillworks.plans.daily_sales import daily_sales, merge_daily_sales
from tillworks.plans.marts import sales_by_category
from tillworks.schemas import TRANSACTIONS, WEBLOGS
from tillworks.sources.store import Store
from tillworks.streaming.live_reports import live_category_revenue

AMOUNT_GROUPS = [
    [10.0, 1e20],
    [10.0, 2e6, 6e19, 6e19],
    [0.01, 9e24, 9e24, 3e25],
    [1e9 + 0.125, 1.5e300],
]


def exact_total(amounts):
    return sum(map(as_printed, amounts))


def make_grouped_orders(groups):
    return [
        order(category=str(n), total_amount=a)
        for n, group in enumerate(groups)
        for a in group
    ]


def test_sums_and_means_handle_large_amounts(spark):
    discounted_orders = [
        order(category="z", discount_pct=discount) for discount in (0.1, 1e21)
    ]
    mart_df = sales_by_category(
        create_clean_df(
            spark, TRANSACTIONS, make_grouped_orders(AMOUNT_GROUPS) + discounted_orders
        )
    )
    *actual, discounted_row = sorted(mart_df.collect())
    expected = [
        (
            round_half_away_from_zero(exact_total(g)),
            round_half_away_from_zero(exact_total(g) / len(g)),
        )
        for g in AMOUNT_GROUPS
    ]
    assert [(row.total_revenue, row.avg_order_value) for row in actual] == [
        pytest.approx(metrics, rel=1e-15) for metrics in expected
    ]
    assert discounted_row.avg_discount == 5e20


def test_sum_preserves_cents_when_large_amounts_cancel(spark):
    groups = [
        [10.0, 1e20],
        [1e20, 10.005, -1e20],
        [1e300, -0.005, -1e300],
        [-1e9 - 0.25, 1e9],
    ]
    live_df = create_df(spark, TRANSACTIONS.live.types, make_grouped_orders(groups))
    actual = [
        row.live_revenue for row in sorted(live_category_revenue(live_df).collect())
    ]
    assert actual == [round_half_away_from_zero(exact_total(group)) for group in groups]


def test_stored_total_accumulates_large_amounts_across_merges(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for amounts in ([10.0, 6e19], [2e6, 6e19]):
        with store.change() as change:
            batch_df = create_clean_df(
                spark, TRANSACTIONS, make_grouped_orders([amounts])
            )
            merge_daily_sales(change, {TRANSACTIONS: batch_df}, uploaded=True)
    assert daily_sales(store).first().total_revenue == round_half_away_from_zero(
        exact_total(AMOUNT_GROUPS[1])
    )


def test_windows_and_rankings_handle_large_amounts(spark):
    amounts = {0: 6e19, 1: 6e19, 2: 2e6, 7: 1.8e20}
    rows = [
        order(order_date=at(days=day), total_amount=amount, product_id=f"P{day}")
        for day, amount in amounts.items()
    ]
    orders_df = create_clean_df(spark, TRANSACTIONS, rows)
    latest = max(sales.compute_revenue_trend(orders_df).collect())
    expected_sums = [
        round_half_away_from_zero(exact_total(list(amounts.values())[start:]))
        for start in (1, 0)
    ]
    assert [latest.revenue_7d, latest.revenue_mtd, latest.week_change_pct] == [
        *expected_sums,
        200.0,
    ]

    ranking = (
        products.compute_revenue_concentration(orders_df).orderBy("place").collect()
    )
    assert [row.product_id + row.abc_class for row in ranking] == [
        "P7A",
        "P0A",
        "P1A",
        "P2C",
    ]
    hits_df = create_clean_df(spark, WEBLOGS, [hit(at(days=7))] * 2)
    assert (
        journeys.attribute_revenue_linearly(hits_df, orders_df).first().credited_revenue
        == 1.8e20
    )


def test_order_total_check_handles_large_and_high_precision_amounts(spark):
    cases = [
        (1e20, 1e20, "match"),
        (1e20, 1.0000000000000002e20, "mismatch"),
        (1e33, 1e33, "match"),
        (1e33, 10.0, "mismatch"),
        (10.0, 1e33, "mismatch"),
        (1.0049999999999, 0.99, "match"),
        (1.0049999999999, 1.0100000001, "mismatch"),
    ]
    rows = [
        order(unit_price=price, total_amount=charged) for price, charged, _ in cases
    ]
    actual = quality.check_order_totals(
        create_clean_df(spark, TRANSACTIONS, rows)
    ).collect()
    assert [row.verdict for row in actual] == [verdict for *_, verdict in cases]
