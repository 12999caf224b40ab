"""Test profiles, marts and reports on small inputs with hand-calculated expected results."""

import csv
import math

from tests.shop import NAN, create_clean_df, hit, order, post, review
from tillworks.plans import marts, reports
from tillworks.plans.profiles import PROFILE_COLUMNS, customer_profiles
from tillworks.schemas import REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS


def build_profiles(spark, hits, orders=(), reviews=(), posts=()):
    feeds = {WEBLOGS: hits, TRANSACTIONS: orders, REVIEWS: reviews, SOCIAL: posts}
    return customer_profiles(
        {feed: create_clean_df(spark, feed, list(rows)) for feed, rows in feeds.items()}
    )


def customers(report_df):
    return [row.customer_id for row in report_df.collect()]


def test_profile_combines_feeds_without_join_fanout(spark):
    profiles_df = build_profiles(
        spark,
        hits=[
            hit(),
            hit(page="/cart", response_time_ms=201),
            hit(session_id=None, device=None),
        ],
        orders=[
            order(total_amount=1.0),
            order(total_amount=1.01, status="refunded", category=None),
        ],
        reviews=[review(rating=5), review(rating=4), review(rating=4)],
        posts=[post(likes=2**40), post(likes=1, platform="blog")],
    )
    assert dict(profiles_df.dtypes) == PROFILE_COLUMNS
    assert tuple(profiles_df.first()) == (
        *("C1", 2, 2, 401 / 3, 1),
        *(2, 2.01, 1.01, 1.01, 1),
        *(3, 4.33, None),
        *(2, 2, 2**40 + 1, None),
    )


def test_only_visitors_have_a_profile_and_missing_feeds_are_null(spark):
    (profile,) = build_profiles(spark, [hit()], [order(customer_id="C2")]).collect()
    assert profile.customer_id == "C1"
    assert set(profile[5:]) == {None}


def test_null_spend_sorts_first_in_top_customers_and_last_in_top_spenders(spark):
    customer_ids = [f"C{i:02d}" for i in range(12)]
    profiles_df = build_profiles(
        spark,
        [hit(customer_id=c) for c in customer_ids],
        [order(customer_id=c) for c in customer_ids[:-1]],
    )
    assert customers(reports.top_customers(profiles_df)) == [
        customer_ids[-1],
        *customer_ids[:9],
    ]
    assert customers(reports.top_spenders(profiles_df)) == customer_ids[:10]


def test_high_value_customers_must_exceed_threshold_after_rounding(spark):
    spend_by_customer = {"A": 50_000.004, "B": 50_000.005, "C": 60_000.0}
    orders = [
        order(customer_id=c, total_amount=spend)
        for c, spend in spend_by_customer.items()
    ]
    profiles_df = build_profiles(spark, [hit(customer_id=c) for c in "ABCD"], orders)
    assert customers(reports.high_value_customers(profiles_df)) == ["C", "B"]


def test_engagement_counts_null_as_zero_but_reports_it_as_null(spark):
    profiles_df = build_profiles(
        spark,
        [hit(customer_id=c) for c in "ABC"],
        reviews=[review(customer_id="B")],
        posts=[post(customer_id="C")] * 2,
    )
    result_df = reports.engaged_customers(profiles_df).select(
        "customer_id", "total_reviews", "total_posts"
    )
    assert result_df.collect() == [("C", None, 2), ("B", 1, None), ("A", None, None)]


def test_product_mart_includes_only_sold_products_and_counts_orders_not_units(spark):
    orders = [order(quantity=3), order(product_id="unreviewed"), order(product_id=None)]
    reviews = [
        review(),
        review(rating=5),
        review(product_id="unsold"),
        review(product_id=None),
    ]
    mart_df = marts.product_performance(
        create_clean_df(spark, TRANSACTIONS, orders),
        create_clean_df(spark, REVIEWS, reviews),
    )
    assert reports.top_products(mart_df).collect() == [
        ("P1", 1, 10.0, 4.5, 2),
        ("unreviewed", 1, 10.0, None, None),
        (None, 1, 10.0, None, None),
    ]


def test_avg_discount_rounds_to_four_decimals_and_propagates_nan(spark):
    discounts = {"tie": [0.0001, 0.0], "none": [None], "broken": [0.1, NAN]}
    rows = [
        order(category=name, discount_pct=d)
        for name, values in discounts.items()
        for d in values
    ]
    mart_df = marts.sales_by_category(create_clean_df(spark, TRANSACTIONS, rows))
    result = {row.category: row.avg_discount for row in mart_df.collect()}
    assert math.isnan(result.pop("broken"))
    assert result == {"tie": 0.0001, "none": None}


def test_rounded_shares_are_not_adjusted_to_sum_to_100(spark):
    orders_df = create_clean_df(
        spark, TRANSACTIONS, [order(payment_method=m) for m in ("a", "b", None)]
    )
    shares_df = reports.payment_share(marts.payment_methods(orders_df))
    assert [row.pct_share for row in shares_df.collect()] == [33.33] * 3


def test_device_share_is_null_without_sessions(spark):
    hits_df = create_clean_df(spark, WEBLOGS, [hit(session_id=None)])
    assert reports.device_share(marts.traffic_by_device(hits_df)).first() == (
        "mobile",
        0,
        100.0,
        None,
    )


def test_sales_export_is_sorted_by_revenue_descending(spark, tmp_path):
    rows = [
        order(category=str(n), total_amount=float(n * 7 % 31)) for n in range(1, 31)
    ]
    mart_df = marts.sales_by_category(create_clean_df(spark, TRANSACTIONS, rows))
    assert marts.export_mart(marts.SALES, mart_df, str(tmp_path)) == 30
    files = sorted(tmp_path.rglob("*.csv"))
    records = [
        record
        for path in files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert [float(record["total_revenue"]) for record in records] == list(
        range(30, 0, -1)
    )
