"""Analytics tests on small inputs with hand-calculated expected results."""

from datetime import timedelta

from tests.shop import NAN, START, at, create_clean_df, create_df, hit, order, post
from tillworks.analytics import catalog, customers, feeds, journeys, web
from tillworks.schemas import SOCIAL, TRANSACTIONS, WEBLOGS


def test_spend_history_supports_point_in_time_queries(spark):
    orders_df = create_clean_df(
        spark, TRANSACTIONS, [order(), order(order_date=at(days=2))]
    )
    history_df = customers.spend_history(orders_df)

    def get_total_spent(days):
        snapshot_df = customers.get_spend_as_of(
            history_df, START.date() + timedelta(days)
        )
        return [row.total_spent for row in snapshot_df.collect()]

    assert [get_total_spent(days) for days in (-1, 1, 2)] == [[], [10.0], [20.0]]


def test_second_order_curve_treats_recent_buyers_as_censored(spark):
    order_days = {"quick": [0, 0, 2, 3], "slow": [0, 10], "recent": [5], "gone": [0]}
    rows = [
        order(customer_id=c, order_date=at(days=d))
        for c, offsets in order_days.items()
        for d in offsets
    ]
    curve_df = customers.compute_second_order_curve(
        create_clean_df(spark, TRANSACTIONS, rows)
    )
    actual = curve_df.select(
        "days", "watched", "returned", "waiting", "returned_share"
    ).collect()
    assert sorted(actual) == [
        (2, 4, 1, 0, 0.25),
        (5, 3, 0, 1, 0.25),
        (10, 2, 1, 1, 0.625),
    ]


def test_linear_attribution_uses_inclusive_24_hour_lookback(spark):
    hit_times = {"/stale": at(seconds=-1), "/first": START, "/both": at(hours=24)}
    hits_df = create_clean_df(
        spark, WEBLOGS, [hit(time, page=page) for page, time in hit_times.items()]
    )
    orders = [
        order(order_date=at(hours=24), total_amount=10.0),
        order(order_date=at(hours=25), total_amount=3.0),
        order(customer_id="no hits"),
        order(order_date=None),
    ]
    actual = journeys.attribute_revenue_linearly(
        hits_df, create_clean_df(spark, TRANSACTIONS, orders)
    ).collect()
    revenue_by_page = {row.page: row.credited_revenue for row in actual}
    assert revenue_by_page == {"/stale": 0, "/first": 5, "/both": 8}


def test_peak_concurrency_counts_visits_at_both_endpoints_and_in_every_spanned_hour(
    spark,
):
    hit_minutes = {"long": [0, 25, 50], "touching": [50, 55], "instant": [10]}
    rows = [
        hit(at(minutes=m), customer_id=c)
        for c, offsets in hit_minutes.items()
        for m in offsets
    ]
    concurrency_df = web.compute_peak_concurrency(
        web.visits(create_clean_df(spark, WEBLOGS, rows))
    )
    assert sorted(concurrency_df.collect()) == [
        (at(minutes=-30), 2, 2, at(minutes=10)),
        (at(minutes=30), 2, 2, at(minutes=50)),
    ]


def test_session_converts_only_when_funnel_steps_are_in_order(spark):
    pages_by_session = {
        "in order": ["/cart", "/product", "/cart", "/checkout", "/cart"],
        "cart too late": ["/cart", "/product", "/checkout", "/cart"],
        "no product": ["/cart", "/checkout"],
    }
    rows = [
        hit(at(minutes=step), session_id=session_id, page=page)
        for session_id, pages in pages_by_session.items()
        for step, page in enumerate(pages)
    ]
    funnel_df = web.compute_conversion_funnel(create_clean_df(spark, WEBLOGS, rows))
    assert funnel_df.collect() == [("mobile", 3, 2, 2, 1, 33.33)]


def test_catalog_uses_most_frequent_label_and_median_price(spark):
    sales = [
        ("Mug", 5.0),
        ("MUG", 7.0),
        ("Mug", 900.0),
        (None, NAN),
        (None, None),
        (None, NAN),
    ]
    rows = [
        order(product_name=name, unit_price=price, category=None)
        for name, price in sales
    ]
    (product,) = catalog.build_product_catalog(
        create_clean_df(spark, TRANSACTIONS, rows)
    ).collect()
    assert (product.product_name, product.product_name_variants) == ("Mug", 2)
    assert (product.category, product.category_variants, product.median_price) == (
        None,
        0,
        7.0,
    )


def test_column_profile_distinguishes_nulls_from_blanks(spark):
    columns = {"text": "string", "amount": "double", "tags": "array<string>"}
    values = [("é😀", -2.0, ["a"]), (" ", NAN, []), (None, 3.0, None)]
    df = create_df(spark, columns, [dict(zip(columns, row)) for row in values])
    assert feeds.profile_columns(df).collect() == [
        ("text", 3, 1, 1, 1.0, 2.0),
        ("amount", 3, 0, 1, -2.0, 3.0),
        ("tags", 3, 1, 1, 0.0, 1.0),
    ]


def test_drift_detects_renamed_label_and_ignores_volume_change(spark):
    history_df = create_clean_df(
        spark, SOCIAL, [post(platform="forum"), post(platform="video")] * 5
    )
    uploads_df = create_clean_df(
        spark, SOCIAL, [post(platform="forum"), post(platform="Video")]
    )
    drift_df = feeds.compute_label_drift({SOCIAL: history_df}, {SOCIAL: uploads_df})
    actual = {row.column_name: tuple(row[-3:]) for row in drift_df.collect()}
    assert (actual["platform"], actual["sentiment"]) == (
        (1, 0.5, "Video"),
        (0, 0.0, "neutral"),
    )
