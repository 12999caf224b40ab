"""Boundary tests for the analytics jobs, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.shop import (
    NAN,
    START,
    at,
    hit,
    make_message,
    order,
    payload,
    post,
    review,
    write_shop_tables,
)
from tillworks.analytics import (
    customers,
    journeys,
    products,
    quality,
    sales,
    social,
    web,
)
from tillworks.plans import warehouse
from tillworks.schemas import TRANSACTIONS

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a job on the given records and collects sorted row tuples."""

    def run_job(job, hits=(), orders=(), reviews=(), posts=(), live=()):
        messages = [
            make_message("transactions", n, payload(TRANSACTIONS, o))
            for n, o in enumerate(live)
        ]
        raw = {
            "weblogs": hits,
            "transactions": orders,
            "reviews": reviews,
            "social": posts,
        }
        shop = write_shop_tables(
            tmp_path, topic_messages=messages, **{f"raw_{n}": r for n, r in raw.items()}
        )
        rows = map(tuple, job(spark, shop).collect())
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


def test_feed_coverage_counts_trimmed_and_blank_ids_of_clean_rows(answer):
    assert answer(
        customers.run_customer_feed_coverage,
        hits=[hit(), hit(customer_id="")],
        orders=[
            order(customer_id=" C1", total_amount=1.005),
            order(customer_id="", quantity=0),
        ],
        reviews=[review(customer_id="c1")],
    ) == [
        (False, False, True, False, 1, 0, 0.0),
        (True, False, False, False, 1, 0, 0.0),
        (True, True, False, False, 1, 1, 1.01),
    ]


def test_timeline_breaks_ties_by_feed_and_id_with_nulls_last(answer):
    actual = answer(
        customers.run_customer_timeline,
        hits=[hit(session_id=None), hit(), hit(), hit(timestamp="n/a")],
        orders=[order()],
        posts=[post(posted_at=(START + ONE_MICROSECOND).isoformat())],
    )
    assert [(row[1], *row[3:]) for row in actual] == [
        (1, "transactions", "T1", None),
        (2, "weblogs", "S1", 0),
        (3, "weblogs", "S1", 0),
        (4, "weblogs", None, 0),
        (5, "social", "O1", 1),
    ]


def test_rfm_assigns_tied_customers_their_lowest_quintile(answer):
    buyers = {
        "a": (0, 1.001),
        "b": (0, 1.004),
        "c": (0, 1.005),
        "d": (1, 9.0),
        "e": (3, 4.5),
    }
    orders = [
        order(customer_id=customer_id, order_date=at(days=day), total_amount=amount)
        for customer_id, (day, amount) in buyers.items()
    ]
    assert answer(customers.run_rfm_scores, orders=[*orders, orders[-1]]) == [
        ("a", 3, 1, 1.0, 1, 1, 1),
        ("b", 3, 1, 1.0, 1, 1, 1),
        ("c", 3, 1, 1.01, 1, 1, 3),
        ("d", 2, 1, 9.0, 4, 1, 4),
        ("e", 0, 2, 9.0, 5, 5, 4),
    ]


def test_cohort_week_ends_on_sunday(answer):
    monday = datetime(2025, 3, 10)
    orders = [
        order(customer_id=customer_id, order_date=monday - ONE_MICROSECOND)
        for customer_id in "abc"
    ]
    orders += [
        order(customer_id=customer_id, order_date=monday) for customer_id in "aabz"
    ]
    assert answer(customers.run_weekly_cohort_retention, orders=orders) == [
        (date(2025, 3, 3), 0, 3, 3, 100.0, 30.0),
        (date(2025, 3, 3), 1, 3, 2, 66.67, 30.0),
        (date(2025, 3, 10), 0, 1, 1, 100.0, 10.0),
    ]


def test_abandoned_cart_grace_period_bounds_are_inclusive(answer):
    end = at(hours=25)
    order_times = {
        "early": START - ONE_MICROSECOND,
        "first": START,
        "last": end,
        "late": end + ONE_MICROSECOND,
    }
    assert answer(
        journeys.run_abandoned_carts,
        hits=[
            hit(at(hours=h), customer_id=customer_id, page="/cart")
            for customer_id in order_times
            for h in (0, 1)
        ],
        orders=[
            order(customer_id=customer_id, order_date=time)
            for customer_id, time in order_times.items()
        ],
    ) == [
        (customer_id, "S1", START, at(hours=1), 2) for customer_id in ("early", "late")
    ]


def test_order_attribution_uses_inclusive_24_hour_lookback(answer):
    order_times = [
        START - ONE_MICROSECOND,
        START,
        at(hours=24),
        at(hours=24) + ONE_MICROSECOND,
        None,
    ]
    actual = answer(
        journeys.run_order_attribution,
        hits=[
            hit(session_id=None),
            hit(device=None),
            hit(device="tablet"),
            hit(session_id="S2"),
        ],
        orders=[
            order(transaction_id=str(n), order_date=time)
            for n, time in enumerate(order_times)
        ],
    )
    no_match = (None,) * 4
    best_match = (START, "S1", "tablet", "/home")
    assert [row[4:] for row in actual] == [
        no_match,
        best_match,
        best_match,
        no_match,
        no_match,
    ]


def test_review_purchase_check_counts_only_orders_at_or_before_review(answer):
    earlier = (START - ONE_MICROSECOND).isoformat()
    reviews = [
        review(review_id="a"),
        review(review_id="b", review_date=earlier, verified_purchase=True),
        review(review_id="c", review_date=earlier),
        review(review_id="d", product_id=None, verified_purchase=True),
        review(review_id="e", review_date="n/a"),
    ]
    orders = [order(), order(), order(product_id=None)]
    actual = answer(journeys.run_review_purchase_check, reviews=reviews, orders=orders)
    assert [row[4:] for row in actual] == [
        (2, START, "confirmed"),
        (0, None, "unsupported"),
        (0, None, "unclaimed"),
        *[(0, None, "unknown")] * 2,
    ]


def test_each_hit_counts_as_page_transition_or_exit(answer):
    hits = [hit(), hit(), hit(at(seconds=1.5), page="/cart"), hit(session_id="S2")]
    assert answer(web.run_page_transitions, hits=[*hits, hit(session_id=None)]) == [
        ("/cart", None, 1, 1.0, None),
        ("/home", None, 1, 1 / 3, None),
        ("/home", "/cart", 1, 1 / 3, 1.5),
        ("/home", "/home", 1, 1 / 3, 0.0),
    ]


def test_page_health_uses_discrete_percentiles_and_inclusive_status_ranges(answer):
    statuses = [399, 400, 499, 500, 599, 600] + [200] * 14
    hits = [
        hit(status_code=code, response_time_ms=n) for n, code in enumerate(statuses, 1)
    ]
    assert answer(web.run_page_health_daily, hits=[*hits, hit(timestamp="")]) == [
        (None, "/home", 1, 0, 0, 100, 100, 100, 100),
        (START.date(), "/home", 20, 2, 2, 10, 19, 20, 20),
    ]


def test_revenue_trend_uses_calendar_windows_and_rounds_after_aggregation(answer):
    amounts = {
        datetime(2025, 2, 28): 8.0,
        datetime(2025, 3, 1): 0.004,
        datetime(2025, 3, 7): 1.004,
    }
    orders = [
        order(order_date=day, total_amount=amount) for day, amount in amounts.items()
    ]
    assert [
        row[3:] for row in answer(sales.run_category_revenue_trend, orders=orders)
    ] == [
        (8.0, 8.0, 8.0, None),
        (0.0, 8.0, 0.0, None),
        (1.0, 1.01, 1.01, -87.45),
    ]


def test_sales_cube_distinguishes_data_nulls_from_subtotal_nulls(answer):
    cube = answer(
        sales.run_sales_cube, orders=[order(), order(category=None, status="refunded")]
    )
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (11, 15)] == [
        (11, None, None, None, None, 1, 1, 1, 10.0, 0.0),
        (11, None, "Games", None, None, 1, 1, 0, 10.0, 10.0),
        (15, None, None, None, None, 2, 1, 1, 20.0, 10.0),
    ]


def test_delivery_times_use_calendar_days_and_inclusive_p90_threshold(answer):
    midnight = datetime(2025, 3, 10)
    delivery_dates = [START] * 8 + [
        midnight,
        at(days=30),
        START - ONE_MICROSECOND,
        None,
    ]
    orders = [
        order(delivery_date=time, shipping_city="A") for time in delivery_dates
    ] + [order()]
    assert answer(sales.run_delivery_times, orders=orders) == [
        (None, None, 1, 1, 0, None, None),
        (None, "A", 12, 1, 1, 3.1, 1),
    ]


def test_top_products_rank_by_rounded_revenue_with_share_of_full_category(answer):
    orders = [order(product_id=product_id) for product_id in "abcdefghij"]
    orders += [
        order(product_id="k", total_amount=10.004),
        order(product_id="k", category=None),
    ]
    reviews = [review(product_id="k", rating=rating) for rating in (1, 2, 2)]
    assert answer(
        products.run_top_products_per_category, orders=orders, reviews=reviews
    ) == [
        (None, 1, "k", 10.0, 100.0, 1.67),
        *[
            ("Games", rank, product_id, 10.0, 9.09, None)
            for rank, product_id in enumerate("abcdefghij", 1)
        ],
    ]


def test_abc_class_changes_when_preceding_share_reaches_80_and_95_percent(answer):
    amounts = {"a": 0.4, "b": 0.404, "c": 0.15, "d": 0.05}
    orders = [
        order(product_id=product_id, total_amount=amount)
        for product_id, amount in amounts.items()
    ]
    assert answer(products.run_product_revenue_concentration, orders=orders) == [
        ("a", 0.4, 1, 0.4, "A"),
        ("b", 0.4, 2, 0.8, "A"),
        ("c", 0.15, 3, 0.95, "B"),
        ("d", 0.05, 4, 1.0, "C"),
    ]


def test_hashtags_are_deduplicated_per_post_ignoring_case(answer):
    posts = [
        post(hashtags=["#É", "#é", None], sentiment="negative", likes=2**40),
        post(hashtags=["#é"], sentiment="POSITIVE", customer_id="C1 "),
        post(hashtags=[]),
    ]
    actual = answer(social.run_hashtag_sentiment, posts=posts)
    assert actual == [("#é", "forum", 2, 1, 2**40, 0, 1, -0.5)]


def test_duplicate_ids_are_classified_as_copy_edit_or_collision(answer):
    assert answer(
        quality.run_repeated_ids,
        orders=[
            order(unit_price=NAN),
            order(unit_price=NAN, customer_id=" C1"),
            order(quantity=0),
        ],
        reviews=[review(), review(customer_id="C2"), review(review_id="alone")],
        posts=[post(hashtags=["a", "b"]), post(hashtags=["b", "a"])],
    ) == [
        ("reviews", "R1", 2, 2, 2, "collision"),
        ("social", "O1", 2, 2, 1, "edit"),
        ("transactions", "T1", 2, 1, 1, "copy"),
    ]


def test_reconciliation_returns_first_matching_verdict(answer):
    batch = [order(transaction_id=txn_id) for txn_id in "bccde"] + [order(status=None)]
    overrides = {
        "a": {},
        "c": {},
        "d": {"total_amount": None},
        "e": {"status": "pending"},
    }
    live = [
        order(transaction_id=txn_id, **fields) for txn_id, fields in overrides.items()
    ]
    live += [order(status=None), order(total_amount=1.0)]
    assert answer(quality.run_batch_live_reconciliation, orders=batch, live=live) == [
        ("T1", 1, 10.0, 10.0, "equal"),
        ("a", 0, None, 10.0, "live_only"),
        ("b", 1, 10.0, None, "batch_only"),
        ("c", 2, 20.0, 10.0, "repeated"),
        ("d", 1, 10.0, None, "amount_differs"),
        ("e", 1, 10.0, 10.0, "status_differs"),
    ]


def test_unified_revenue_prefers_batch_over_live_orders(answer):
    batch = [order(status="refunded"), *[order(transaction_id="both")] * 2]
    live = [
        order(),
        order(transaction_id="both"),
        order(transaction_id="x", total_amount=-20.005),
    ]
    live.append(order(transaction_id="y", category=None, total_amount=None))
    actual = answer(quality.run_unified_category_revenue, orders=batch, live=live)
    assert actual == [(None, 0, 1, None), ("Games", 2, 1, -0.01)]


def test_constraint_limits_are_inclusive(answer):
    posts = [
        post(post_id="", platform="😀" * 20, likes=-(2**31)),
        *[post(platform="x" * 21, likes=2**31 - 1)] * 2,
        post(likes=2**31),
    ]
    hits = [hit(session_id=None, device=None)] * 2
    assert answer(warehouse.run_constraint_violations, posts=posts, hits=hits) == [
        ("clean_social", "likes", "out_of_range", 1),
        ("clean_social", "platform", "too_long", 2),
        ("clean_social", "post_id", "repeated_key", 2),
        ("clean_weblogs", "session_id", "null_key", 2),
        ("traffic_by_device", "device", "null_key", 1),
    ]
