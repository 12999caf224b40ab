import pytest

from tests.shop import (
    NAN,
    START,
    create_clean_df,
    create_df,
    hit,
    order,
    post,
    review,
    write_upload,
)
from tillworks.operators.cleaning import RULES, audit, clean
from tillworks.plans.cleaning import cleaning_job, read_clean
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS

RECORD_FACTORIES = {WEBLOGS: hit, TRANSACTIONS: order, REVIEWS: review, SOCIAL: post}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_null_required_column_drops_row_and_is_reported_in_audit(spark, feed):
    rows = [RECORD_FACTORIES[feed](), {}] + [
        RECORD_FACTORIES[feed](**{column: None}) for column in RULES[feed]
    ]
    raw_df = create_df(spark, feed.columns, rows)
    assert clean(raw_df, feed).count() == 1
    first_rule = next(iter(RULES[feed]))
    outcomes = {row.outcome: row.row_count for row in audit(raw_df, feed).collect()}
    assert outcomes == {"kept": 1, **dict.fromkeys(RULES[feed], 1), first_rule: 2}


def test_amounts_and_quantities_must_be_positive(spark):
    rows = [order(total_amount=amount) for amount in (0.0, -1.0, NAN, 0.01)]
    rows += [order(quantity=quantity) for quantity in (0, -1)]
    assert [
        row.total_amount for row in create_clean_df(spark, TRANSACTIONS, rows).collect()
    ] == [0.01]


def test_reviews_require_rating_from_one_to_five_and_allow_empty_text(spark):
    rows = [review(rating=rating, review_text="") for rating in (0, 1, 5, 6)]
    assert [row.rating for row in create_clean_df(spark, REVIEWS, rows).collect()] == [
        1,
        5,
    ]


def test_trims_only_ascii_spaces_from_customer_id(spark):
    rows = [
        post(customer_id=customer_id)
        for customer_id in (" C1 ", "  ", "\tC1", "\xa0c1")
    ]
    actual = [row.customer_id for row in create_clean_df(spark, SOCIAL, rows).collect()]
    assert actual == ["C1", "", "\tC1", "\xa0c1"]


def test_keeps_hit_with_unparseable_timestamp(spark):
    hits_df = create_clean_df(spark, WEBLOGS, [hit(), hit(timestamp="n/a")])
    assert [row.timestamp for row in hits_df.collect()] == [START, None]


def test_cleaning_keeps_duplicates_fills_null_status_and_is_idempotent(spark):
    clean_df = create_clean_df(
        spark, TRANSACTIONS, [order(status=None, customer_id=" C1")] * 2
    )
    assert [row.status for row in clean_df.collect()] == ["unknown", "unknown"]
    assert clean(clean_df, TRANSACTIONS).collect() == clean_df.collect()


def test_cleaning_job_overwrites_previous_output(spark, tmp_path):
    for feed, make_record in RECORD_FACTORIES.items():
        write_upload(
            tmp_path / "uploads",
            feed,
            "monday",
            [make_record(), make_record(customer_id=None)],
        )
    for _ in range(2):
        counts = cleaning_job(spark, f"{tmp_path}/uploads", f"{tmp_path}/clean")
        assert counts == dict.fromkeys(FEEDS, (2, 1))
        assert [
            read_clean(spark, f"{tmp_path}/clean", feed).count() for feed in FEEDS
        ] == [1] * 4
