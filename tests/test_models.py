"""Test model accuracy on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.shop import (
    EdgeCaseDataGenerator,
    create_clean_df,
    create_df,
    order,
    post,
    review,
)
from tillworks.functions.times import parse_timestamp, timestamp_literal
from tillworks.models import (
    forecast,
    loss_risk,
    propensity,
    recommendations,
    segments,
    sentiment,
)
from tillworks.models.topics import review_topics
from tillworks.models.training import DEFAULT_CUTOFF
from tillworks.plans.cleaning import read_all_clean_history
from tillworks.plans.profiles import PROFILE_COLUMNS, customer_profiles
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS

AFTER_CUTOFF = (DEFAULT_CUTOFF + timedelta(days=1)).isoformat()


@pytest.fixture(scope="module")
def shop(spark, large_shop):
    return read_all_clean_history(spark, large_shop)


@pytest.fixture(scope="module")
def odd_shop(spark):
    return {
        feed: create_clean_df(
            spark, feed, EdgeCaseDataGenerator(seed=5).records(feed, 400)
        )
        for feed in FEEDS
    }


def earlier(feed):
    return parse_timestamp(col(feed.time_column).cast("string")) < timestamp_literal(
        DEFAULT_CUTOFF
    )


def overwrite_values_after_cutoff(df, feed, **values):
    return df.withColumns(
        {
            name: when(earlier(feed), col(name)).otherwise(value)
            for name, value in values.items()
        }
    )


def compute_roc_auc(df, label_col, score_col):
    labeled_pdf = df.dropna(subset=label_col).toPandas()
    y_true = labeled_pdf[label_col].astype(bool)
    positives = y_true.sum()
    negatives = (~y_true).sum()
    assert labeled_pdf[score_col].between(0, 1).all()
    u_statistic = (
        labeled_pdf[score_col].rank()[y_true].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / positives / negatives


def test_segments_are_compact_and_report_distance_to_centroid(shop):
    profiles_df = customer_profiles(shop)
    segments_pdf = (
        segments.segment_customers(profiles_df)
        .join(profiles_df, "customer_id")
        .toPandas()
    )
    features = np.log1p(segments_pdf[list(segments.FEATURES)].fillna(0).to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert len(segments_pdf) == profiles_df.count() and set(
        segments_pdf.segment
    ) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(segments_pdf.distance) == pytest.approx(
        distances[segments_pdf.index, segments_pdf.segment]
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (segments_pdf.distance**2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize(
    "orders", [[3, 3, 3], [None, 0, 7]], ids=["all alike", "two kinds"]
)
def test_fewer_distinct_profiles_than_clusters_get_one_segment_each(spark, orders):
    rows = [
        {"customer_id": str(i), "total_orders": count} for i, count in enumerate(orders)
    ]
    result = segments.segment_customers(
        create_df(spark, PROFILE_COLUMNS, rows)
    ).collect()
    assert len({row.segment for row in result}) == len({count or 0 for count in orders})
    assert [row.distance for row in result] == pytest.approx([0, 0, 0])


def test_recommendations_beat_popularity_baseline_on_held_out_orders(shop):
    orders_df = shop[TRANSACTIONS].dropna(subset="product_id")
    train_df = orders_df.where(earlier(TRANSACTIONS))
    test_df = orders_df.where(~earlier(TRANSACTIONS))
    purchased = defaultdict(set)
    new_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for row in train_df.collect():
        purchased[row.customer_id].add(row.product_id)
    for row in test_df.collect():
        if (
            row.customer_id in purchased
            and row.product_id not in purchased[row.customer_id]
        ):
            new_purchases[row.customer_id].add(row.product_id)
    recs_df = recommendations.recommend(train_df)
    for row in sorted(recs_df.collect()):
        recs_by_customer[row.customer_id].append(row)

    assert recs_by_customer.keys() == purchased.keys()
    for customer, rows in recs_by_customer.items():
        assert [row.place for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert len({row.product_id for row in rows} - purchased[customer]) == 10

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        bool(new & set([p for p in popular if p not in purchased[c]][:10]))
        for c, new in new_purchases.items()
    )
    hits = sum(
        any(row.product_id in new for row in recs_by_customer[c])
        for c, new in new_purchases.items()
    )
    assert hits >= 1.1 * baseline_hits
    assert recommendations.hit_rate(recs_df, train_df, test_df) == (
        hits,
        len(new_purchases),
    )


def test_recommends_fewer_than_ten_only_when_unpurchased_products_run_out(spark):
    purchased = {"all": range(14), "most": range(11), "one": [0], "": [13]}
    rows = [
        order(customer_id=c, product_id=f"P{p}")
        for c, products in purchased.items()
        for p in products
    ]
    result_df = recommendations.recommend(
        create_clean_df(spark, TRANSACTIONS, [*rows, order(product_id=None)])
    )
    assert Counter(row.customer_id for row in result_df.collect()) == {
        "most": 3,
        "one": 10,
        "": 10,
    }


def test_propensity_meets_auc_threshold(shop):
    predictions_df = propensity.predict_repeat_propensity(shop)
    assert compute_roc_auc(predictions_df, "bought_again", "probability") >= 0.7


def test_propensity_does_not_leak_post_cutoff_data(spark, medium_shop):
    full_history = read_all_clean_history(spark, medium_shop)
    pre_cutoff = {feed: df.where(earlier(feed)) for feed, df in full_history.items()}
    expected, actual = (
        sorted(propensity.predict_repeat_propensity(feeds).collect())
        for feeds in (full_history, pre_cutoff)
    )
    assert [row.probability for row in actual] == pytest.approx(
        [row.probability for row in expected]
    )


def test_propensity_respects_cutoff_and_label_window_boundaries(odd_shop, spark):
    epsilon = timedelta(microseconds=1)
    horizon = timedelta(days=14)
    offsets = {
        "a": [-epsilon, -epsilon, timedelta()],
        "b": [-epsilon, horizon - epsilon],
        "c": [-epsilon, horizon],
    }
    offsets["new"] = [timedelta()]
    rows = [
        order(customer_id=c, order_date=DEFAULT_CUTOFF + delta)
        for c, deltas in offsets.items()
        for delta in deltas
    ]
    predictions_df = propensity.predict_repeat_propensity(
        odd_shop | {TRANSACTIONS: create_clean_df(spark, TRANSACTIONS, rows)}
    )
    assert sorted(row[:3] for row in predictions_df.collect()) == [
        ("a", 2, True),
        ("b", 1, True),
        ("c", 1, False),
    ]


def test_loss_risk_meets_auc_threshold_and_is_calibrated(shop):
    predictions_df = loss_risk.predict_loss_risk(shop[TRANSACTIONS])
    assert compute_roc_auc(predictions_df, "lost", "risk") >= 0.62
    calibration_error = avg("risk") - avg(col("lost").cast("int"))
    assert abs(predictions_df.dropna().agg(calibration_error).first()[0]) <= 0.07


def test_loss_risk_scores_all_edge_case_orders_without_target_leakage(odd_shop):
    orders_df = odd_shop[TRANSACTIONS]
    masked_df = overwrite_values_after_cutoff(
        orders_df, TRANSACTIONS, status="refunded", delivery_date=None
    )
    risks, masked_risks = (
        sorted(row.risk for row in loss_risk.predict_loss_risk(df).collect())
        for df in (orders_df, masked_df)
    )
    assert len(risks) == orders_df.where(~earlier(TRANSACTIONS)).count()
    assert all(0 <= risk <= 1 for risk in risks) and masked_risks == pytest.approx(
        risks
    )


def test_review_polarity_beats_majority_baseline_and_meets_macro_recall_threshold(shop):
    predictions_pdf = sentiment.predict_review_polarity(shop[REVIEWS]).toPandas()
    is_correct = predictions_pdf.polarity == predictions_pdf.predicted
    assert is_correct.groupby(predictions_pdf.polarity).mean().mean() >= 0.45
    assert (
        is_correct.mean()
        >= predictions_pdf.polarity.value_counts(normalize=True).max() + 0.1
    )


def test_review_polarity_uses_full_text_and_ignores_case_and_post_cutoff_ratings(spark):
    train_rows = [
        review(rating=1, review_text="flimsy"),
        review(rating=5, review_text="sturdy"),
    ] * 5
    texts = {
        "upper": "FLIMSY!",
        "long": "well " * 20_000 + "flimsy",
        "good": "Sturdy",
        "empty": "",
    }
    test_rows = [
        review(review_id=name, review_text=text, rating=3, review_date=AFTER_CUTOFF)
        for name, text in texts.items()
    ]
    reviews_df = create_clean_df(
        spark, REVIEWS, [*train_rows, *test_rows, review(review_date="n/a")]
    )
    predictions = {
        row.review_id: row.predicted
        for row in sentiment.predict_review_polarity(reviews_df).collect()
    }
    assert predictions.pop("empty") in ("negative", "positive")
    assert predictions == {"upper": "negative", "long": "negative", "good": "positive"}


def test_review_polarity_learns_rare_word_in_large_vocabulary(spark):
    filler = " ".join(f"w{i}" for i in range(300_000))
    train_rows = [
        review(rating=1, review_text=f"{filler} flimsy"),
        review(review_text=filler),
    ]
    test_row = review(review_text="flimsy", review_date=AFTER_CUTOFF)
    predictions_df = sentiment.predict_review_polarity(
        create_clean_df(spark, REVIEWS, [*train_rows, test_row])
    )
    assert predictions_df.first().predicted == "negative"


def test_post_sentiment_beats_majority_baseline(shop):
    predictions_pdf = sentiment.predict_post_sentiment(shop[SOCIAL]).dropna().toPandas()
    baseline_accuracy = predictions_pdf.label.value_counts(normalize=True).max()
    assert (
        predictions_pdf.label == predictions_pdf.predicted
    ).mean() >= baseline_accuracy + 0.1


def test_post_sentiment_imputes_only_invalid_labels(spark):
    rows = [
        post(sentiment="negative", content="", hashtags=["#Broken"]),
        post(sentiment="positive", content="😀"),
        post(
            post_id="shouted",
            sentiment="POSITIVE",
            content="",
            hashtags=["#broken", None],
        ),
        post(post_id="undated", sentiment="neutral", content="😀", posted_at=None),
    ]
    assert sorted(
        sentiment.predict_post_sentiment(create_clean_df(spark, SOCIAL, rows)).collect()
    ) == [
        ("shouted", None, "negative", "negative"),
        ("undated", "neutral", "positive", "neutral"),
    ]


def test_forecast_beats_trailing_mean_baseline(shop):
    orders_df = shop[TRANSACTIONS].dropna(subset=["category", "order_date"])
    daily_counts = Counter(
        (row.category, row.order_date.date()) for row in orders_df.collect()
    )
    cutoff_date = DEFAULT_CUTOFF.date()
    result = forecast.demand_forecast(orders_df).collect()
    assert len(result) == 14 * len(
        {category for category, day in daily_counts if day < cutoff_date}
    )
    error = baseline_error = 0
    for category, day, actual, estimate in result:
        assert actual == daily_counts[category, day] and estimate >= 0
        baseline = (
            sum(
                daily_counts[category, cutoff_date - timedelta(lag)]
                for lag in range(1, 29)
            )
            / 28
        )
        error = error + abs(estimate - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert error <= 0.9 * baseline_error


def test_forecast_does_not_leak_post_cutoff_data(odd_shop):
    orders_df = odd_shop[TRANSACTIONS]
    full_result, pre_cutoff_result = (
        sorted(forecast.demand_forecast(df).drop("actual_orders").collect())
        for df in (orders_df, orders_df.where(earlier(TRANSACTIONS)))
    )
    assert full_result == pre_cutoff_result


def test_review_topics_recovers_synthetic_topics_and_rating_gaps(spark):
    topics_by_language = {
        "en": ["parcel courier van depot late", "price coupon bill cost offer"],
        "fr": ["colis livreur camion dépôt retard", "prix remise facture coût offre"],
    }
    rng = random.Random(0)
    rows = [review(language=None, product_id=None, review_text="")]
    for language, (delivery, price) in topics_by_language.items():
        for words, rating, count in ((delivery, 1, 60), (price, 5, 40)):
            texts = [
                " ".join(["the", *rng.sample(words.split(), 4)]) for _ in range(count)
            ]
            rows += [
                review(language=language, rating=rating, review_text=text)
                for text in texts
            ]
    result = review_topics(create_clean_df(spark, REVIEWS, rows)).collect()
    assert sum(row.reviews for row in result) == len(rows)
    by_topic = {(row.language, row.topic): row for row in result}
    for language, expected_topics in topics_by_language.items():
        for topic, words in enumerate(expected_topics, 1):
            assert set(by_topic[language, topic].topic_words.split()[:5]) == set(
                words.split()
            )
        assert by_topic[language, 1].rating_gap < 0 < by_topic[language, 2].rating_gap


def test_review_topics_uses_all_topic_words_finds_rare_topics_and_excludes_sentiment(
    spark,
):
    rng, rows = random.Random(1), []
    sentiment_words = {
        1: "awful poor nasty grim".split(),
        5: "great fine super neat".split(),
    }
    for topic, count in (("parcel", 1_000), ("price", 980), ("niche", 20)):
        words = [f"{topic}{i}" for i in range(5 if count < 100 else 12)]
        for _ in range(count):
            rating = rng.choice([1, 5])
            text = " ".join(
                ["the", *rng.sample(words, 4), *rng.sample(sentiment_words[rating], 2)]
            )
            rows.append(review(product_id=topic, rating=rating, review_text=text))
    rows += [review(product_id="terse", review_text=f"parcel{i}") for i in range(12)]
    result = review_topics(create_clean_df(spark, REVIEWS, rows)).collect()
    assert sorted(
        (r.topic, r.topic_words[:5], r.product_id, r.reviews) for r in result
    ) == [
        (1, "parce", "parcel", 1_000),
        (1, "parce", "terse", 12),
        (2, "price", "price", 980),
        (3, "niche", "niche", 20),
    ]


def test_review_topics_finds_five_expected_english_topics(shop):
    topics_df = review_topics(shop[REVIEWS].where("language = 'en'")).dropna(
        subset="topic"
    )
    labels = [
        set(row[0].split())
        for row in topics_df.select("topic_words").distinct().collect()
    ]
    keywords = {"courier", "price", "battery", "support", "size"}
    assert (
        len(labels) == 5
        and {word for label in labels for word in label & keywords} == keywords
    )
