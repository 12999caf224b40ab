import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, replace

from tests.llm.corpus import (
    collect_by_id,
    extra_columns_unchanged,
    create_docs_df,
    create_edge_case_df,
    table,
)
from tillworks.llm import jobs
from tillworks.llm.language import (
    ByteNetwork,
    TrainingConfig,
    identify_language,
    train_network,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"forward": ["abc", "def", "ghi"], "backward": ["cba", "fed", "ihg"]}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (i, generate_text(lang, 30, i), lang) for i in range(40) for lang in SYLLABLES
    ]
    rows += [(100, None, "silent"), (101, "12 !", "silent"), (None, "abc", None)]
    return train_network(
        table(spark, rows, LABELLED_SCHEMA), TrainingConfig(steps=60, window=32)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        ["a", "b", "c"], TrainingConfig(window=12, filters_per_width=3)
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(257, size=(6, 16))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, medium_shop):
    predictions_df = jobs.run_languages(spark, medium_shop).filter("held_out")
    eval_rows = predictions_df.join(
        jobs.read_table(spark, medium_shop), "doc_id"
    ).collect()
    assert len(eval_rows) > 200
    assert np.mean([row.lang == row.lang_pred for row in eval_rows]) > 0.97


def test_prediction_aggregates_over_full_text(spark, network):
    texts = [
        generate_text("forward", 2_000) + " " + generate_text("backward", 6_000),
        "defabc",
        "fedcba",
    ]
    actual = collect_by_id(identify_language(create_docs_df(spark, texts), network))
    assert [actual[i].lang_pred for i in range(3)] == [
        "backward",
        "forward",
        "backward",
    ]
    assert actual[0].score == pytest.approx(0.75, abs=0.02)


def test_edge_case_rows(spark, network):
    assert network.languages == sorted(SYLLABLES)
    docs = create_edge_case_df(spark).withColumn(
        "text", replace("text", lit("one"), lit("1?"))
    )
    rows = identify_language(docs, network).collect()
    assert len(rows) == docs.count() and extra_columns_unchanged(
        rows, replaced=["score"]
    )
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0.0) for doc_id in (1, 2, 3, 4)
    }
    assert all(0.5 <= row.score <= 1 for row in rows if row.lang_pred != "und")
    assert identify_language(table(spark, []), network).collect() == []


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0)), ([(1, "a", "only")], ("only", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, verdict):
    network = train_network(table(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_language(create_docs_df(spark, ["word"]), network).first()[-2:]
        == verdict
    )
