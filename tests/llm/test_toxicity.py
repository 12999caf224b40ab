"""The insults in this file are synthetic test data."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    extra_columns_unchanged,
    create_docs_df,
    create_edge_case_df,
    generate_words,
    table,
)
from tillworks.llm import jobs
from tillworks.llm.fuzzy import LexiconAutomaton, TokenizedTexts, max_edit_distance
from tillworks.llm.lexicon import Lexicon, learn_lexicon
from tillworks.llm.toxicity import drop_toxic, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon({"nitwit": 1_000, "dunce": 800, "oaf": 200}, spellings={"dance": 0})


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(st.text("abé", min_size=1, max_size=8), max_size=8),
    st.lists(st.text("abéx", min_size=1, max_size=10), max_size=30),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    expected = []
    for word in words:
        candidates = [
            (d, t)
            for t in terms
            if (d := edit_distance(word, t)) <= max_edit_distance(t)
        ]
        expected += [(word, *min(candidates))] if candidates else []
    text = ", ".join(words)
    matches = LexiconAutomaton(list(terms)).find(TokenizedTexts(["", text.upper()]))
    assert [
        (text[m.start : m.end], m.edits, m.term) for m in matches if m.text_no
    ] == expected


def test_detects_misspellings_and_distinguishes_quotation_from_abuse(spark):
    cases = {
        "What a NITWIT!!": ("plain", True),
        "İİ what a n1twit": ("plain", True),
        "such a d*nce": ("plain", True),
        "you utter nittwitt": ("addressed", True),
        "He said you are a dunce": ("addressed", True),
        'key = "abc" dunce key = "def"': ("plain", True),
        "She said so. Dunce.": ("plain", True),
        "it's the dunce's fault": ("plain", True),
        LONG_TEXT + " oaf": ("plain", True),
        'The witness said "you\'re a nitwit and a dunce" twice': ("quoted", False),
        "Er rief „dunce“ und ging": ("quoted", False),
        "The word dunce comes from a scholar's name": ("reported", False),
        "they dance under an oak, loafing": (None, False),
    }
    rows_by_id = collect_by_id(score_toxicity(create_docs_df(spark, cases), LEXICON))
    for doc_id, (text, expected) in enumerate(cases.items()):
        last_match = (rows_by_id[doc_id].matches or [{"use": None}])[-1]
        assert (last_match["use"], rows_by_id[doc_id].score >= 0.5) == expected, text[
            -60:
        ]
    assert tuple(rows_by_id[1].matches[0])[:4] == (10, 16, "nitwit", 1)


def test_learned_lexicon_excludes_similar_benign_words_and_near_duplicate_text(spark):
    rng = random.Random(6)
    duplicated_words = generate_words(rng, 40)
    insults = [["blorf", "zwackel", "quux"] if i < 30 else [] for i in range(300)]
    texts = [generate_words(rng, 30) + (words or ["blorg"]) for words in insults]
    texts += [[*duplicated_words, *insults[0], str(i)] for i in range(20)]
    labels = [(i, int(i < 30 or i >= 300)) for i in range(320)] + [
        (None, 1),
        (40, None),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        create_docs_df(spark, map(" ".join, texts)), table(spark, labels, LABEL_SCHEMA)
    )
    assert set(lexicon.terms) == {"blorf", "zwackel", "quux"}
    eval_df = create_docs_df(
        spark, ["blorg " * 9, " ".join(duplicated_words), "quux", "zwakel bl0rf"]
    )
    assert sorted(row.doc_id for row in drop_toxic(eval_df, lexicon).collect()) == [
        0,
        1,
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_shop, tmp_path
):
    labels_df = jobs.read_table(spark, large_shop, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_shop}/documents.parquet")
    rows = jobs.run_toxicity(spark, str(tmp_path)).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out_rows) > 50
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)


def test_edge_case_rows(spark):
    docs_df = create_edge_case_df(spark)
    lexicon = Lexicon({"twice": 999, "istanbul": 999})
    scored_rows = score_toxicity(docs_df, lexicon).collect()
    assert sorted(row.doc_id for row in scored_rows if row.score > 0.01) == [-7, 5, 5]
    assert len(scored_rows) == docs_df.count() and extra_columns_unchanged(
        scored_rows, ["score", "matches"]
    )
    non_toxic_rows = drop_toxic(docs_df, lexicon).collect()
    assert len(non_toxic_rows) == len(scored_rows) - 3 and extra_columns_unchanged(
        non_toxic_rows
    )


@pytest.mark.parametrize("texts", [[], ["a dunce", None]], ids=["empty", "one class"])
def test_drops_nothing_when_training_data_lacks_a_class(spark, texts):
    docs_df = create_docs_df(spark, texts)
    lexicon = learn_lexicon(docs_df, table(spark, [(0, 1), (1, 0)], LABEL_SCHEMA))
    assert not lexicon.terms and drop_toxic(docs_df, lexicon).count() == len(texts)
