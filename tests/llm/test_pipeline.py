import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    extra_columns_unchanged,
    create_edge_case_df,
    generate_words,
    table,
)
from tillworks.llm.jobs import read_table
from tillworks.sources.workspace import materialize


def write_corpus(data_dir, docs_df, labels=()):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = table(docs_df.sparkSession, labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(11)
    clean = {i: generate_words(rng, 80) for i in range(100, 300)}
    # "zwackel" is an insult made up for the test.
    toxic = {i: [*generate_words(rng, 80), "zwackel"] for i in range(300, 340)}
    exact_dups = {i + 300: clean[i] for i in range(100, 110)}
    near_dups = {i + 400: apply_random_edits(rng, clean[i], 1) for i in range(105, 115)}
    synthetic_df = table(
        spark,
        [
            (i, " ".join(w), "ab"[i % 2])
            for i, w in (clean | toxic | exact_dups | near_dups).items()
        ],
    )
    edge_case_df = create_edge_case_df(spark).filter(
        "text IS NULL OR length(text) < 99"
    )
    docs_df = edge_case_df.union(
        synthetic_df.crossJoin(edge_case_df.drop(*synthetic_df.columns).limit(1))
    )
    data_dir = write_corpus(
        tmp_path, docs_df, [(i, int(i >= 300)) for i in range(150, 330)]
    )

    docs_df = read_table(spark, data_dir)
    outputs = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == edge_case_df.columns and extra_columns_unchanged(
            outputs[-1]
        )
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(docs_df.collect())
    id_counts = [Counter(row.doc_id for row in rows) for rows in outputs]
    assert set(id_counts[0] - id_counts[1]) == set(toxic)
    assert set(id_counts[1] - id_counts[2]) == {1, 2, 5, *exact_dups}
    assert set(id_counts[2] - id_counts[3]) == set(near_dups)

    word_counts = [
        sum(len((row.text or "").split()) for row in rows) for rows in outputs[3:5]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert Counter(row.doc_id for row in outputs[5] if row.start == 0) == id_counts[4]


@pytest.mark.parametrize("is_empty", [True, False], ids=["empty", "odd"])
def test_runs_end_to_end_without_labels(spark, tmp_path, is_empty):
    docs_df = table(spark, []) if is_empty else create_edge_case_df(spark)
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, docs_df)).isEmpty()
        == is_empty
    )
