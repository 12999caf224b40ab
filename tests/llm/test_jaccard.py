import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_by_id,
    apply_random_edits,
    extra_columns_unchanged,
    create_docs_df,
    create_edge_case_df,
    generate_words,
    reference_connected_components,
    table,
    split_words,
)
from tillworks.llm import jaccard
from tillworks.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    find_similar_pairs,
)


def shingles(text, width):
    words = split_words(text.encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(texts, width=5, percent=75):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = {
        (i, j): len(a & b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    }
    return shingle_sets, edges


def make_edge_case_corpus():
    """Build variants around the threshold, a transitive chain, templated texts and short texts."""
    rng, docs = random.Random(2), []
    for length in (12, 40, 90, 200):
        base = generate_words(rng, length)
        docs += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 25))
            for _ in range(25)
        ]
        docs += [base[: rng.randint(length * 2 // 3, length)] for _ in range(5)]
    chain_words = generate_words(rng, 260)
    docs += [chain_words[start : start + 60] for start in range(0, 200, 7)]
    template = generate_words(rng, 50)
    docs += [template + generate_words(rng, rng.randint(5, 16)) for _ in range(40)]
    docs += [rng.choices("ab", k=rng.randint(0, 14)) for _ in range(60)]
    docs += [generate_words(rng, 30) for _ in range(20)]
    rng.shuffle(docs)
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in docs]
    return [text.upper() if rng.random() < 0.2 else text for text in texts] + ["É", "é"]


def test_clusters_match_brute_force(spark, no_broadcasts):
    texts = make_edge_case_corpus()
    shingle_sets, edges = brute_force_similar_pairs(texts)
    expected = reference_connected_components(range(len(texts)), edges)
    actual = sorted(
        map(tuple, find_near_duplicate_clusters(create_docs_df(spark, texts)).collect())
    )
    assert actual == [(i, len(shingle_sets[i]), expected[i]) for i in range(len(texts))]


def test_overlaps_summed_across_fragments_match_brute_force(spark):
    texts = make_edge_case_corpus()
    shingle_sets, edges = brute_force_similar_pairs(texts, width=2, percent=60)
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    pairs_df, duplicates_df = find_similar_pairs(
        create_docs_df(spark, texts), SimilarityConfig(2, 0.6, fragments=23)
    )
    expected = [
        (*edge, n)
        for edge, n in edges.items()
        if all(canonical_ids[i] == i for i in edge)
    ]
    assert sorted(row[:3] for row in pairs_df.collect()) == expected
    assert dict(duplicates_df.collect()) == {
        i: c for i, c in enumerate(canonical_ids) if c != i and shingle_sets[i]
    }


def test_threshold_is_inclusive_and_large_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_candidates = jaccard._candidates
    boundary = generate_words(rng, 104)
    base = generate_words(rng, 150)
    cluster = [
        base,
        *[apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(1500)],
    ]
    texts = [
        " ".join(words) for words in [boundary, boundary[:79], boundary[26:], *cluster]
    ]

    def spy_candidates(probe_df, index_df):
        candidate_counts.append(original_candidates(probe_df, index_df).count())
        return original_candidates(probe_df, index_df)

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    actual = collect_by_id(find_near_duplicate_clusters(create_docs_df(spark, texts)))
    assert [tuple(actual[i]) for i in range(3)] == [(0, 100, 0), (1, 75, 0), (2, 74, 2)]
    assert {actual[i].component_id for i in range(3, len(texts))} == {3}
    assert sum(candidate_counts) < 3 * len(cluster)


def test_edge_case_rows(spark):
    actual = find_near_duplicate_clusters(create_edge_case_df(spark)).collect()
    shingle_counts = {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 2, -7: 1, 2**63 - 1: 169_996}
    assert sorted(map(tuple, actual)) == sorted(
        (i, n, i) for i, n in shingle_counts.items()
    )


def test_dedup_keeps_first_doc_per_cluster_and_null_ids(spark):
    duplicates_df = table(spark, [(8, "ONE"), (9, "")])
    docs = create_edge_case_df(spark).filter("text IS NULL OR length(text) < 99")
    docs = docs.union(
        duplicates_df.crossJoin(docs.drop(*duplicates_df.columns).limit(1))
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert {row.doc_id for row in deduplicated} == {1, 2, 3, 4, 5, 6, None, -7, 9}
    assert extra_columns_unchanged(deduplicated)


def test_empty_table(spark):
    assert find_near_duplicate_clusters(table(spark, [])).isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
