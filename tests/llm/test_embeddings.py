import math

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, reference_connected_components, table
from tillworks.llm import embeddings
from tillworks.llm.embeddings import SearchConfig, find_near_duplicate_vectors

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_with_similarity(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def collect_near_duplicates(spark, vectors, labels, config):
    rows = [
        (i, vector.tolist(), label)
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return sorted(
        find_near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA), config).collect()
    )


@pytest.mark.parametrize(
    "block_size", [2_000, 25], ids=["one cell", "many tables and blocks"]
)
def test_edge_counts_and_clusters_match_brute_force(spark, no_broadcasts, block_size):
    rng = np.random.default_rng(7)
    vectors = list(rng.normal(size=(900, 32)))
    vectors += [
        make_vector_with_similarity(rng, vectors[0], cosine)
        for cosine in [0.995, 0.995, 0.96] * 40
    ]
    vectors += [
        3 * vectors[1],
        *[vectors[1]] * 30,
        make_vector_with_similarity(rng, vectors[2], 0.9299),
    ]
    for _ in range(12):
        vectors.append(make_vector_with_similarity(rng, vectors[-1], 0.95))
    labels = [int(i % 10 == 9) for i in range(len(vectors))]
    config = SearchConfig(recall=0.99999, block_size=block_size)
    assert (config.layout(900)[1] > 1) == (block_size == 25)

    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & np.equal.outer(labels, labels)
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, n - 1, roots[i], roots[i] == i) for i, n in enumerate(adjacency.sum(axis=1))
    ]
    assert (
        list(map(tuple, collect_near_duplicates(spark, vectors, labels, config)))
        == expected
    )


def test_large_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(9)
    replication_factors = []
    original_tiles = embeddings._tiles
    vectors = list(rng.normal(size=(100, 16)))
    vectors += [
        make_vector_with_similarity(rng, vectors[0], 0.995) for _ in range(5_000)
    ]

    def spy_tiles(cells_df, config):
        replication_factors.append(
            original_tiles(cells_df, config).count() / cells_df.count()
        )
        return original_tiles(cells_df, config)

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    actual = collect_near_duplicates(
        spark, vectors, [0] * len(vectors), SearchConfig(block_size=500)
    )
    assert {row[1:3] for row in actual[100:]} == {(5_000, 0)} and replication_factors[
        0
    ] < 1.5


def test_recall_at_threshold_matches_configured_recall(spark):
    rng = np.random.default_rng(8)
    vectors = list(rng.normal(size=(1_000, 64)))
    vectors += [make_vector_with_similarity(rng, vector, 0.93001) for vector in vectors]
    actual = collect_near_duplicates(
        spark, vectors, [0] * 2_000, SearchConfig(recall=0.9, block_size=100)
    )
    assert 0.88 < np.mean([row.n_links for row in actual]) < 0.99


def test_comparisons_per_vector_grow_sublinearly_with_label_size():
    def estimate_comparisons(num_vectors):
        num_bits, num_tables = SearchConfig().layout(num_vectors)
        return num_tables * num_vectors / 2**num_bits

    assert estimate_comparisons(10**10) < 20 * estimate_comparisons(10**6)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += [(3, [1.0, 1.0], 1), (3, [1.0, 1.0], 1), (3, [-1.0, 1.0], 1)]
    vectors_df = table(
        spark, rows, f"{VECTOR_SCHEMA}, copies int, cell int, key int, n_links int"
    )
    actual = collect_by_id(find_near_duplicate_vectors(vectors_df))
    assert [tuple(actual.pop(i)) for i in (1, 2, 3)] == [
        (i, 2, 1, i == 1) for i in (1, 2, 3)
    ]
    assert len(actual) == 15 and all(
        tuple(row) == (i, 0, i, True) for i, row in actual.items()
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).isEmpty()
