import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    extra_columns_unchanged,
    create_edge_case_df,
    table,
    split_words,
)
from tillworks.llm.mixing import (
    apply_mixture,
    named_weights,
    plan_mixture,
    cyclic_weights,
)


def make_skewed_rows():
    rng = random.Random(4)
    sources = ["big"] * 8 + ["Z", "a", "é", "￿", "😀", "", None, None]
    sizes = (int(rng.lognormvariate(3, 1)) for _ in range(3000))
    return [(i, "w\t" * size, rng.choice(sources)) for i, size in enumerate(sizes)]


def reference_mixture_targets(sizes, weights, budget, max_copies):
    capped = set()
    while True:
        remaining_budget = budget - sum(max_copies * sizes[source] for source in capped)
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            s: remaining_budget * weights[s] / total_weight
            for s in sizes
            if s not in capped
        }
        over_cap = {
            source
            for source, target in targets.items()
            if target > max_copies * sizes[source]
        }
        if not over_cap:
            return targets | {source: max_copies * sizes[source] for source in capped}
        capped |= over_cap


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, jvm_only, no_broadcasts
):
    rows, sizes = make_skewed_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, [5, 2, 1] * 3))
    targets = reference_mixture_targets(sizes, weights, 1.5 * sizes.total(), 2)

    docs = table(spark, rows)
    weight_fn = cyclic_weights([5, 2, 1])
    plan = plan_mixture(docs, weight_fn, scale=1.5).collect()
    assert sorted((r.doc_id, r.size) for r in plan) == [
        (i, len(split_words(t))) for i, t, _ in rows
    ]
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / sizes[source]
        assert all(r.source_size == sizes[source] for r in source_rows)
        assert all(
            r.target == pytest.approx(target) and abs(r.copies - rate) < 1
            for r in source_rows
        )
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    assert set(
        plan_mixture(docs.repartition(7), weight_fn, scale=1.5).collect()
    ) == set(plan)


def test_mixture_copy_counts_match_plan(spark):
    docs = table(spark, [(i, "two words", "abc"[i % 3]) for i in range(300)])
    plan = plan_mixture(docs, named_weights({"a": 5, "b": 1}), max_copies=3, seed=9)
    mixture = apply_mixture(docs, plan).collect()
    assert Counter(row.source for row in mixture) == {"a": 250, "b": 50}
    planned_copies = {row.doc_id: row.copies for row in plan.collect() if row.copies}
    assert Counter(row.doc_id for row in mixture) == planned_copies


def test_edge_case_rows_with_budget_exceeding_all_caps(spark):
    docs = create_edge_case_df(spark)
    plan = plan_mixture(docs, cyclic_weights([1]), scale=5)
    sizes = Counter((row.doc_id, row.size) for row in plan.collect())
    assert sizes[1, 0] == sizes[5, 8] == sizes[None, 5] == 1 and sizes[6, 6] == 2
    mixture = apply_mixture(docs, plan).collect()
    assert Counter(mixture) == Counter(docs.collect() * 2) and extra_columns_unchanged(
        mixture
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", "b")]], ids=["empty", "wordless"]
)
def test_empty_or_blank_input_yields_zero_targets(spark, rows):
    plan = plan_mixture(table(spark, rows), named_weights({}, others=1)).collect()
    assert [(row.target, row.taken) for row in plan] == [(0.0, 0)] * len(rows)
