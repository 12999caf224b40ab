import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    extra_columns_unchanged,
    create_edge_case_df,
    table,
    split_words,
)
from tillworks.llm import exact_copies
from tillworks.llm.cuckoo import CuckooFilter
from tillworks.llm.exact_copies import (
    CopyIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def make_whitespace_variant_rows(ids, contents):
    rng = random.Random(len(ids))
    separators = ["", "", " ", "\n", "\t\r", "\v\f", " "]
    return [
        (i, rng.choice(separators).join(f"{rng.randrange(contents)}😀")) for i in ids
    ]


def brute_force_duplicates(indexed_rows, query_rows):
    groups = defaultdict(list)
    for doc_id, text in indexed_rows:
        groups["".join(split_words(text))].append((-len(text), doc_id))
    results = []
    for doc_id, text in query_rows:
        content = "".join(split_words(text))
        keep_id = min(groups[content])[1]
        digest = hashlib.sha256(content.encode()).hexdigest()
        results.append(
            (doc_id, keep_id, len(groups[content]), doc_id == keep_id, digest)
        )
    return sorted(results)


def collect_sorted_results(results_df):
    return sorted(map(tuple, results_df.drop("row").collect()))


def assert_filters_match_live_keys(index):
    filters = dict(index.filters.collect())
    keys = index.keys.select(index._shard(), "key").distinct().collect()
    assert all(
        filters[shard] and key in CuckooFilter(filters[shard]) for shard, key in keys
    )
    assert sum(map(bool, memoryview(b"".join(filters.values())).cast("H"))) == len(keys)


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(10)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(23_700)]
    live = keys[:3_000]
    removed = keys[3_000:3_700]
    unseen = keys[3_700:]
    cuckoo_filter = CuckooFilter.empty(4_096)
    for key in live + removed:
        cuckoo_filter.add(key)
    for key in removed:
        cuckoo_filter.remove(key)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert not cuckoo_filter.overflowed and all(key in cuckoo_filter for key in live)
    assert sum(key in cuckoo_filter for key in removed + unseen) < 15

    for key in unseen[:2_000]:
        cuckoo_filter.add(key)
    assert cuckoo_filter.overflowed and all(key in cuckoo_filter for key in keys)
    rebuilt = CuckooFilter.holding(live + unseen)
    assert all(key in rebuilt for key in live + unseen) and removed[0] not in rebuilt


@pytest.mark.parametrize(
    "keys", [None, 5, 400], ids=["as built", "all collide", "some collide"]
)
def test_duplicates_match_brute_force(spark, no_broadcasts, monkeypatch, keys):
    original = exact_copies._describe
    if keys:
        monkeypatch.setattr(
            exact_copies,
            "_describe",
            lambda t: original(t).withColumn("key", col("key") % keys),
        )
    rows = make_whitespace_variant_rows(
        range(600), contents=400
    ) + make_whitespace_variant_rows(range(600, 900), contents=1)
    assert collect_sorted_results(
        find_exact_duplicates(table(spark, rows))
    ) == brute_force_duplicates(rows, rows)


def test_index_supports_insert_delete_save_and_load(spark, tmp_path):
    batch1 = make_whitespace_variant_rows(range(1_500), 900)
    batch2 = make_whitespace_variant_rows(range(2_000, 2_400), 1_200)
    index, results_df = CopyIndex.empty(spark, expected=10).insert(table(spark, batch1))
    assert collect_sorted_results(results_df) == brute_force_duplicates(batch1, batch1)

    index.delete(table(spark, [*batch1[::2], (9_999,)])).save(str(tmp_path / "index"))
    index = CopyIndex.load(spark, str(tmp_path / "index"))
    assert_filters_match_live_keys(index)

    index, results_df = index.insert(table(spark, batch2))
    assert collect_sorted_results(results_df) == brute_force_duplicates(
        batch1[1::2] + batch2, batch2
    )
    assert_filters_match_live_keys(index)


def test_edge_case_rows(spark):
    docs = create_edge_case_df(spark)
    actual = [row[:4] for row in find_exact_duplicates(docs).collect()]
    blank_rows = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    assert sorted(r for r in actual if r[2] > 1) == [
        *blank_rows,
        (5, 5, 2, False),
        (5, 5, 2, True),
    ]
    assert len(actual) == docs.count() and (None, None, 1, True) in actual
    deduplicated = drop_exact_duplicates(docs).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        -7,
        0,
        3,
        4,
        5,
        6,
        6,
        2**63 - 1,
    ]
    assert extra_columns_unchanged(deduplicated)


def test_empty_table(spark):
    assert drop_exact_duplicates(table(spark, [])).isEmpty()
