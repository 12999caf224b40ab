import random
from collections import Counter

import pytest
from pyspark.sql.functions import octet_length, xxhash64

from tests.llm.corpus import (
    extra_columns_unchanged,
    create_docs_df,
    create_edge_case_df,
    table,
)
from tillworks.llm.sharding import build_directory, write_shards


def reference_shard_prefixes(rows, max_bytes, prefix=""):
    """Map each document ID to its shard's hash prefix, given ``(doc_id, bits, size)`` rows."""
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: prefix for doc_id, *_ in rows}
    buckets = {
        p: [r for r in rows if r[1].startswith(p)] for p in (prefix + "0", prefix + "1")
    }
    return {
        k: v
        for p, bucket in buckets.items()
        for k, v in reference_shard_prefixes(bucket, max_bytes, p).items()
    }


def test_splits_only_oversized_buckets(spark, jvm_only, no_broadcasts):
    rng = random.Random(9)
    texts = ["é" * rng.randint(0, 20) for _ in range(3_000)] + [
        "x" * 3_990,
        "x" * 9_000,
    ]
    docs_df = create_docs_df(spark, texts)
    hashed_rows = docs_df.select(
        "doc_id", xxhash64("doc_id"), octet_length("text")
    ).collect()
    expected = reference_shard_prefixes(
        [(i, f"{h % 2**64:064b}", size) for i, h, size in hashed_rows], 4_000
    )

    directory = build_directory(docs_df, max_bytes=4_000)
    assigned_rows = (
        directory.assign(docs_df).join(directory.shards, "shard_id").collect()
    )
    assert len(directory.levels) > 1
    assert sorted((row.doc_id, row.hash_prefix) for row in assigned_rows) == sorted(
        expected.items()
    )
    assert [(row.doc_id, row.n_docs) for row in assigned_rows if row.oversized] == [
        (3_001, 1)
    ]
    assert all(row.n_bytes <= 4_000 for row in assigned_rows if not row.oversized)


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    docs_df = create_edge_case_df(spark)
    rows, shards = (
        df.collect() for df in write_shards(docs_df, str(tmp_path), max_bytes=30)
    )
    assert Counter(row[:3] for row in rows) == Counter(
        row[:3] for row in docs_df.collect()
    )
    assert extra_columns_unchanged(rows, replaced=["shard_id"])
    assert Counter(row.shard_id for row in rows) == {
        row.shard_id: row.n_docs for row in shards
    }
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == len(shards)
    oversized_ids = {row.shard_id for row in shards if row.oversized}
    assert {row.doc_id for row in rows if row.shard_id in oversized_ids} == {
        5,
        6,
        -7,
        2**63 - 1,
    }


@pytest.mark.parametrize(
    "rows, shards", [([], []), ([(1, "ab"), (2, "cd")], [(1, "", 2, 4, False)])]
)
def test_table_within_size_limit_is_not_split(spark, tmp_path, rows, shards):
    stored_df, shards_df = write_shards(table(spark, rows), str(tmp_path), max_bytes=4)
    assert (
        stored_df.count() == len(rows)
        and list(map(tuple, shards_df.collect())) == shards
    )
