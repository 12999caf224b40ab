"""Word shingle (n-gram) sets, and counts of private shingles, which occur in only one document."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillworks.llm.batches import (
    get_chunk_slices,
    expand_counts,
    lengths_to_offsets,
    run_starts,
    make_text_udf,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 4 * 2**20

# Target input text per bucket, so that its shingles fit in one task regardless of corpus size.
_BUCKET_TEXT_BYTES = 8 * 2**20

_SIZES_SCHEMA = "docs array<bigint>, sizes array<bigint>"
_BUCKET_KEYS_SCHEMA = f"bucket bigint, once array<int>, owners array<bigint>, often array<int>, {_SIZES_SCHEMA}"
_PARTIAL_COUNTS_SCHEMA = (
    f"bucket bigint, holders array<bigint>, counts array<int>, {_SIZES_SCHEMA}"
)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a text's distinct shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words; null or blank text yields none.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        hashes, sizes = _hash_shingles(texts, width)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), hashes.view(np.int64)
        )

    return make_text_udf(lambda: kernel, "array<bigint>")(text)


def count_private_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each document, returning ``doc_id, n_shingles, n_private``.

    ``n_private`` is a lower bound, which is enough to prune a document and is cheap: only half of
    the hash space is shuffled, as four-byte keys. Keys and counts are packed into arrays, and each
    shingle is emitted once per block of text, however many documents contain it.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(shuffle_partitions, text_bytes // _BUCKET_TEXT_BYTES)

    def count_bucket(bucket_rows: pa.Table) -> pa.Table:
        return pa.table(_count_private(bucket_rows, buckets))

    return (
        docs.select("doc_id", "text")
        .mapInArrow(
            partial(_bucket_shingle_batches, width=width, buckets=buckets),
            _BUCKET_KEYS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(count_bucket, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            _merge_partial_counts, "doc_id bigint, n_shingles bigint, n_private bigint"
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hash sets of all texts, and the size of each set."""
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that those shorter than the shingle width need no special case.
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    text_idx, position = expand_counts(word_counts)
    padded[offsets[text_idx] + position] = word_hashes
    rolling = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling ^= rolling >> np.uint64(29)
        rolling *= _MULTIPLIER
        rolling += padded[shift : shift + len(rolling)]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, position = expand_counts(shingle_counts)
    hashes = rolling[offsets[text_idx] + position]
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    is_distinct = run_starts(hashes) | (position == 0)
    return hashes[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(texts))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    text_idx = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_idx, minlength=len(texts)
    )


def _bucket_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in get_chunk_slices(batch["text"], _BLOCK_BYTES):
            doc_ids = batch["doc_id"][block].to_numpy().astype(np.int64)
            yield _bucket_shingles(
                doc_ids, *_hash_shingles(batch["text"][block], width), buckets
            )


def _bucket_shingles(
    doc_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket: singleton keys with their document ids, repeated keys and set sizes."""
    is_sampled = hashes.view(np.int64) >= 0
    hashes = hashes.view(np.int64)[is_sampled]
    owner_ids = np.repeat(doc_ids, sizes)[is_sampled]
    is_singleton, repeated = _find_singletons(hashes)
    singletons = hashes[is_singleton]
    return _pack_by_bucket(
        buckets,
        (
            singletons >> 32,
            {"once": singletons.astype(np.int32), "owners": owner_ids[is_singleton]},
        ),
        (repeated >> 32, {"often": repeated.astype(np.int32)}),
        (_hash_ids(doc_ids), {"docs": doc_ids, "sizes": sizes}),
    )


def _count_private(bucket_rows: pa.Table, buckets: int) -> pa.RecordBatch:
    """Count a bucket's private keys per document, then re-bucket the counts by document id."""
    singletons, owner_ids, repeated, doc_ids, sizes = _flatten_buckets(bucket_rows)
    is_singleton, _ = _find_singletons(np.concatenate([singletons, repeated]))
    unique_owner_ids, counts = np.unique(
        owner_ids[is_singleton[: len(singletons)]], return_counts=True
    )
    return _pack_by_bucket(
        buckets,
        (
            _hash_ids(unique_owner_ids),
            {"holders": unique_owner_ids, "counts": counts.astype(np.int32)},
        ),
        (_hash_ids(doc_ids), {"docs": doc_ids, "sizes": sizes}),
    )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    owner_ids, counts, doc_ids, sizes = _flatten_buckets(tallies)
    order = np.argsort(doc_ids)
    n_private = np.bincount(
        np.searchsorted(doc_ids[order], owner_ids), counts, len(doc_ids)
    ).astype(np.int64)
    return pa.table(
        {"doc_id": doc_ids[order], "n_shingles": sizes[order], "n_private": n_private}
    )


def _pack_by_bucket(
    buckets: int, *tables: tuple[np.ndarray, dict[str, np.ndarray]]
) -> pa.RecordBatch:
    """Partition each ``(keys, columns)`` table by key, packing the columns into one row of arrays per bucket."""
    bucket_ids_by_table = [keys % buckets for keys, _ in tables]
    packed = {
        "bucket": np.flatnonzero(np.bincount(np.concatenate(bucket_ids_by_table)))
    }
    for bucket_ids, (_, columns) in zip(bucket_ids_by_table, tables):
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        offsets = np.append(
            np.searchsorted(bucket_ids[order], packed["bucket"]), len(bucket_ids)
        )
        for name, values in columns.items():
            packed[name] = pa.ListArray.from_arrays(offsets, values[order])
    return pa.record_batch(packed)


def _flatten_buckets(rows: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(column).to_numpy()
        for column in rows.drop_columns("bucket").columns
    ]


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids to evenly distributed keys, so that patterned ids do not cause skew."""
    return (ids.view(np.uint64) * _MULTIPLIER).view(np.int64) >> 32


def _find_singletons(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur exactly once, and the distinct repeated values."""
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    is_run_end = np.roll(is_run_start, -1)
    is_singleton = np.empty(len(values), bool)
    is_singleton[order] = is_run_start & is_run_end
    return is_singleton, values[order[is_run_start & ~is_run_end]]
