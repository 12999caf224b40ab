import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_edge_case_df, generate_words, table
from tillworks.llm.packing import (
    CREDIT_BITS,
    RoundRobin,
    pack_documents,
    assemble_sequences,
)
from tillworks.llm.tokens import CachingEncoder

END = 1

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r  　\x85.,!?'-<|>é😀7",
    "  ",
    "a",
    "The",
    "'s",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


def make_mixed_source_rows():
    rng = random.Random(5)
    sources = ["web"] * 6 + ["books"] * 3 + [None]
    texts = (" ".join(generate_words(rng, rng.randint(0, 150))) for _ in range(300))
    rows = [(i, text, rng.choice(sources)) for i, text in enumerate(texts)]
    return [*rows, (-1, "a b", "rare")]


def assert_round_trip(chunks, rows, seq_length):
    """Assert that chunks reconstruct every document, with no gaps and only the last sequence short."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    documents = defaultdict(list)
    end_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = documents[
            chunk.doc_id, chunk.source, chunk.queue_position, chunk.doc_tokens
        ]
        assert chunk.start == len(ids) and chunk.length == len(chunk.ids) // 4 > 0
        ids += unpack_token_ids(chunk.ids)
    assert all(key[-1] == len(ids) for key, ids in documents.items())
    encoded = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    expected = Counter(
        (row[0], *encoding.ids, END) for row, encoding in zip(rows, encoded)
    )
    assert Counter((key[0], *ids) for key, ids in documents.items()) == expected
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert all(
        end_offsets[seq_id] == seq_length for seq_id in range(len(end_offsets) - 1)
    )
    assert 0 < end_offsets[len(end_offsets) - 1] <= seq_length


def shares_by_sequence(chunks):
    token_counts = defaultdict(Counter)
    for chunk in chunks:
        token_counts[chunk.sequence_id][chunk.source] += chunk.length
    return [token_counts[seq_id] for seq_id in range(len(token_counts))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_uncached_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, np.dtype("<u4"), cache_bytes=2_000)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        actual = [
            unpack_token_ids(blob)
            for blob in encoder(pa.array(texts, pa.string())).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
        ]

    assert_same_token_ids()


@pytest.mark.parametrize("seed", range(10))
def test_closed_form_schedule_matches_simulated_deficit_round_robin(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 3, 500, 4000]) for _ in range(5)] + [1]
    schedule = RoundRobin.over(
        totals, [rng.uniform(0.01, 5) for _ in totals], length=32
    )
    phases = dict(zip(schedule.first_cycles, schedule.quanta))
    sent, deficits, cycle = [0] * len(totals), [0] * len(totals), 0
    while sent != totals:
        assert schedule.sent_before(np.array([cycle])).tolist() == [sent]
        quanta = phases[
            max(first_cycle for first_cycle in phases if first_cycle <= cycle)
        ]
        assert quanta.sum() == 32 << CREDIT_BITS
        assert (quanta > 0).tolist() == [
            num_sent < total for num_sent, total in zip(sent, totals)
        ]
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1 << CREDIT_BITS and sent[queue] < totals[queue]:
                assert (
                    schedule.cycle_of(np.array([queue]), np.array([sent[queue]]))
                    == cycle
                )
                deficits[queue] -= 1 << CREDIT_BITS
                sent[queue] += 1
        cycle += 1


def test_sequences_match_corpus_source_mix_regardless_of_partitioning(
    spark, no_broadcasts
):
    rows = make_mixed_source_rows()
    chunks = pack_documents(
        table(spark, rows), get_tokenizer_path(), END, length=256
    ).collect()
    assert_round_trip(chunks, rows, 256)
    token_counts = shares_by_sequence(chunks)
    totals = sum(token_counts, Counter())
    for source, num_tokens in totals.items():
        target = 256 * num_tokens / totals.total()
        assert all(
            abs(counts[source] - target) <= len(totals) for counts in token_counts[:-1]
        )
    repacked_df = pack_documents(
        table(spark, rows[::-1]).repartition(5), get_tokenizer_path(), END, length=256
    )
    assert set(repacked_df.collect()) == set(chunks)


def test_weights_apply_until_source_is_exhausted(spark):
    rows = make_mixed_source_rows()
    packed_df = pack_documents(
        table(spark, rows), get_tokenizer_path(), END, 100, {"books": 7, "web": 2}
    )
    chunks = packed_df.collect()
    assert_round_trip(chunks, rows, 100)
    token_counts = shares_by_sequence(chunks)
    assert all(
        (counts["books"], counts["web"]) == (70, 20) for counts in token_counts[:50]
    )
    assert token_counts[-2] == {"web": 100}

    sequences = sorted(assemble_sequences(packed_df, pad_id=9, length=100).collect())
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    tokens = [token for chunk in sorted_chunks for token in unpack_token_ids(chunk.ids)]
    assert [t for row in sequences for t in unpack_token_ids(row.ids)] == tokens + [
        9
    ] * (-len(tokens) % 100)


def test_edge_case_rows_with_more_sources_than_queues(spark):
    chunks = pack_documents(
        create_edge_case_df(spark), get_tokenizer_path(), END, max_queues=2
    ).collect()
    assert_round_trip(chunks, EDGE_CASE_ROWS, 2048)


def test_empty_table(spark):
    assert pack_documents(table(spark, []), get_tokenizer_path(), END).collect() == []


def test_rejects_zero_source_weight(spark):
    with pytest.raises(ValueError):
        pack_documents(table(spark, []), get_tokenizer_path(), END, weights={"web": 0})
