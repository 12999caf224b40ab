"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillworks.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    decode_strings,
    make_text_udf,
)

_CHUNK_BYTES = 3 * 2**20
_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 5_000
_WORDS_PER_SEQUENCE = 64

# Lead bytes of all UTF-8 sequences that may encode whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Vocabulary:
    """A tokenizer definition, read from a file on the driver and broadcast to the executors."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode(self, spark: SparkSession, text: Column | str) -> Column:
        """Encode text as packed ``id_type`` token ids, adding no special tokens. Null yields no ids."""
        broadcast = spark.sparkContext.broadcast({"json": self._definition})
        id_type = self.id_type

        def get_encoder() -> CachingEncoder:
            # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = CachingEncoder(
                    broadcast.value["json"], id_type
                )
            return broadcast.value["encoder"]

        return make_text_udf(get_encoder, "binary", _CHUNK_BYTES)(text)


class CachingEncoder:
    """Encoder that produces the same ids as the tokenizer, caching them for each distinct word.

    Texts are split only where a byte-level tokenizer is guaranteed to split them. Other
    tokenizers receive whole texts. The cache is halved when it exceeds ``cache_bytes``.
    """

    def __init__(
        self, definition: str, id_type: np.dtype, cache_bytes: int = _CACHE_BYTES
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._cache_bytes = cache_bytes
        self._cuts = _build_split_table(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            [*vocabulary.values()], [*map(len, vocabulary)]
        ).astype(int)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_offsets(data, text_offsets)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = encoded.dictionary
        batch_starts = range(n_cached, len(self._words), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(self._words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(encoded.indices[n_cached:])
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes and len(
            self._words
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Arrow would otherwise retain the word table's memory, which is as large as the cache.
        pa.default_memory_pool().release_unused()
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return to_binary_array(ids.values.to_numpy(), id_offsets)

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        split_codes = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        inner_boundaries = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
        split_codes[inner_boundaries - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_codes)] = split_codes == 1
        is_boundary[1 : len(split_codes) + 1] |= split_codes == 2
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating those the tokenizer will re-split to reduce per-input overhead."""
        data, offsets = flatten_bytes(words)
        joins_previous = np.isin(
            offsets[:-1], self._word_offsets(data, offsets[[0, -1]])
        )
        joins_previous &= np.diff(offsets) > 1
        joins_previous[::_WORDS_PER_SEQUENCE] = False
        if joins_previous.any():
            ids = self._encode(
                to_binary_array(
                    data, np.append(offsets[:-1][~joins_previous], len(data))
                )
            ).values
            token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
            if token_offsets[-1] == len(data):
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_offsets, offsets), ids
                )
        return self._encode(words)

    def _encode(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            decode_strings(texts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), self._id_type)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), flat_ids
        )


def _build_split_table(definition: dict) -> np.ndarray:
    """Build a byte-pair lookup table: 1 if a token always starts at the first byte, 2 if at the second.

    The byte-level regex splits before the last whitespace character that precedes non-whitespace,
    and between a letter and punctuation.
    """
    splits = np.zeros((256, 256), np.uint8)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        splits[list(b" \n")] = 1
        splits[:, _WHITESPACE_LEAD_BYTES] = 0
        letters = [byte for byte in range(128) if chr(byte).isalpha()]
        splits[np.ix_(letters, list(b'!"#$%&()*,-.:;?'))] = 2
        for token in added_tokens:
            content = list(token["content"].encode())
            splits[:, content[0]] = 0
            splits[content[:-1], content[1:]] = 0
            splits[content[-1]] = 0
    return splits.ravel()
