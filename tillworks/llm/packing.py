"""Packing documents into fixed-length sequences that each match the target source mixture.

Each source is a token queue scheduled by deficit round-robin. In every cycle, a queue is credited
its share of one sequence, emits as many whole tokens as its credit covers and carries the deficit
forward. A queue's position at any cycle can be computed directly from its share, so each task
derives its starting deficits without waiting for the previous task.

Edge cases: a null text is treated as empty and yields only the end-of-document token. A null source
is a regular source. Every row is packed separately, even with null or duplicate ids;
``queue_position`` distinguishes such rows. Other columns are ignored, and empty input yields no
pieces.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnull,
    lit,
    octet_length,
    rpad,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillworks.llm.batches import (
    to_binary_array,
    get_chunk_slices,
    expand_counts,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
)
from tillworks.llm.frames import scratch_steps, with_exclusive_prefix_sum
from tillworks.llm.tokens import Vocabulary

# Credit is a fixed-point token count with this many fractional bits.
CREDIT_BITS = 16

_PIECE_POSITION_COLUMNS = ("start", "length", "sequence_id", "offset")


@dataclass(frozen=True)
class RoundRobin:
    """A precomputed deficit round-robin schedule that can be queried at any cycle.

    When a queue is exhausted, its quantum is redistributed to the others from the next cycle. That
    starts a new phase; ``credits`` and ``quanta`` have a row per phase and a column per queue.
    """

    totals: np.ndarray
    first_cycles: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def over(
        cls, totals: Sequence[int], weights: Sequence[float], length: int
    ) -> "RoundRobin":
        """Schedule queues of ``totals`` tokens by positive weights, ``length`` tokens per cycle."""
        totals = np.array(totals, np.int64)
        cycle = 0
        credit = np.zeros_like(totals)
        phases = []
        while (remaining := (totals << CREDIT_BITS) - credit).max(initial=0) > 0:
            active = remaining > 0
            shares = np.where(active, weights, 0) / np.sum(weights, where=active)
            quanta = np.maximum(
                (shares * (length << CREDIT_BITS)).round().astype(np.int64), active
            )
            quanta[quanta.argmax()] += (length << CREDIT_BITS) - quanta.sum()
            phases.append((cycle, credit, quanta))
            n_cycles = (-(-remaining[active] // quanta[active])).min()
            cycle = cycle + n_cycles
            credit = credit + n_cycles * quanta
        return cls(
            totals, *(np.array([phase[i] for phase in phases]) for i in range(3))
        )

    def sent_before(self, cycles: np.ndarray) -> np.ndarray:
        """Return how many tokens each queue has emitted before each of the given cycles."""
        phase = np.searchsorted(self.first_cycles, cycles, "right") - 1
        accrued = (cycles - self.first_cycles[phase])[:, None] * self.quanta[phase]
        return np.minimum((self.credits[phase] + accrued) >> CREDIT_BITS, self.totals)

    def cycle_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the cycle that emits the token at each queue position."""
        required_credit = (positions + 1) << CREDIT_BITS
        phase = (self.credits[:, queues] < required_credit).sum(axis=0) - 1
        shortfall = required_credit - self.credits[phase, queues]
        return self.first_cycles[phase] + (shortfall - 1) // self.quanta[phase, queues]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eod_id: int,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    *,
    keys: Sequence[str] = ("doc_id",),
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and split ``source, text`` rows into pieces that fill every sequence but the last.

    Each document is encoded as its token ids followed by ``eod_id``, and each queue is shuffled by
    ``keys`` and ``seed``. Without ``weights``, every sequence matches the sources' overall token
    shares. With ``weights``, it follows those proportions until sources are exhausted; unlisted
    sources share one queue of weight 1. Sources beyond the ``max_queues`` largest also use the
    shared queue, since their pieces would otherwise be only a few tokens long.

    Returns the keys, ``source, queue_position, doc_tokens, start, length, sequence_id, offset``
    and ``ids``, encoded as little-endian unsigned 32-bit integers.
    """
    if length < 1 or any(weight <= 0 for weight in (weights or {}).values()):
        raise ValueError("The length and all weights must be positive")
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    id_type = vocabulary.id_type
    ids = concat(
        vocabulary.encode(spark, "text"), lit(np.array(eod_id, id_type).tobytes())
    )
    n_tokens = (octet_length("ids") / id_type.itemsize).cast("bigint")
    with scratch_steps(spark) as persist:
        encoded = docs.select(*keys, "source", ids.alias("ids"))
        encoded = persist(encoded.withColumn("doc_tokens", n_tokens))

    queue, schedule = _assign_queues(encoded, weights, max_queues, length)
    row_hash = xxhash64(lit(seed), *keys, "doc_tokens")
    bucket_bits = (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    bucketed = encoded.withColumns(
        {"queue": queue, "part": shiftright(row_hash, 64 - bucket_bits)}
    )
    queued = with_exclusive_prefix_sum(
        bucketed, "queue", "part", [row_hash, *keys, "source", "ids"], "doc_tokens"
    )
    queued = queued.withColumnRenamed("before", "queue_position")

    passthrough = queued.select(*keys, "source", "queue_position", "doc_tokens").schema
    position_fields = [
        StructField(name, LongType()) for name in _PIECE_POSITION_COLUMNS
    ]
    piece_schema = StructType(
        [*passthrough, *position_fields, StructField("ids", BinaryType())]
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in get_chunk_slices(batch["ids"]):
                yield _split_into_pieces(
                    batch[chunk], passthrough.names, schedule, length, id_type
                )

    return queued.mapInArrow(split_batches, piece_schema)


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Concatenate and pad the pieces into ``sequence_id, ids, piece_offsets, n_tokens`` rows."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(concatenated, 4 * length, lit(pad_id.to_bytes(4, "little")))
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", padded.alias("ids"), offsets, "n_tokens")


def _assign_queues(
    encoded: DataFrame,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
    length: int,
) -> tuple[Column, RoundRobin]:
    """Return the queue index column and the schedule. The last index is the shared queue."""
    sources = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights is not None:
        has_weight = col("source").isin(list(weights))
        sources = sources.filter(has_weight | (isnull("source") & lit(None in weights)))
    top_sources = sources.orderBy(desc("tokens"), "source").take(max_queues)
    totals = [row.tokens for row in top_sources]
    totals.append((encoded.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(totals))
    shares = (
        totals
        if weights is None
        else [*(weights[row.source] for row in top_sources), 1.0]
    )
    cases = [
        when(col("source").eqNullSafe(row.source), i)
        for i, row in enumerate(top_sources)
    ]
    return coalesce(*cases, lit(len(top_sources))), RoundRobin.over(
        totals, shares, length
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    passthrough_cols: list[str],
    schedule: RoundRobin,
    length: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    queue, position, size = (
        docs[c].to_numpy() for c in ("queue", "queue_position", "doc_tokens")
    )
    doc_idx, cycle = _candidate_cycles(schedule, queue, position, size)
    before = schedule.sent_before(cycle)
    after = schedule.sent_before(cycle + 1)
    queue_idx = np.arange(len(doc_idx)), queue[doc_idx]
    first_token = np.maximum(before[queue_idx], position[doc_idx])
    n_sent = np.minimum(after[queue_idx], (position + size)[doc_idx]) - first_token
    is_earlier_queue = np.arange(len(schedule.totals)) < queue[doc_idx, None]
    global_offset = (
        np.where(is_earlier_queue, after, before).sum(axis=1)
        + first_token
        - before[queue_idx]
    )

    # A queue's turn is at most one sequence long, so it crosses at most one sequence boundary.
    head_length = np.minimum(n_sent, length - global_offset % length)
    lengths = np.stack([head_length, n_sent - head_length], axis=1)
    turn_idx, is_overflow = np.nonzero(lengths)
    turn_offset = head_length[turn_idx] * is_overflow
    lengths = lengths[turn_idx, is_overflow]
    starts = (first_token - position[doc_idx])[turn_idx] + turn_offset
    ids = flatten_bytes(docs["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        [
            *docs.select(passthrough_cols).take(doc_idx[turn_idx]).columns,
            starts,
            lengths,
            *np.divmod(global_offset[turn_idx] + turn_offset, length),
            to_binary_array(ids, lengths_to_offsets(lengths)),
        ],
        names=[*passthrough_cols, *_PIECE_POSITION_COLUMNS, "ids"],
    )


def _candidate_cycles(
    schedule: RoundRobin, queue: np.ndarray, position: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and the cycles in which they may emit tokens, in order.

    A queue with a tiny share is idle in most cycles, so its cycles are looked up per token.
    """
    first_cycle = schedule.cycle_of(queue, position)
    n_cycles = schedule.cycle_of(queue, position + size - 1) - first_cycle + 1
    doc_idx, step = expand_counts(np.minimum(n_cycles, size))
    cycle = first_cycle[doc_idx] + step
    is_sparse = (n_cycles > size)[doc_idx]
    cycle[is_sparse] = schedule.cycle_of(
        queue[doc_idx[is_sparse]], position[doc_idx[is_sparse]] + step[is_sparse]
    )
    is_new = run_starts(cycle) | (step == 0)
    return doc_idx[is_new], cycle[is_new]
