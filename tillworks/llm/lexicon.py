"""A weighted lexicon of toxic terms, learned from labelled documents.

A toxic text is modelled as a clean text with a few terms inserted. A word's weight is its
insertion rate in toxic texts relative to its background rate in texts of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    log,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.batches import (
    Kernel,
    get_chunk_slices,
    decode_strings,
    make_text_udf,
)
from tillworks.llm.frames import scratch_steps
from tillworks.llm.fuzzy import LexiconAutomaton, TokenizedTexts
from tillworks.sources.workspace import materialize_with_count, materialize_with_metrics

# Frequency of a term at edit distance 0, 1 and 2, relative to its correct spelling.
MISSPELLING_RATES = (1.0, 0.2, 0.05)

# Prefix lengths used as stems, so that forms of the same word pool their counts.
_STEM_LENGTHS = (4, 6)

_MAX_STEM_OCCURRENCES = 3

# Caps both a text's contribution to a stem's count and its number of candidate terms.
_WORDS_PER_TEXT = 3

# A candidate stem must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 10

# Pseudocount added to clean counts, so spellings unseen in clean examples get a finite weight.
_SMOOTHING_COUNT = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms, each weighted by how much a match raises the ``prior_odds`` of toxicity.

    Weights are calibrated for texts of ``typical_length`` code points, or for any length if it is
    unset. ``misspelled`` overrides them for a term at a given edit distance, and ``spellings``
    for individual words, such as benign words that only resemble a term.
    """

    terms: Mapping[str, float]
    misspelled: Mapping[tuple[str, int], float] = field(default_factory=dict)
    spellings: Mapping[str, float] = field(default_factory=dict)
    prior_odds: float = 0.01
    typical_length: float | None = None

    def evidence(self, spelling: str, term: str, edits: int, text_length: int) -> float:
        """Return one match's contribution to the log odds."""
        default_weight = self.misspelled.get(
            (term, edits), self.terms[term] * MISSPELLING_RATES[edits]
        )
        length_norm = (
            max(text_length / self.typical_length, 1) if self.typical_length else 1
        )
        return math.log1p(self.spellings.get(spelling, default_weight) / length_norm)


class _SampleStats(NamedTuple):
    toxic: int
    clean: int
    typical_length: float
    label_odds: float


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    max_words: int = 50_000,
) -> Lexicon:
    """Learn a lexicon from ``doc_id, text`` rows and their ``doc_id, toxic`` labels (0 or 1).

    The model is fitted on at most ``rows_per_class`` labelled rows per class and keeps at most
    ``max_words`` terms and spellings. Duplicate texts count once. Rows with a null id, text or
    label are ignored, and the lexicon is empty unless both classes are present.
    """
    labels = labels.filter(isnotnull("doc_id")).select("doc_id", "toxic")
    clean, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(clean.union(toxic)), "doc_id")
    )
    with scratch_steps(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            sample.select("text", (col("toxic") == 1).alias("toxic")).distinct(),
            toxic=count_if("toxic"),
            clean=count_if(~col("toxic")),
            typical_length=avg(F.length("text")),
        )
        if not (metrics["toxic"] and metrics["clean"]):
            return Lexicon({})
        odds = labels.selectExpr("count_if(toxic = 1) / count_if(toxic = 0)").first()[0]
        stats = _SampleStats(**metrics, label_odds=odds)
        stem_scores = _select_toxic_stems(examples, stats, max_words)
        terms = _select_candidate_terms(
            examples.filter("toxic"), stem_scores, max_words
        )
        return _fit_term_weights(
            _count_fuzzy_matches(examples, terms, max_words), stats
        )


def _stems(word: str) -> list[str]:
    return [
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if len(word) >= length),
    ]


def _stem_occurrences(words: set[str]) -> list[str]:
    """List each stem once per word that has it, up to ``_WORDS_PER_TEXT`` times."""
    counts = Counter(stem for word in words for stem in _stems(word))
    repeats = (
        [stem] * (min(n, _WORDS_PER_TEXT) - 1) for stem, n in counts.items() if n > 1
    )
    return [*counts, *chain.from_iterable(repeats)]


def _select_toxic_stems(
    examples: DataFrame, stats: _SampleStats, limit: int
) -> dict[str, float]:
    """Return stems significantly associated with toxicity and their log-likelihood ratios.

    The significance threshold is corrected for the number of stems tested.
    """

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in get_chunk_slices(batch["text"]):
                total, toxic = Counter(), Counter()
                vocabularies = TokenizedTexts(
                    decode_strings(batch["text"][chunk])
                ).vocabularies()
                for words, is_toxic in zip(
                    vocabularies, batch["toxic"][chunk].to_pylist()
                ):
                    stems = _stem_occurrences(words)
                    total.update(stems)
                    toxic.update(stems if is_toxic else ())
                if total:
                    columns = [
                        list(total),
                        list(total.values()),
                        [toxic[stem] for stem in total],
                    ]
                    yield pa.record_batch(columns, names=["stem", "total", "toxic"])

    total, toxic = col("total"), col("toxic")
    stem_counts, n_tested = materialize_with_count(
        examples.mapInArrow(count_stems, "stem string, total bigint, toxic bigint")
        .groupBy("stem")
        .agg(F.sum(total).alias("total"), F.sum(toxic).alias("toxic"))
        .filter(total >= _MAX_STEM_OCCURRENCES)
    )
    pooled_rate = total / (stats.toxic + stats.clean)
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / class_size / pooled_rate))
        for observed, class_size in ((toxic, stats.toxic), (total - toxic, stats.clean))
    )
    significant_stems = (
        stem_counts.filter(
            toxic / stats.toxic >= _MIN_LIFT * (total - toxic) / stats.clean
        )
        .select("stem", log_likelihood_ratio.alias("evidence"))
        .filter(col("evidence") >= math.log(n_tested + 1))
    )
    return dict(significant_stems.orderBy(desc("evidence"), "stem").take(limit))


def _select_candidate_terms(
    toxic_docs: DataFrame, stem_scores: Mapping[str, float], limit: int
) -> list[str]:
    """Select candidate terms from the few highest-scoring words of each toxic text.

    When a text has many near-duplicates, its other words also correlate with toxicity but add
    no signal.
    """

    def select_top_words(words: set[str]) -> list[str]:
        scored = sorted(
            (max(stem_scores.get(stem, 0) for stem in _stems(word)), word)
            for word in words
        )
        return [word for score, word in scored[-_WORDS_PER_TEXT:] if score]

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(select_top_words, TokenizedTexts(decode_strings(texts)).vocabularies()),
            pa.list_(pa.string()),
        )

    candidates_udf = make_text_udf(lambda: kernel, "array<string>")
    term_counts = (
        toxic_docs.select(explode(candidates_udf("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    return [row.term for row in term_counts.orderBy(desc("count"), "term").take(limit)]


def _count_fuzzy_matches(
    examples: DataFrame, terms: Sequence[str], limit: int
) -> list[Row]:
    """Count examples containing each matched word, as ``spelling, term, edits, toxic, clean``."""

    def make_kernel() -> Kernel:
        automaton = LexiconAutomaton(terms)
        match_type = pa.struct(
            {"spelling": pa.string(), "term": pa.string(), "edits": pa.int32()}
        )

        def kernel(texts: pa.Array) -> pa.Array:
            tokenized = TokenizedTexts(decode_strings(texts))
            matches = [set() for _ in tokenized.texts]
            for text_idx, start, end, term, edits in automaton.find(tokenized):
                matches[text_idx].add(
                    (tokenized.texts[text_idx][start:end], term, edits)
                )
            return pa.array(map(list, matches), pa.list_(match_type))

        return kernel

    match_udf = make_text_udf(
        make_kernel, "array<struct<spelling: string, term: string, edits: int>>"
    )
    return (
        examples.select("toxic", inline(match_udf("text")))
        .groupBy("spelling", "term", "edits")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
        .orderBy(desc(col("toxic") + col("clean")), "spelling")
        .take(limit)
    )


def _fit_term_weights(match_counts: Sequence[Row], stats: _SampleStats) -> Lexicon:
    def excess_rate(row: Row) -> float:
        """Return the rate in toxic texts above the clean rate, discounted for selection bias."""
        discounted_count = row.toxic - (1 if row.edits else 0.5)
        return max(discounted_count / stats.toxic - row.clean / stats.clean, 0.0)

    def weight(rate: float, clean_count: int) -> float:
        return rate * stats.clean / (clean_count + _SMOOTHING_COUNT)

    terms = {
        row.term: row for row in match_counts if not row.edits and excess_rate(row)
    }
    variants = [row for row in match_counts if row.edits and row.term in terms]

    def misspelling_rate(term: str, edits: int) -> float:
        return excess_rate(terms[term]) * MISSPELLING_RATES[edits]

    # Good-Turing estimate: benign variants seen exactly once predict the rate of unseen ones.
    singletons = Counter(
        (row.term, row.edits) for row in variants if (row.toxic, row.clean) == (0, 1)
    )
    prob_no_terms = max(
        math.exp(-sum(map(excess_rate, terms.values()))), 1 / stats.toxic
    )
    return Lexicon(
        terms={
            term: weight(excess_rate(row), row.clean) for term, row in terms.items()
        },
        misspelled={
            key: weight(misspelling_rate(*key), count)
            for key, count in singletons.items()
        },
        spellings={
            row.spelling: weight(excess_rate(row), row.clean)
            for row in variants
            if row.clean
        },
        prior_odds=min(stats.label_odds * prob_no_terms, 0.5),
        typical_length=stats.typical_length,
    )
