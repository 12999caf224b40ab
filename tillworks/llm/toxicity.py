"""Toxicity scoring from exact and fuzzy lexicon matches, weighted by context.

Quoted or reported terms are down-weighted, and terms directed at the reader are up-weighted.
The two highest weights for each term are added to the log odds that the text is abusive.

Edge cases: null or empty text has no matches and gets the lexicon's lowest score. Each row is scored
independently from its full text alone, so ids may be null or duplicated. Empty input produces an
empty result.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillworks.llm.batches import Kernel, decode_strings, make_text_udf
from tillworks.llm.fuzzy import LexiconAutomaton, TokenizedTexts
from tillworks.llm.lexicon import Lexicon

THRESHOLD = 0.5

# Identical matches are scored only once if this many following characters are also identical.
_MAX_PHRASE_LENGTH = 20

_RESULT_SCHEMA = (
    "score double, matches array<struct<"
    "start: bigint, end: bigint, term: string, edits: bigint, use: string, weight: double>>"
)

# A quotation mark is opening if it adjoins the next word, and closing if it adjoins the previous one.
_OPEN_QUOTE = re.compile(
    r"""(?:(?<![^\s(\[:])["'](?!\s)|[“„‘«])(?:[^"'“”’»]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"“„«]*?(?:(?<!\s)["'“’](?!\w)|[”»])""")
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ContextRules:
    """Rules that adjust a match's weight based on its context window.

    Quotation marks are detected within ``characters`` on each side. Cue words must be in the same
    sentence, within ``words`` before the match or, for ``addressing``, on either side.
    """

    characters: int = 160
    words: int = 5
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.5
    reporting: frozenset[str] = frozenset(
        "called insult quote quoted reported said says shouted slur term word wrote".split()
    )
    addressing: frozenset[str] = frozenset("you your yours yourself yourselves".split())

    def weigh(
        self, text: str, start: int, end: int, base_weight: float
    ) -> tuple[str, float]:
        """Return the usage type and adjusted weight of the match at ``start:end`` in lowercase text."""
        left = text[max(start - self.characters, 0) : start]
        right = text[end : end + self.characters]
        open_quote = _OPEN_QUOTE.search(left)
        if open_quote and _CLOSE_QUOTE.match(right):
            reporting_cues = self.reporting.intersection(
                self._last_words(left[: open_quote.start()])
            )
            return "quoted", base_weight * self.quoted * (
                self.reported if reporting_cues else 1
            )
        words_before = self._last_words(left)
        words_after = _WORD.findall(_SENTENCE_END.split(right)[0])[: self.words]
        if self.addressing.intersection(words_before + words_after):
            return "addressed", base_weight * self.addressed
        if self.reporting.intersection(words_before):
            return "reported", base_weight * self.reported
        return "plain", base_weight

    def _last_words(self, text: str) -> list[str]:
        return _WORD.findall(_SENTENCE_END.split(text)[-1])[-self.words :]


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, context: ContextRules = ContextRules()
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``matches`` columns, without a shuffle.

    Each match has its code point offsets, lexicon term, edit distance, usage type and weight.
    """
    toxicity = _toxicity_column(lexicon, context)
    return docs.withColumns(
        {"score": toxicity["score"], "matches": toxicity["matches"]}
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    context: ContextRules = ContextRules(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    return docs.filter(_toxicity_column(lexicon, context)["score"] < threshold)


def _toxicity_column(lexicon: Lexicon, context: ContextRules) -> Column:
    def make_kernel() -> Kernel:
        automaton = LexiconAutomaton(list(lexicon.terms))
        return lambda texts: _score_batch(
            TokenizedTexts(decode_strings(texts)), automaton, lexicon, context
        )

    return make_text_udf(make_kernel, _RESULT_SCHEMA)("text")


def _score_batch(
    tokenized: TokenizedTexts,
    automaton: LexiconAutomaton,
    lexicon: Lexicon,
    context: ContextRules,
) -> pa.Array:
    matches = [[] for _ in tokenized.texts]
    weights = [defaultdict(dict) for _ in tokenized.texts]
    for text_idx, start, end, term, edits in automaton.find(tokenized):
        text = tokenized.texts[text_idx]
        if base_weight := lexicon.evidence(text[start:end], term, edits, len(text)):
            usage, weight = context.weigh(text, start, end, base_weight)
            matches[text_idx].append((start, end, term, edits, usage, weight))
            weights[text_idx][term][
                usage, text[start : end + _MAX_PHRASE_LENGTH]
            ] = weight
    totals = [
        sum(sum(sorted(usages.values())[-2:]) for usages in terms.values())
        for terms in weights
    ]
    scores = [
        lexicon.prior_odds / (lexicon.prior_odds + math.exp(-total)) for total in totals
    ]
    int_type, str_type = pa.int64(), pa.string()
    match_type = pa.struct(
        dict(
            start=int_type,
            end=int_type,
            term=str_type,
            edits=int_type,
            use=str_type,
            weight=pa.float64(),
        )
    )
    columns = [pa.array(scores, pa.float64()), pa.array(matches, pa.list_(match_type))]
    return pa.StructArray.from_arrays(columns, ["score", "matches"])
