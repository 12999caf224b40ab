"""Vectorized fuzzy matching of lexicon terms against the words in a batch of texts."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillworks.llm.batches import lengths_to_offsets

# Symbols that mask a letter when they appear inside a word, as in "st*pid".
_MASK_CHARS = "@$*!"

_MAX_STATES = 200_000
_DEAD, _START, _UNKNOWN = 0, 1, -1


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance, which is lower for short terms to limit false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 6 else 2


def fold_case(text: str) -> str:
    """Lowercase text, preserving its length. Only the dotted capital I would otherwise expand."""
    return text.replace("İ", "i").lower()


class TokenizedTexts:
    """A batch of texts tokenized into lowercase words (runs of letters, marks and digits)."""

    def __init__(self, texts: Sequence[str]):
        self.texts = [fold_case(text) for text in texts]
        self._joined = "".join(f" {text}" for text in self.texts) + " "
        self._points = np.frombuffer(
            self._joined.encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._points))
        char_classes = self.translate(_kind, np.uint8)
        in_word = char_classes == 1
        in_word[1:-1] |= (char_classes[1:-1] == 2) & in_word[:-2] & in_word[2:]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = (
            lengths_to_offsets([len(text) + 1 for text in self.texts]) + 1
        )

    def translate(self, encode_char: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character to an integer, calling ``encode_char`` once per distinct one."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [
            encode_char(chr(code_point)) for code_point in self._alphabet
        ]
        return table.take(self._points)

    def vocabularies(self) -> Iterator[set[str]]:
        """Yield the set of distinct words in each text."""
        splits = np.searchsorted(self.starts, self.text_starts[1:-1])
        for starts, ends in zip(
            np.split(self.starts, splits), np.split(self.ends, splits)
        ):
            yield {
                self._joined[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            }


class LexiconMatch(NamedTuple):
    """A matched word's text index, code point offsets, closest term and edit distance."""

    text_no: int
    start: int
    end: int
    term: str
    edits: int


class LexiconAutomaton:
    """A Levenshtein automaton intersected with a lexicon trie.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    distance. Transitions are computed lazily and cached in a table, so all words advance together
    with one lookup per letter. Most reach the dead state after three or four letters.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms = sorted(terms)
        self._letters = {
            c: n for n, c in enumerate(sorted(set("".join(terms))), start=1)
        }
        self._children: list[dict[int, int]] = [{}]
        self._budgets, self._term_at = [0], {}
        for term_id, term in enumerate(self._terms):
            self._term_at[self._add_to_trie(term)] = term_id
        self._forget_states()

    def find(self, words: TokenizedTexts) -> list[LexiconMatch]:
        """Match words to their closest term within its edit limit, breaking ties by sort order."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        states = self._final_states(words)
        matched = np.flatnonzero(self._verdicts[states, 1] >= 0)
        text_no = np.searchsorted(words.text_starts, words.starts[matched], "right") - 1
        starts, ends = (
            offsets[matched] - words.text_starts[text_no]
            for offsets in (words.starts, words.ends)
        )
        rows = np.column_stack(
            [text_no, starts, ends, self._verdicts[states[matched]]]
        ).tolist()
        return [
            LexiconMatch(*span, self._terms[term_id], edits)
            for *span, edits, term_id in rows
        ]

    def _final_states(self, words: TokenizedTexts) -> np.ndarray:
        letters = words.translate(lambda letter: self._letters.get(letter, 0), np.int32)
        final = np.full(len(words.starts), _DEAD)
        active = np.arange(len(final))
        offsets = words.starts
        states = np.full(len(final), _START)
        while len(active):
            states = self._advance(states, letters[offsets])
            offsets = offsets + 1
            at_word_end = offsets == words.ends[active]
            final[active[at_word_end]] = states[at_word_end]
            remaining = np.flatnonzero(~at_word_end & (states != _DEAD))
            active = active[remaining]
            offsets = offsets[remaining]
            states = states[remaining]
        return final

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        n_columns = self._table.shape[1]
        cells = states.astype(np.intp) * n_columns + letters
        for cell in set(cells[self._table.take(cells) == _UNKNOWN].tolist()):
            state, letter = divmod(cell, n_columns)
            reachable: dict[int, int] = {}
            for node, edits in self._states[state]:
                self._reach(reachable, node, edits + 1)
                for expected, child in self._children[node].items():
                    self._reach(reachable, child, edits + (expected != letter))
            next_state = self._number(reachable)
            self._table[state, letter] = next_state
        return self._table.take(cells)

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Record a node and the descendants reachable by deleting letters from a term."""
        if edits < reachable.get(node, self._budgets[node] + 1):
            reachable[node] = edits
            if edits < self._budgets[node]:
                for child in self._children[node].values():
                    self._reach(reachable, child, edits + 1)

    def _number(self, reachable: dict[int, int]) -> int:
        state = tuple(sorted(reachable.items()))
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            ]
            matches = [
                c for c in candidates if c[0] <= max_edit_distance(self._terms[c[1]])
            ]
            self._verdicts[state_id] = min(matches, default=(0, -1))
        return self._numbers[state]

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((2, len(self._letters) + 1), _UNKNOWN, np.int32)
        self._verdicts = np.zeros((2, 2), np.int32)
        start_state: dict[int, int] = {}
        self._reach(start_state, 0, 0)
        self._number({})
        self._number(start_state)

    def _add_to_trie(self, term: str) -> int:
        """Insert a term and return its node. A node's budget is its subtree's max edit limit."""
        path = [0]
        for letter in term:
            child = self._children[path[-1]].setdefault(
                self._letters[letter], len(self._children)
            )
            if child == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            path.append(child)
        for node in path:
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
        return path[-1]


def _kind(character: str) -> int:
    return (
        1
        if unicodedata.category(character)[0] in "LMN"
        else 2 if character in _MASK_CHARS else 0
    )
