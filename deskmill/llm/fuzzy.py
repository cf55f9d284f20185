"""Fuzzy-match batches of words against a lexicon by intersecting their Levenshtein automata with its trie."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from deskmill.llm.batches import sizes_to_offsets, ranges

# Automaton state is one 64-bit mask of word positions per edit count, which limits the term length.
MAX_TERM_LENGTH = 56
WORDS_PER_TRAVERSAL = 4096


class Term(NamedTuple):
    """A lexicon entry. A stem also matches words that have it as an exact or fuzzy prefix."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum Levenshtein distance allowed for a match."""
        return (len(self.text) >= 4) + (len(self.text) >= 9)


class Matches(NamedTuple):
    """Parallel arrays holding the word index, term index and edit distance of each match."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


class LexiconTrie:
    """A trie with nodes numbered in breadth-first order, so each node's children form a contiguous range."""

    def __init__(self, terms: Sequence[Term]) -> None:
        if not all(0 < len(term.text) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {
            term.text[:end] for term in terms for end in range(len(term.text) + 1)
        } | {""}
        node_by_prefix = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        nonempty_prefixes = list(node_by_prefix)[1:]
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in nonempty_prefixes], int
        )
        self._n_children = np.bincount(parents, minlength=len(node_by_prefix))
        self._first_child = sizes_to_offsets(self._n_children)[:-1] + 1
        self._alphabet, self._letter = np.unique(
            [0, *(ord(prefix[-1]) for prefix in nonempty_prefixes)], return_inverse=True
        )
        # Each node stores the term and stem ending there, plus its subtree's maximum edits and matchable word lengths.
        self._term, self._stem = np.full((2, len(node_by_prefix)), -1)
        self._budget = np.zeros(len(node_by_prefix), int)
        self._lengths = np.zeros(len(node_by_prefix), np.uint64)
        for term_idx, term in enumerate(terms):
            (self._stem if term.is_stem else self._term)[
                node_by_prefix[term.text]
            ] = term_idx
            max_length = 63 if term.is_stem else len(term.text) + term.max_edits
            path = [
                node_by_prefix[term.text[:end]] for end in range(len(term.text) + 1)
            ]
            self._budget[path] = np.maximum(self._budget[path], term.max_edits)
            self._lengths[path] |= np.uint64(
                (2 << max_length) - (1 << len(term.text) - term.max_edits)
            )
        self._allowed = np.array([term.max_edits for term in terms] + [-1])
        # Longer words can only match stems, so truncating them to this width does not change the result.
        self._width = (
            max((len(term.text) + term.max_edits for term in terms), default=0) + 1
        )

    def match(self, words: Sequence[str]) -> Matches:
        """Return all (word, term) pairs within the term's maximum edit distance."""
        matches = [np.empty((3, 0), int)]
        for start in range(0, len(words), WORDS_PER_TRAVERSAL):
            matches += (
                chunk + [[start], [0], [0]]
                for chunk in self._walk(words[start : start + WORDS_PER_TRAVERSAL])
            )
        return Matches(*np.hstack(matches))

    def _walk(self, words: Sequence[str]) -> list[np.ndarray]:
        """Traverse the trie breadth-first, keeping the (word, node) pairs whose automaton has active states.

        Bit i of ``states[e]`` is set if the path to the node is within e edits of the word's first i characters.
        """
        word_array = np.array(words, f"<U{self._width}")
        end_masks = np.uint64(1) << np.strings.str_len(word_array).astype(np.uint64)
        char_masks = self._letter_places(
            word_array.view(np.uint32).reshape(len(words), self._width)
        )
        word_idx = np.arange(len(words))
        node_idx = np.zeros(len(words), int)
        states = np.array(
            [
                ((2 << edits) - 1) & (2 * end_masks - 1)
                for edits in range(self._budget[0] + 1)
            ]
        )
        matches = []
        while len(word_idx):
            parent_idx = np.repeat(np.arange(len(word_idx)), self._n_children[node_idx])
            word_idx = word_idx[parent_idx]
            node_idx = ranges(self._first_child[node_idx], self._n_children[node_idx])
            valid_length_idx = np.flatnonzero(
                self._lengths[node_idx] & end_masks[word_idx]
            )
            word_idx = word_idx[valid_length_idx]
            node_idx = node_idx[valid_length_idx]
            states = _advance_states(
                states.take(parent_idx[valid_length_idx], axis=1),
                char_masks[word_idx, self._letter[node_idx]],
            ) & (2 * end_masks[word_idx] - 1)
            active_idx = np.flatnonzero(
                states[self._budget[node_idx], np.arange(len(node_idx))]
            )
            word_idx = word_idx[active_idx]
            node_idx = node_idx[active_idx]
            states = states.take(active_idx, axis=1)

            edits = (states & end_masks[word_idx] == 0).sum(axis=0)
            matches.append(
                np.array([word_idx, self._term[node_idx], edits])[
                    :, edits <= self._allowed[self._term[node_idx]]
                ]
            )
            # A stem's edit distance is the minimum over all prefixes of the word.
            edits = (states == 0).sum(axis=0)
            matches.append(
                np.array([word_idx, self._stem[node_idx], edits])[
                    :, edits <= self._allowed[self._stem[node_idx]]
                ]
            )
        return matches

    def _letter_places(self, code_points: np.ndarray) -> np.ndarray:
        """For each word and lexicon character, return a bitmask of the positions just after its occurrences."""
        char_masks = np.zeros((len(code_points), len(self._alphabet)), np.uint64)
        alphabet_idx = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        alphabet_idx[self._alphabet[alphabet_idx] != code_points] = 0
        for position in range(code_points.shape[1]):
            char_masks[
                np.arange(len(code_points)), alphabet_idx[:, position]
            ] |= np.uint64(2 << position)
        return char_masks


def _advance_states(states: np.ndarray, char_masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one character. A match is free; an insertion, substitution or deletion costs one edit."""
    next_states = states << 1 & char_masks
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
