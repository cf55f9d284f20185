"""Streaming byte-pair encoding (BPE) and decoding with state bounded independently of the input length.

The lookahead bound follows Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

NO_RULE = 1 << 29


def required_lookahead(merges: Sequence[tuple[int, int, int]]) -> int:
    """Return how many symbols must follow a token before it is stable, meaning no further input can change it.

    ``merges`` are (left, right, result) in rank order. Further input can change a token only through a rule that
    merges it with an unstable right neighbour, and that token's left neighbour only through a later rule. A single
    pass over the rules therefore finds how far from the end of the input each unstable token can start.
    Each token must be produced by one rule that precedes all rules using it, which training guarantees.
    """
    lengths = defaultdict(lambda: 1)
    lookahead = defaultdict(int)
    for left, right, result in merges:
        if result in lengths:
            raise ValueError(f"token {result} is made twice or used before it is made")
        lengths[result] = lengths[left] + lengths[right]
        lookahead[left] = lookahead[result] = max(
            lookahead[left], lengths[left] + lookahead[right]
        )
    return max(lookahead.values(), default=0)


class MergeTransducer:
    """A streaming BPE encoder that buffers at most a small multiple of the lookahead.

    ``inner_ids`` and ``final_ids`` map each byte to its word-internal and word-final token id.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        inner_ids: Sequence[int],
        final_ids: Sequence[int],
    ) -> None:
        # The last byte is also unstable, because it may turn out to be word-final.
        self.lookahead = required_lookahead(merges) + 1
        self._inner = list(inner_ids)
        self._final = list(final_ids)
        self._results = [result for _, _, result in merges]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(*inner_ids, *final_ids, *self._results) + 1)
        ]
        self._lengths = dict.fromkeys([*inner_ids, *final_ids], 1)
        for rank, (left, right, result) in enumerate(merges):
            self._ranks[left][right] = rank
            self._lengths[result] = self._lengths[left] + self._lengths[right]
        self.capacity = 2 * self.lookahead + max(self._lengths.values())
        self.held = b""

    def feed(self, data: bytes, ends_word: bool) -> list[int]:
        """Consume the next bytes of a word and return the tokens that have become stable."""
        stable_tokens: list[int] = []
        offset = 0
        while len(data) - offset > (free_bytes := self.capacity - len(self.held)):
            stable_tokens += self._release(
                self.held + data[offset : offset + free_bytes]
            )
            offset += free_bytes
        self.held += data[offset:]
        if ends_word and self.held:
            word, self.held = self.held, b""
            stable_tokens += self._merge(
                [*map(self._inner.__getitem__, word[:-1]), self._final[word[-1]]]
            )
        return stable_tokens

    def _release(self, window: bytes) -> list[int]:
        """Encode a full window, return the tokens followed by at least ``lookahead`` bytes, and buffer the rest."""
        tokens = self._merge(list(map(self._inner.__getitem__, window)))
        unstable_bytes = 0
        while unstable_bytes < self.lookahead:
            unstable_bytes += self._lengths[tokens.pop()]
        self.held = window[-unstable_bytes:]
        return tokens

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge rules to one window in place, lowest rank first and left to right within a rank."""
        rules, results = self._ranks, self._results
        ranks = [
            rules[left].get(right, NO_RULE) for left, right in pairwise(tokens)
        ] + [NO_RULE]
        while (rank := min(ranks)) != NO_RULE:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = token = results[rank]
            if index:
                ranks[index - 1] = rules[tokens[index - 1]].get(token, NO_RULE)
            if index + 1 < len(tokens):
                ranks[index] = rules[token].get(tokens[index + 1], NO_RULE)
        return tokens


class StreamingDetokenizer:
    """An incremental decoder from token ids to text.

    ``token_bytes`` holds the bytes of every token. A character can span tokens, so the decoder buffers an incomplete
    UTF-8 sequence (at most three bytes) and a trailing ``separator``, which is emitted only if more text follows.
    """

    def __init__(self, token_bytes: np.ndarray, separator: bytes) -> None:
        self._spellings = token_bytes
        self._gap = separator
        self.held = b""

    def feed(self, ids: np.ndarray, ends_text: bool) -> str:
        """Consume the next token ids and return the newly completed characters. Unknown ids are skipped."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = self.held + b"".join(self._spellings[valid_ids].tolist())
        text, consumed = codecs.utf_8_decode(
            data.removesuffix(self._gap), "replace", ends_text
        )
        self.held = b"" if ends_text else data[consumed:]
        return text
