"""Count tokens under a unigram language model without materialising them.

A word's best segmentation is computed from forward (Viterbi) scores, and the score at each position depends only
on the prefix up to it. Each task therefore inserts its distinct words into a trie, scores each shared prefix
once, and reads a word's token count from its terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from deskmill.llm.batches import EncodedWords, split_batches
from deskmill.llm.corpus import select_texts

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# An unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
# A cost packs the negated fixed-point score into an integer's high bits and the token count into its low bits.
# Sums are exact, and minimising the cost selects the best score, breaking ties by fewest tokens.
SCORE_UNITS, COUNT_BITS = 1 << 24, 32
CODE_POINT_BITS = 21
SLICE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class UnigramModel:
    """Pieces with their log-probabilities. With ``byte_fallback``, an unknown character is one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load the pieces from a local SentencePiece model file, ignoring its normalisation rules.

        BPE models store ranks as scores, so their piece probabilities are estimated from
        rank order using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = model.get_score(ids)
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
        return cls(
            dict(zip(model.id_to_piece(ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )


class ForwardTrie:
    """A trie of words in which each node caches the cost of the best segmentation of its prefix.

    The trie resets at ``max_nodes`` and stores no nodes deeper than ``max_depth``. Neither limit affects results.
    """

    def __init__(
        self, model: UnigramModel, max_nodes: int = 800_000, max_depth: int = 64
    ) -> None:
        # Index every suffix of every piece so the backward search can stop at the first miss.
        self._endings = {
            piece[start:]: None for piece in model.scores for start in range(len(piece))
        }
        self._endings.update(
            (piece, _score_to_cost(score) + 1) for piece, score in model.scores.items()
        )
        self._unknown = _score_to_cost(
            min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._longest = max(map(len, model.scores), default=1)
        self._byte_fallback = model.byte_fallback
        self._max_nodes = max_nodes
        self._max_depth = max_depth
        self._children: dict[int, int] = {}
        self.costs = [0]

    def insert(self, word: str) -> int:
        """Insert a word and return its cost, scoring only the prefixes that are not already cached."""
        if len(self.costs) >= self._max_nodes:
            self._children, self.costs = {}, [0]
        children, costs = self._children, self.costs
        node, prefix_costs = 0, deque([0], self._longest)
        for depth, char in enumerate(word, 1):
            edge = node << CODE_POINT_BITS | ord(char)
            if depth > self._max_depth:
                cost = self._forward(word, depth, prefix_costs)
            elif node := children.get(edge):
                cost = costs[node]
            else:
                node = children[edge] = len(costs)
                costs.append(cost := self._forward(word, depth, prefix_costs))
            prefix_costs.appendleft(cost)
        return prefix_costs[0]

    def _forward(self, word: str, end: int, prefix_costs: deque[int]) -> int:
        """Return the minimum cost of ``word[:end]``, given the costs of its shorter prefixes, longest first."""
        suffix_costs = self._endings
        best_cost = math.inf
        start = end
        if suffix_costs.get(last_char := word[end - 1]) is None:
            best_cost = (
                prefix_costs[0]
                + self._unknown
                + (len(last_char.encode()) if self._byte_fallback else 1)
            )
        for prefix_cost in prefix_costs:
            start -= 1
            piece_cost = suffix_costs.get(word[start:end], False)
            if piece_cost is False:
                break
            if (
                piece_cost is not None
                and (cost := prefix_cost + piece_cost) < best_cost
            ):
                best_cost = cost
        return best_cost


def _score_to_cost(score: float) -> int:
    return round(-score * SCORE_UNITS) << COUNT_BITS


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each row's best segmentation.

    Text is split on every space, and each pre-token is prefixed with the word-start marker. Ties between
    segmentations are broken by fewest tokens. All metrics are zero for null or empty text.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = ForwardTrie(model)
        for batch in split_batches(batches, SLICE_BYTES):
            words = EncodedWords.of(
                pc.split_pattern(batch["text"], " "), keep_empty=True
            )
            costs = (
                divmod(trie.insert(WORD_START + word), 1 << COUNT_BITS)
                for word in words.vocabulary.to_pylist()
            )
            score_units, token_counts = np.fromiter(
                costs, (np.int64, 2), len(words.vocabulary)
            ).T
            has_text = pc.binary_length(batch["text"]).to_numpy() > 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pre_tokens": words.sizes * has_text,
                    "n_tokens": words.totals(token_counts) * has_text,
                    "log_probability": -words.totals(score_units)
                    * has_text
                    / SCORE_UNITS,
                }
            )

    schema = (
        "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double"
    )
    return select_texts(docs).mapInArrow(count_batch_tokens, schema)
