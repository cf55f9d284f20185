"""Exact top-k BM25 search on one shard of an inverted index, using block-max WAND (Ding and Suel, 2011).

A document is scored only if two upper bounds reach the threshold, the k-th best score so far. The first selects
pivots: it adds the bounds of the posting lists whose cursors are on the document to the maxima of the lagging lists.
The second uses the lagging lists' block maxima instead. Each better hit raises the threshold for the remaining pivots.
In both, a cursor on the document contributes its block maximum, or the exact term score for a short list.

WAND does not specify which cursor to advance. Following Broder et al., the rarest terms advance first, so the most
frequent lag and seek only to documents that are scored. The other cursors advance in one vectorised operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from deskmill.llm.batches import sizes_to_offsets, ranges, spans

# Term scores are fixed-point integers at this scale, so sums are identical in any order and on every shard.
SCORE_UNITS = 1 << 24
BLOCK_DOCUMENTS = 32
# A posting list is long if it covers at least 1/LONG_LIST_RATIO of the shard. Long lists support O(1) seeks.
LONG_LIST_RATIO = 16
# O(1) seeks need a dense matrix with one cell per list and document. Lists beyond these limits are treated as short.
LONG_LISTS, LONG_LIST_CELLS = 2048, 1 << 21
SCORES_PER_BATCH = 1 << 17
# The lagging lists' maxima may sum to this fraction of the threshold. A higher value would weaken pruning.
LAGGING_FRACTION = 0.5


class Bm25(NamedTuple):
    """BM25 parameters, including the mean document length across all shards."""

    k1: float
    b: float
    mean_length: float

    def scores(
        self, idf: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score, scaled by `SCORE_UNITS`."""
        saturation = frequencies / (
            frequencies + self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        )
        return np.ceil(idf * (self.k1 + 1) * SCORE_UNITS * saturation)


class Hits(NamedTuple):
    """Document ids and scores, sorted by descending score and then ascending id."""

    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls) -> Hits:
        """Return an empty result set."""
        return cls(np.empty(0, np.int64), np.empty(0))

    def merged(self, ids: np.ndarray, scores: np.ndarray, k: int) -> Hits:
        """Merge these hits with the given documents that have positive scores and return the top ``k``."""
        ids = np.concatenate([self.ids, ids[scores > 0]])
        scores = np.concatenate([self.scores, scores[scores > 0]])
        top_k = np.lexsort([ids, -scores])[:k]
        return Hits(ids[top_k], scores[top_k])

    def threshold(self, k: int) -> float:
        """Return the minimum score that can still enter the top ``k``."""
        return self.scores[-1] if len(self.scores) == k else 1.0


class ShardSearcher:
    """A searcher over the query terms' posting lists in one shard, with precomputed scores and upper bounds.

    ``documents`` and ``frequencies`` hold concatenated posting lists of the given ``sizes``. ``evaluated`` counts the
    documents that have been fully scored.
    """

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        documents: np.ndarray,
        frequencies: np.ndarray,
        idf: np.ndarray,
        bm25: Bm25,
    ) -> None:
        self._ids = ids
        self._documents = documents
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)
        self._scores = np.empty(len(documents))
        for start, end in spans(sizes, SCORES_PER_BATCH):
            span = slice(self._starts[start], self._starts[end])
            weights = np.repeat(idf[start:end], sizes[start:end])
            self._scores[span] = bm25.scores(
                weights, frequencies[span], lengths.take(documents[span])
            )

        num_blocks = -(-len(ids) // BLOCK_DOCUMENTS)
        self._width = num_blocks * BLOCK_DOCUMENTS
        long_lists = np.flatnonzero(sizes >= self._width / LONG_LIST_RATIO)
        long_lists = long_lists[np.argsort(idf[long_lists], kind="stable")][
            : min(LONG_LISTS, LONG_LIST_CELLS // self._width)
        ]
        self._row = np.full(len(sizes), -1, np.int16)
        self._row[long_lists] = np.arange(len(long_lists))
        matrix = np.zeros(
            (len(long_lists), self._width),
            np.min_scalar_type(int(self._scores.max(initial=0))),
        )
        for row, span in zip(
            matrix, map(slice, self._starts[long_lists], self._starts[long_lists + 1])
        ):
            row[documents[span]] = self._scores[span]
        self._list_maxima = matrix.max(axis=1).astype(float)
        self._document_maxima = matrix.sum(axis=0, dtype=float)

        block_scores = matrix.reshape(len(long_lists), num_blocks, BLOCK_DOCUMENTS)
        self._block_maxima = block_scores.max(axis=2).astype(float)
        # Quantise the upper bounds, rounding up, with a step size that keeps their sum over all lists within 16 bits.
        self._grain = (
            self._block_maxima.sum(axis=0).max()
            // (np.iinfo(np.uint16).max - len(long_lists))
            + 1
        )
        quantized_maxima = np.ceil(self._block_maxima / self._grain).astype(np.uint16)
        self._promises = ((block_scores > 0) * quantized_maxima[:, :, None]).reshape(
            matrix.shape
        )
        self._seekable = matrix.T.copy()
        self.evaluated = 0

    def improve(self, hits: Hits, terms: np.ndarray, k: int) -> Hits:
        """Search this shard, merge the results with the query's ``hits`` from other shards and return the top ``k``."""
        rows = self._row.take(terms)
        threshold = hits.threshold(k)
        short_lists = terms[rows < 0]
        rows = np.sort(rows[rows >= 0].astype(np.intp))
        postings = ranges(self._starts.take(short_lists), self._sizes.take(short_lists))
        short_list_scores = np.bincount(
            self._documents.take(postings), self._scores.take(postings), self._width
        )
        maxima = self._list_maxima.take(rows)

        # Skip the long lists' blocks before the first document whose upper bound reaches the threshold.
        is_candidate = (
            short_list_scores + np.minimum(self._document_maxima, maxima.sum())
            >= threshold
        )
        if not is_candidate[start := is_candidate.argmax()]:
            return hits
        start_block = start // BLOCK_DOCUMENTS
        start = start_block * BLOCK_DOCUMENTS
        num_lagging = maxima.cumsum().searchsorted(LAGGING_FRACTION * threshold)
        bounds = short_list_scores[start:] + self._grain * self._promises[
            rows[num_lagging:], start:
        ].sum(0, np.uint16)
        if not len(
            pivots := np.flatnonzero(bounds >= threshold - maxima[:num_lagging].sum())
        ):
            return hits

        bounds += (
            self._block_maxima[rows[:num_lagging], start_block:]
            .sum(axis=0)
            .repeat(BLOCK_DOCUMENTS)
        )
        pivots = pivots[bounds.take(pivots) >= threshold]

        # Score the pivots with the highest upper bounds first to raise the threshold early.
        pivots = pivots[np.argsort(-bounds.take(pivots))]
        batch_size = 2 * k
        while len(pivots):
            batch_size = min(
                batch_size, SCORES_PER_BATCH // max(len(self._list_maxima), 1)
            )
            batch = start + pivots[:batch_size]
            pivots = pivots[batch_size:]
            long_list_scores = (
                self._seekable.take(batch, axis=0)
                .take(rows, axis=1)
                .sum(axis=1, dtype=float)
            )
            if (
                scores := short_list_scores.take(batch) + long_list_scores
            ).max() >= threshold:
                hits = hits.merged(self._ids[batch], scores, k)
            self.evaluated, threshold = self.evaluated + len(batch), hits.threshold(k)
            pivots = pivots[bounds.take(pivots) >= threshold]
            batch_size = 4 * batch_size
        return hits
