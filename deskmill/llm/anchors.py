"""Sample suffixes by minimizer, so that sorting only the sample still finds every repeated window.

A window's anchor is the start of its seed with the smallest hash (its minimizer). Identical windows therefore have
their anchors at the same offset, and adjacent windows usually share one. A piece is the text covered by consecutive
windows that share an anchor. Every window of a text belongs to exactly one piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from deskmill.llm.suffix_runs import Suffix, common_prefix

POSITION_BITS = 20
WINDOWS_PER_STEP = 1 << 15
MULTIPLIER = 0x9E3779B97F4A7C15
PIECE_FIELDS = ("seed", "start", "length", "anchor", "echo")


@dataclass(frozen=True)
class AnchorConfig:
    """Seed and piece parameters for windows of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if not 0 < self.window <= 1 << POSITION_BITS - 1:
            raise ValueError(f"a window has 1 to {1 << POSITION_BITS - 1} bytes")

    @property
    def seed_bytes(self) -> int:
        """Seed length in bytes. Shorter seeds yield fewer anchors; longer seeds yield fewer false matches."""
        return max(self.window // 4, 1)

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets in a window, and thus the maximum number of windows per piece."""
        return self.window - self.seed_bytes + 1

    def pieces(self, text: bytes) -> np.ndarray:
        """Return one `PIECE_FIELDS` row per piece: its seed hash, span in the text and relative anchor offset.

        Periodic text repeats the same piece. Repeats collapse into one row, and ``echo`` is the extra length covered.
        """
        starts = range(0, len(text) - self.window + 1, WINDOWS_PER_STEP)
        chunks = [
            self._pieces(
                text[start : start + WINDOWS_PER_STEP + self.window - 1], start
            )
            for start in starts
        ]
        return (
            np.concatenate(chunks)
            if chunks
            else np.empty((0, len(PIECE_FIELDS)), np.int64)
        )

    def _pieces(self, text: bytes, base_offset: int) -> np.ndarray:
        seed_hashes = _rolling_hashes(text, self.seed_bytes)
        minimizers = seed_hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, self.offsets):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        boundaries = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        starts = boundaries[:-1]
        ends = boundaries[1:] + self.window - 1
        anchors = (minimizers[starts] & (1 << POSITION_BITS) - 1).astype(np.int64)
        anchor_hashes = seed_hashes[anchors].view(np.int64)

        is_new = np.ones(len(starts) + 1, bool)
        for i in np.flatnonzero(anchor_hashes[1:] == anchor_hashes[:-1]).tolist():
            is_new[i + 1] = (
                text[starts[i] : ends[i]] != text[starts[i + 1] : ends[i + 1]]
            )
        rows = np.array(
            [
                anchor_hashes,
                base_offset + starts,
                ends - starts,
                anchors - starts,
                -ends,
            ]
        ).T[is_new[:-1]]
        rows[:, -1] += ends[is_new[1:]]
        return rows

    def repeated_spans(
        self, sorted_suffixes: Sequence[tuple[int, Suffix]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each piece's first repeated window and the end of its last, or 0 for both if none.

        ``sorted_suffixes`` holds (LCP, suffix) pairs and must include all suffixes that begin with the same seeds.
        Windows that start d bytes before their anchors are equal if the suffixes share ``window - d`` bytes and the
        leads share their last d. In sorted order, each condition corresponds to a run of sufficiently long LCPs.
        """
        suffix_lcps = np.array([lcp for lcp, _ in sorted_suffixes])
        leads = [suffix.lead[::-1] for _, suffix in sorted_suffixes]
        order = sorted(range(len(leads)), key=leads.__getitem__)
        lead_lcps = np.array(
            [0, *starmap(common_prefix, pairwise(leads[i] for i in order))]
        )
        lead_rank = np.argsort(order)
        anchors = np.array([len(lead) for lead in leads])

        min_offset = np.full(len(leads), self.offsets)
        max_offset = np.full(len(leads), -1)
        for offset in range(self.offsets):
            matches_prev = np.append(suffix_lcps >= self.window - offset, False)
            candidates = np.flatnonzero(
                (matches_prev[:-1] | matches_prev[1:]) & (anchors >= offset)
            )
            keys = (
                np.cumsum(~matches_prev)[candidates] << 32
                | np.cumsum(lead_lcps < offset)[lead_rank[candidates]]
            )
            _, group_ids, group_sizes = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            repeated = candidates[group_sizes[group_ids] > 1]
            min_offset[repeated], max_offset[repeated] = (
                np.minimum(min_offset[repeated], offset),
                offset,
            )

        is_duplicate = np.array([suffix.copies > 1 for _, suffix in sorted_suffixes])
        lengths = anchors + [len(suffix.text) for _, suffix in sorted_suffixes]
        starts = (anchors - max_offset) * (max_offset >= 0)
        ends = (anchors - min_offset + self.window) * (max_offset >= 0)
        return np.where(is_duplicate, 0, starts), np.where(is_duplicate, lengths, ends)


def _doubling_steps(width: int, target: int) -> list[int]:
    """Return the increments that grow a sliding window from ``width`` to ``target``, at most doubling it per step."""
    steps = []
    while width < target:
        steps.append(min(width, target - width))
        width += steps[-1]
    return steps


def _rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the hash of every ``width``-byte substring, in position order."""
    word_size = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(text) - word_size + 1, f"<u{word_size}", text, strides=1
    ) * np.uint64(MULTIPLIER)
    hashes ^= hashes >> 29
    for step in _doubling_steps(word_size, width):
        hashes = hashes[:-step] * pow(MULTIPLIER, step, 1 << 64) + hashes[step:]
    return hashes
