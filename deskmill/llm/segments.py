"""Shingle sets and signatures for a set similarity join based on the pigeonhole principle.

Two sets of sizes a and b with a Jaccard similarity of at least t differ in at most (a + b)(1 - t)/(1 + t)
elements. Shingles are hash-partitioned into segments. With fewer differences than segments, at least one segment
matches exactly; with fewer than twice as many, at least one matches within a single deletion
(Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from deskmill.llm.batches import EncodedWords, mix64

# Extra segments beyond a band's minimum, which let a set skip empty and high-frequency segments.
SPARE_SEGMENTS, SPARE_PERCENT = 3, 15
SKETCH_WORDS = 16
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class BandSignatures(NamedTuple):
    """A set's signatures in one size band: one per segment, and one per shingle for its segment with it deleted."""

    band: int
    subsets: np.ndarray
    segments: np.ndarray
    deletions: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of the ASCII-lowercased text. A text with too few words forms a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the `shingles` of each text as sorted 64-bit hashes."""
        words = EncodedWords.between_spaces(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        # ngram_hashes[k] holds the hash of the k + 1 words starting at each position.
        ngram_hashes = [hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + hashes[offset:])
        shingle_sets = []
        for start, size in zip(words.offsets.tolist(), words.sizes.tolist()):
            width = max(min(self.shingle_words, size), 1)
            sorted_hashes = np.sort(
                ngram_hashes[width - 1][start : start + size - width + 1]
            )
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return shingle_sets

    def max_differences(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between matching sets of at most these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: int, band: int) -> int:
        """Return the size of the largest candidate that a set of ``size`` must be compared with in the band."""
        return (
            size * 100 // self.percent
            if band == size.bit_length()
            else band_upper_bound(band)
        )

    def bands(self, size: int) -> range:
        """Return the bands a set is assigned to. Sizes double per band; a pair is compared in the smaller set's band."""
        min_candidate_size = -(-size * self.percent // 100)
        return range(max(min_candidate_size.bit_length(), 1), size.bit_length() + 1)

    def place(self, hashes: np.ndarray, band: int) -> BandSignatures:
        """Partition a set into the band's segments. Signatures are sums of hashes, so a deletion is a subtraction."""
        max_size = band_upper_bound(band)
        min_segments = (
            self.max_differences(max_size, self.largest_partner(max_size, band)) + 1
        )
        n_segments = min_segments * (100 + SPARE_PERCENT) // 100 + SPARE_SEGMENTS
        segments = ((hashes >> 32) * n_segments >> 32).astype(np.intp)
        signatures = (
            np.arange(band << 40, (band << 40) + n_segments, dtype=np.uint64)
            * HASH_MULTIPLIER
        )
        np.add.at(signatures, segments, mixed_hashes := mix64(hashes))
        return BandSignatures(
            band,
            signatures.view(np.int64),
            segments,
            (signatures[segments] - mixed_hashes).view(np.int64),
        )


def band_upper_bound(band: int) -> int:
    """Return the largest set size in a band."""
    return (1 << band) - 1


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap where each shingle flips one bit. Hamming distance is at most the number of differing shingles."""
    flip_counts = np.bincount(
        (hashes % (64 * SKETCH_WORDS)).astype(np.intp), minlength=64 * SKETCH_WORDS
    )
    return np.packbits(flip_counts % 2).view(np.int64)


def allocate_probes(
    segments: np.ndarray, steps: np.ndarray, candidate_counts: np.ndarray, spare: int
) -> np.ndarray:
    """Return a mask of the probes to run for a set, skipping its ``spare`` most expensive steps.

    Probe i belongs to step ``steps[i]`` (0 or 1) of a segment and would match ``candidate_counts[i]`` candidates. The
    cost of a second step includes the first, so it is never selected alone. Steps without probes add no cost.
    """
    slots = 2 * segments + steps
    costs = (
        np.bincount(slots, candidate_counts, 2 * segments.max() + 2)
        .reshape(-1, 2)
        .cumsum(axis=1)
        .ravel()
    )
    is_selected = np.ones(len(costs), bool)
    is_selected[np.argsort(costs, kind="stable")[::-1][:spare]] = False
    return is_selected[slots] & (candidate_counts > 0)
