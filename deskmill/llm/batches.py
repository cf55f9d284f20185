"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 1024 * 1024
TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``max_bytes`` of ``text`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[start:end] for start, end in spans(sizes, max_bytes))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last hold at least ``min_bytes``."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + batch.nbytes) >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges, each summing to at most ``limit`` plus its last size."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so that each distinct word is processed once per slice."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray, keep_empty: bool = False) -> EncodedWords:
        """Dictionary-encode words given as one list of strings per text."""
        words = word_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
        if not keep_empty:
            non_empty = pc.binary_length(words).to_numpy() > 0
            if not non_empty.all():
                words = words.filter(non_empty)
                offsets = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the resulting words."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def split(self, parts: pa.ListArray) -> EncodedWords:
        """Replace each word with its parts, given as one list per vocabulary entry."""
        subwords = self.of(parts)
        expanded = to_list_array(subwords.codes, subwords.offsets).take(self.codes)
        return EncodedWords(
            subwords.vocabulary,
            expanded.values.to_numpy(),
            expanded.offsets.to_numpy()[self.offsets],
        )

    def terms(self) -> EncodedWords:
        """Split the words into lowercase alphanumeric terms."""
        return self.split(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), TERM_SEPARATOR)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per vocabulary entry, over the words of each text."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.offsets])
