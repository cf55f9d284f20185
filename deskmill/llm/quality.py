"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Line features and forward-backward marginals are computed within each task, so scoring needs no shuffle.
The CRF has fewer than fifty weights and is fitted on the features of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.batches import (
    EncodedWords,
    to_list_array,
    sizes_to_offsets,
    split_batches,
)
from deskmill.llm.corpus import sample_labelled_docs, select_texts, sanitized_text
from deskmill.llm.crf import LinearChainCrf, fit_crf

# Character classes whose per-line ratios are features: uppercase letters, digits, punctuation, other symbols.
CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:?。，、]",
    r"[^\p{L}\p{M}\p{N}.,;:?。，、]",
)
SENTENCE_START = r"^\p{Lu}\P{Lu}*$"
SENTENCE_END = r"[\p{L}\p{N}][.?!。][\"')”]?$"
SHORT_WORD_LENGTH = 3
NUM_BASE_FEATURES = len(CHARACTER_CLASSES) + 9
NUM_FEATURES = 3 * NUM_BASE_FEATURES + 2
DOCUMENTS_PER_CHAIN = 4


class LineFeatures(NamedTuple):
    """Zero-based line numbers, lengths and feature vectors of the non-blank lines in a batch of texts."""

    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Extract features for each line and its two neighbours, using the line itself where a neighbour is missing."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(line_lists.flatten())
        doc_indices = pc.list_parent_indices(line_lists).to_numpy()
        non_blank = np.flatnonzero(pc.binary_length(lines).to_numpy())
        lines = lines.take(non_blank)
        doc_indices = doc_indices[non_blank]
        base = _extract_base_features(lines, doc_indices)
        index = np.arange(len(doc_indices))
        is_first = np.diff(doc_indices, prepend=-1) != 0
        is_last = np.diff(doc_indices, append=-1) != 0
        return cls(
            numbers=non_blank - line_lists.offsets.to_numpy()[doc_indices],
            lengths=pc.utf8_length(lines).to_numpy(),
            features=np.column_stack(
                [
                    base,
                    base[index - ~is_first],
                    base[index + ~is_last],
                    is_first,
                    is_last,
                ]
            ),
            offsets=sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
        )

    def weighted_means(self, values: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean of the per-line values for each text, or 0 if it has no lines."""
        n_docs = len(self.offsets) - 1
        doc_indices = np.repeat(np.arange(n_docs), np.diff(self.offsets))
        return np.bincount(doc_indices, values * self.lengths, n_docs) / np.maximum(
            np.bincount(doc_indices, self.lengths, n_docs), 1
        )


def _extract_base_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    words = EncodedWords.between_spaces(lines)
    vocabulary = words.vocabulary
    codes = words.codes
    word_counts = words.sizes
    line_indices = words.rows
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    char_counts = words.totals(word_lengths)
    # Most words are all lowercase and cannot match any character class, so skip them.
    non_lowercase = np.flatnonzero(
        pc.invert(pc.and_(pc.utf8_is_alpha(vocabulary), pc.utf8_is_lower(vocabulary)))
    )

    def compute_char_ratio(character_class: str) -> np.ndarray:
        counts = np.zeros(len(vocabulary), np.int32)
        counts[non_lowercase] = pc.count_substring_regex(
            vocabulary.take(non_lowercase), character_class
        )
        return words.totals(counts) / char_counts

    def compute_repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines))
            / word_counts
        )

    def word_matches(positions: np.ndarray, pattern: str) -> np.ndarray:
        return np.asarray(
            pc.match_substring_regex(vocabulary.take(codes[positions]), pattern)
        )

    line_word_keys = line_indices << 32 | codes
    short_word_counts = words.totals(word_lengths <= SHORT_WORD_LENGTH)
    doc_line_keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse_indices, occurrence_counts = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )
    return np.column_stack(
        [
            *(
                np.sqrt(compute_char_ratio(character_class))
                for character_class in CHARACTER_CLASSES
            ),
            np.log(np.minimum(word_counts, 256)),
            np.log(char_counts / word_counts),
            short_word_counts / word_counts,
            np.log((short_word_counts + 1) / (word_counts + 3)),
            compute_repeat_ratio(line_word_keys),
            compute_repeat_ratio(np.sort(line_word_keys)) / np.log1p(word_counts),
            word_matches(words.offsets[:-1], SENTENCE_START),
            word_matches(words.offsets[1:] - 1, SENTENCE_END),
            occurrence_counts[inverse_indices] > 1,
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_lines: int = 100_000,
) -> LinearChainCrf:
    """Fit the CRF on at most ``max_documents`` documents and ``max_lines`` lines from `sample_labelled_docs`.

    Lines inherit their document's ``label`` (1 for good). Each training sequence concatenates several documents so
    that the CRF also sees label transitions. With no training examples, every line gets a probability of 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = LineFeatures.of(batch["text"])
            line_labels = batch.select(["doc_id", "label"]).take(
                np.repeat(np.arange(len(batch)), np.diff(lines.offsets))
            )
            features = to_list_array(
                lines.features.astype(np.float32).ravel(),
                np.arange(len(line_labels) + 1) * NUM_FEATURES,
            )
            yield line_labels.append_column(
                "line", pa.array(lines.numbers)
            ).append_column("features", features)

    sample = (
        sample_labelled_docs(docs, labels, max_documents)
        .mapInArrow(
            extract_features,
            "doc_id bigint, label int, line bigint, features array<float>",
        )
        .orderBy(F.xxhash64("doc_id"), "doc_id", "line")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(float)
    )
    _, document_starts = np.unique(sample["doc_id"].to_numpy(), return_index=True)
    offsets = np.append(np.sort(document_starts)[::DOCUMENTS_PER_CHAIN], len(sample))
    return fit_crf(features, sample["label"].to_numpy(), offsets)


def score_quality(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_lines`` (non-blank) and ``bad_lines`` (zero-based line numbers) for each row.

    The score is the mean probability that a line is good, weighted by line length. A null, empty or blank
    text has no lines and scores 0. Identical texts get the same score.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = LineFeatures.of(batch["text"])
            good_probs = model.marginals(lines.features, lines.offsets)
            is_bad = good_probs < 0.5
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": lines.weighted_means(good_probs),
                    "n_lines": np.diff(lines.offsets),
                    "bad_lines": to_list_array(
                        lines.numbers[is_bad], sizes_to_offsets(is_bad)[lines.offsets]
                    ),
                }
            )

    schema = "doc_id bigint, score double, n_lines bigint, bad_lines array<bigint>"
    return select_texts(docs).mapInArrow(score_batches, schema)


def drop_low_quality(
    docs: DataFrame, model: LinearChainCrf, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least ``threshold``, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = LineFeatures.of(batch["text"])
            scores = lines.weighted_means(
                model.marginals(lines.features, lines.offsets)
            )
            yield batch.drop_columns("text").filter(pa.array(scores >= threshold))

    renamed_docs = docs.select("*", sanitized_text()).toDF(
        *(f"column{i}" for i in range(len(docs.columns))), "text"
    )
    return renamed_docs.mapInArrow(
        filter_batches, renamed_docs.drop("text").schema
    ).toDF(*docs.columns)
