"""Brute-force reference implementations of the operators, and synthetic text generators for testing them."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.staging import BROADCAST_BYTES_SETTING
from tests.support import settings, table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_key words tokens score label removed node count position keepers scored_text line entities".split()


def make_corpus(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a partitioned (doc_id, text) DataFrame with extra columns to expose name collisions."""
    docs = table(spark, rows, "doc_id bigint, text string").repartition(partitions)
    values = (
        F.lit(name if index % 2 else None).cast("string")
        for index, name in enumerate(CONFLICTING_COLUMNS)
    )
    return docs.withColumns(dict(zip(CONFLICTING_COLUMNS, values)))


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Force multi-partition shuffle joins so that small tables exercise the large-table code paths."""
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    spark.conf.set(BROADCAST_BYTES_SETTING, -1)
    try:
        with settings(spark, shuffle_settings):
            yield
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random lowercase words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{seed}y{index}"], [], [words[pos], f"z{seed}"]]
        )
    return " ".join(words)


def find_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Remove repeated ``length``-byte substrings; return (original size, removed spans, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        text[pos : pos + length]
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if ngram_counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", bytes(duplicate_mask))]
        results.append(
            (
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def find_repeated_passages(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's word spans covered by ``length``-word n-grams that occur more than once in the corpus."""
    tokenized = [tuple(re.findall("[^\x20\x09-\x0d]+", text or "")) for text in texts]
    ngram_counts = Counter(
        words[pos : pos + length]
        for words in tokenized
        for pos in range(len(words) - length + 1)
    )
    results = []
    for words in tokenized:
        duplicate_mask = bytearray(len(words))
        for pos in range(len(words) - length + 1):
            if ngram_counts[words[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        results.append(
            [match.span() for match in re.finditer(b"\1+", bytes(duplicate_mask))]
        )
    return results


def jaccard_components(
    rows: Sequence[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster rows by Jaccard similarity; return (ID, shingle count, component ID, component size) per row."""
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(ascii_lower))
        shingle_sets.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    labels = list(range(len(rows)))
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if labels[left] != labels[right] and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            old_label, new_label = labels[left], labels[right]
            labels = [new_label if label == old_label else label for label in labels]
    results = []
    for _, members in groupby(
        sorted(range(len(rows)), key=labels.__getitem__), labels.__getitem__
    ):
        members = list(members)
        component_id = min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        results += [
            (rows[index][0], len(shingle_sets[index]), component_id, len(members))
            for index in members
        ]
    return results
