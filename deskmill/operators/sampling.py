"""Deterministic splitting and sampling based on a hash of the row key and a seed.

``randomSplit`` and ``sample`` depend on input partitioning and ordering, so recomputing a partition
can select different rows. Hashing the key is reproducible and requires no sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, first_match

DEFAULT_SEED = 11


def _hash_to_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Map a key to [0, 1) using the top 53 bits of its hash. Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), key), 11) / float(
        2**53
    )


def assign_split(
    key: ColumnOrName, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Assign each key a split name, with probability proportional to the split's weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "weights must not be negative, and one of them must be positive"
        )
    draw = _hash_to_uniform(key, seed, "split") * total_weight
    *leading, last = weights
    return first_match(
        (
            (draw < bound, name)
            for name, bound in zip(leading, accumulate(weights.values()))
        ),
        last,
    )


def is_sampled(key: ColumnOrName, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Build a predicate that samples keys with probability ``fraction``, without replacement.

    The sample is independent of `assign_split`.
    """
    return _hash_to_uniform(key, seed, "sample") < fraction


def train_test_split(
    df: DataFrame, key: ColumnOrName, train_fraction: float, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint train and test sets that together contain every row."""
    split = assign_split(
        key, {"train": train_fraction, "test": 1 - train_fraction}, seed
    )
    return df.filter(split == "train"), df.filter(split == "test")
