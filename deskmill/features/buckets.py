"""Binarization and bucketing of numeric columns. Null and NaN inputs return null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def binarize(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value is strictly greater than the threshold, otherwise 0."""
    return (nan_to_null(value) > threshold).cast("int")


def bucketize(value: ColumnOrName, cuts: Sequence[float]) -> Column:
    """Return the bucket index: the number of distinct cut points at or below the value (inclusive lower bounds)."""
    number = nan_to_null(value)
    return sum(
        ((number >= cut).cast("int") for cut in sorted(set(cuts))),
        F.when(number.isNotNull(), 0),
    )


def quantile_cuts(
    df: DataFrame, column: str, num_buckets: int, relative_error: float = 1e-4
) -> list[float]:
    """Compute cut points for equal-frequency buckets, using approximate quantiles from a mergeable sketch."""
    return df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], relative_error
    )
