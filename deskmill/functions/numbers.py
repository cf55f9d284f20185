"""Strict number parsing and safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN (Spark orders NaN above infinity). Null input returns null."""
    return F.abs(value) < math.inf


def whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer, returning null if it is invalid or overflows ``data_type``."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def finite_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a finite double with an optional sign and exponent, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
