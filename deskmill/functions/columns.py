"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
# For longer IN lists, Parquet predicate pushdown uses only the list's min and max to skip pages.
MAX_IN_LIST_SIZE = 10


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_one_of(value: ColumnOrName, candidates: Collection[Any]) -> Column:
    """Build an ``isin`` predicate as an OR tree of short IN lists, so scans can skip pages between the candidates."""
    ordered = sorted(candidates)
    if len(ordered) <= MAX_IN_LIST_SIZE:
        return as_column(value).isin(ordered)
    return is_one_of(value, ordered[: len(ordered) // 2]) | is_one_of(
        value, ordered[len(ordered) // 2 :]
    )


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def translate_values(
    value: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``value`` in a small mapping of literals, falling back to ``default``."""
    return first_match(
        ((value == key, result) for key, result in mapping.items()), default
    )


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
