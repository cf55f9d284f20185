"""Required-field and maximum-length validation for string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldRule:
    """Validation constraints for a field, applied to rows matching the SQL predicate ``applies_to``."""

    field: str
    max_length: int | None = None
    required: bool = True
    applies_to: str = "true"


def find_violations(df: DataFrame, key: str, rules: Sequence[FieldRule]) -> DataFrame:
    """Return one (key, field, rule, length) row per violation, where rule is ``empty`` or ``too_long``."""
    violations = F.array(
        *(violation for rule in rules for violation in _violation_exprs(rule))
    )
    typed_violations = violations.cast(
        "array<struct<field: string, rule: string, length: int>>"
    )
    return df.select(key, F.inline(F.array_compact(typed_violations)))


def _violation_exprs(rule: FieldRule) -> list[Column]:
    length = F.length(rule.field)
    failure_conditions = {}
    if rule.required:
        failure_conditions["empty"] = F.coalesce(F.trim(rule.field), F.lit("")) == ""
    if rule.max_length is not None:
        failure_conditions["too_long"] = length > rule.max_length
    return [
        F.when(
            F.expr(rule.applies_to) & condition,
            F.struct(F.lit(rule.field), F.lit(name), length),
        )
        for name, condition in failure_conditions.items()
    ]
