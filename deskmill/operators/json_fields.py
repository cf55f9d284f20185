"""Extract typed columns from a JSON column by dotted path, parsing each row once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.json_values import (
    boolean_value,
    parse_object,
    string_value,
    string_struct_schema,
)
from deskmill.functions.numbers import finite_number, whole_number
from deskmill.plans.execution import with_column_once

# Field kinds in addition to Spark's types: a value that must be a JSON string, and a flag for whether an object exists.
STRICT_STRING = "strict string"
HAS_OBJECT = "has object"

_CONVERTERS = {
    "int": lambda text: whole_number(text, "int"),
    "bigint": whole_number,
    "double": finite_number,
    "boolean": boolean_value,
    STRICT_STRING: string_value,
    HAS_OBJECT: F.isnotnull,
}
_PARSED_AS = {
    **dict.fromkeys(_CONVERTERS, "string"),
    STRICT_STRING: "variant",
    HAS_OBJECT: string_struct_schema("_"),
}


class Field(NamedTuple):
    """The dotted path and target type of a value in a JSON object. Numbers may be quoted."""

    path: str
    kind: str = "string"


def with_json_fields(
    df: DataFrame, column: str, fields: Mapping[str, Field], lenient: bool = False
) -> DataFrame:
    """Add a ``decoded`` flag, true if ``column`` is a complete JSON object, and one column per field.

    A field is null if parsing fails, a segment of its path is missing, or its value cannot be converted.
    """
    parsed, output_cols = _build_expressions(column, tuple(fields.items()), lenient)
    return with_column_once(df, "_json", parsed).withColumns(output_cols).drop("_json")


@lru_cache
def _build_expressions(
    column: str, fields: tuple[tuple[str, Field], ...], lenient: bool
) -> tuple[Column, dict[str, Column]]:
    """Build the parse and field expressions. Cached so that a stream does not rebuild them in every micro-batch."""
    schema = _struct_type([(field.path.split("."), field.kind) for _, field in fields])
    field_cols = {name: _extract_field(F.col("_json"), field) for name, field in fields}
    return parse_object(column, schema, lenient), {
        "decoded": F.col("_json").isNotNull(),
        **field_cols,
    }


def _struct_type(leaves: list[tuple[list[str], str]]) -> str:
    """Build the minimal struct schema that covers the given (path segments, kind) pairs."""
    field_types = {}
    for name, group in groupby(sorted(leaves), key=lambda leaf: leaf[0][0]):
        subpaths = [(segments[1:], kind) for segments, kind in group]
        nested_leaves = [leaf for leaf in subpaths if leaf[0]]
        kind = subpaths[0][1]
        field_types[name] = (
            _struct_type(nested_leaves) if nested_leaves else _PARSED_AS.get(kind, kind)
        )
    return string_struct_schema(**field_types)


def _extract_field(parsed: Column, field: Field) -> Column:
    for segment in field.path.split("."):
        parsed = parsed[segment]
    return _CONVERTERS[field.kind](parsed) if field.kind in _CONVERTERS else parsed
