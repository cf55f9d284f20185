"""Parse JSON strings into a nested DataFrame, inferring the schema from all rows.

Spark's JSON reader infers only from files, fails on objects with duplicate keys, and lets ``Name`` in one
record shadow ``name`` in all others. This module infers the schema by aggregating over the strings instead.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from deskmill.functions.json_values import is_object, parse_object
from deskmill.plans.execution import with_column_once
from deskmill.session import with_cloned_session
from deskmill.sources.tables import ValidationResult

JSON_INFERENCE_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def infer_json_table(
    df: DataFrame,
    column: str = "line",
    scalars_as_text: bool = False,
    nested: Sequence[str] = (),
) -> ValidationResult:
    """Parse each valid JSON object into a row. Other strings are rejected and excluded from schema inference.

    ``scalars_as_text`` infers only the structure, so a single bad value cannot change a field's type;
    the caller casts the fields it needs. Mixed-type fields become strings unless listed in ``nested``,
    in which case their type is inferred from their object values and they are null in the other rows.
    """
    schema = _normalize_type(
        _infer_schema(df.filter(is_object(column)), column, nested), scalars_as_text
    )
    parsed = parse_object(column, f"struct<{schema.toDDL()}>").cast(
        _disambiguate_field_names(schema)
    )
    parsed_df = with_column_once(df, "_json", parsed).filter(F.col("_json").isNotNull())
    return ValidationResult(parsed_df.select("_json.*"), df.filter(~is_object(column)))


def get_nested_string(df: DataFrame, path: str) -> Column:
    """Return the field at a dotted path as a string, or null if any segment is missing from the row or schema."""
    value, data_type = F.struct("*"), df.schema
    for segment in path.split("."):
        if not isinstance(data_type, StructType) or segment not in data_type.names:
            return F.lit(None).cast("string")
        value = value[segment]
        data_type = data_type[segment].dataType
    return value.cast("string")


def _infer_schema(df: DataFrame, column: str, nested: Sequence[str]) -> StructType:
    parsed = F.try_parse_json(column)
    members = (F.try_variant_get(parsed, f"$['{name}']", "variant") for name in nested)
    variants = [
        parsed,
        *(
            F.when(F.schema_of_variant(member).startswith("OBJECT<"), member)
            for member in members
        ),
    ]
    variant_schemas = (
        with_cloned_session(df, JSON_INFERENCE_SETTINGS)
        .agg(*map(F.schema_of_variant_agg, variants))
        .first()
    )
    root_schema, *nested_schemas = map(_parse_variant_schema, variant_schemas)
    overrides = {
        name: schema for name, schema in zip(nested, nested_schemas) if schema.fields
    }
    return StructType(
        [
            StructField(field.name, overrides.get(field.name, field.dataType))
            for field in root_schema
        ]
    )


def _parse_variant_schema(described: str) -> StructType:
    if not described.startswith("OBJECT<"):
        return StructType()
    # A variant schema string is DDL with OBJECT in place of STRUCT. Leave quoted field names unchanged.
    return DataType.fromDDL(
        re.sub("(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", described)
    )


def _normalize_type(data_type: DataType, scalars_as_text: bool) -> DataType:
    """Replace mixed and all-null types with strings, or every scalar type if ``scalars_as_text`` is set."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name, _normalize_type(field.dataType, scalars_as_text)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_type(data_type.elementType, scalars_as_text))
    return (
        data_type
        if isinstance(data_type, (NumericType, BooleanType)) and not scalars_as_text
        else StringType()
    )


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Resolve case-insensitive collisions by appending the position to names with uppercase letters: ``Name_0``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    name_counts = Counter(name.lower() for name in data_type.names)
    renamed = StructType()
    for position, field in enumerate(data_type):
        needs_suffix = (
            name_counts[field.name.lower()] > 1 and field.name != field.name.lower()
        )
        renamed.add(
            f"{field.name}_{position}" if needs_suffix else field.name,
            _disambiguate_field_names(field.dataType),
        )
    return renamed
