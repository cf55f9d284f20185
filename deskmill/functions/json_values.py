"""Parse JSON strings that may be truncated, malformed or loosely typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column, bind, translate_values

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LENIENT_OPTIONS = {
    "allowComments": "true",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
}


def string_struct_schema(*names: str, **nested: str) -> str:
    """Build a DDL struct schema with the string fields in ``names`` and the typed fields in ``nested``.

    Numbers are best read as strings and cast afterwards, because producers may quote them.
    """
    fields = {**dict.fromkeys(names, "string"), **nested}
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def parse_object(text: ColumnOrName, data_type: str, lenient: bool = False) -> Column:
    """Parse ``text`` as a struct or map, returning null unless it is exactly one complete JSON object.

    Unknown fields are ignored, and fields with mismatched types are null. ``lenient`` allows comments,
    unquoted field names, single quotes and unescaped control characters.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed objects.
    To detect both, the input is wrapped in an envelope that ends with its hash as a sentinel, and is
    considered complete only if the parser reaches that sentinel. This takes a single parsing pass.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('\n],"seal":'),
        sentinel.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"items array<{data_type}>, seal bigint",
        LENIENT_OPTIONS if lenient else STRICT_OPTIONS,
    )
    return bind(
        parsed,
        lambda p: F.when(
            (p["seal"] == sentinel) & (F.size(p["items"]) == 1), p["items"][0]
        ),
    )


def is_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    return parse_object(text, string_struct_schema("_")).isNotNull()


def object_members(text: ColumnOrName) -> Column:
    """Return a JSON object's members as (``key``, ``value``). ``value`` is JSON text for objects, otherwise null.

    When parsed as a string, a JSON-encoded string is indistinguishable from a nested object. Member types are
    therefore detected from a copy of the input with every string literal replaced by an empty string.
    """
    masked_text = F.regexp_replace(as_column(text), r'(?s)"(?:[^"\\]++|\\.)*+"', '""')
    members, masked_members = (
        F.map_entries(parse_object(source, "map<string, string>"))
        for source in (text, masked_text)
    )

    def build_entry(member: Column, masked_member: Column) -> Column:
        value = F.when(masked_member["value"].startswith("{"), member["value"])
        return F.struct(member["key"].alias("key"), value.alias("value"))

    return F.zip_with(members, masked_members, build_entry)


def string_value(value: Column) -> Column:
    """Extract a JSON string from a ``variant``, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def boolean_value(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, returning null for any other string."""
    return translate_values(text, {"true": True, "false": False})
