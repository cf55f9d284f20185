"""Parsing lines in the combined log format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.numbers import whole_number
from deskmill.functions.times import from_instant
from deskmill.plans.execution import with_column_once
from deskmill.sources.tables import ValidationResult, write_validated

# The combined log format's regex, capture group names and timestamp format. Trailing fields are allowed.
LINE_PATTERN = r'^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) ([\d-]+) "([^"]+)" "([^"]+)"'
FIELDS = (
    "ip",
    "ident",
    "user_name",
    "logged_at",
    "request",
    "status",
    "bytes",
    "referrer",
    "agent",
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add `FIELDS` as typed columns, which are all null for a malformed line.

    ``logged_at`` is in UTC and null for an invalid timestamp; ``bytes`` is null if it is not an integer.
    """
    line = F.col("line")
    pattern = f"(?d){LINE_PATTERN}"
    groups = range(1, len(FIELDS) + 1)
    # Run the regex once instead of nine times: join the capture groups with newlines, then split on them.
    single_pass_fields = F.split(
        F.regexp_replace(line, f"{pattern}(?s:.*)", "\n".join(f"${n}" for n in groups)),
        "\n",
    )
    per_group_fields = F.array(*(F.regexp_extract(line, pattern, n) for n in groups))
    field_values = F.when(~line.contains("\n"), single_pass_fields).when(
        line.rlike(pattern), per_group_fields
    )

    is_valid = F.size("_pieces") == len(FIELDS)
    raw_columns = {
        name: F.when(is_valid, F.get("_pieces", index))
        for index, name in enumerate(FIELDS)
    }
    typed_columns = {
        "logged_at": from_instant(
            F.try_to_timestamp(raw_columns["logged_at"], F.lit(TIME_FORMAT))
        ),
        "status": raw_columns["status"].cast("int"),
        "bytes": whole_number(raw_columns["bytes"]),
    }
    return (
        with_column_once(lines, "_pieces", field_values)
        .withColumns(raw_columns | typed_columns)
        .drop("_pieces")
    )


def write_request_table(lines: DataFrame, path: str) -> ValidationResult:
    """Write the parsed requests and quarantine malformed lines with their raw text."""
    is_valid = F.col("ip").isNotNull()
    result = write_validated(
        parse_requests(lines).withColumn("line", F.when(~is_valid, F.col("line"))),
        is_valid,
        path,
    )
    return ValidationResult(
        result.accepted.drop("line"), result.rejected.select(*lines.columns)
    )
