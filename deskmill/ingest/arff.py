"""Ingestion of ARFF files, each of which declares its own schema in a header.

Headers are parsed by Spark and joined to the data lines on file path, so any number of files with
different schemas load in one job, and a large file is still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import first_match
from deskmill.functions.numbers import finite_number
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.plans.execution import with_column_once
from deskmill.plans.workspace import materialize
from deskmill.sources.tables import write_validated
from deskmill.sources.text import read_ordered_lines

ATTRIBUTE_LINE = r"(?is)\A@attribute[ \t]+([^ \t]+)[ \t]+(.+)\z"
DATA_LINE = r"(?i)\A@data\z"
NUMERIC_TYPE = r"(?i)\A(numeric|real|integer)\z"
NOMINAL_TYPE = r"(?s)\A\{(.*)\}\z"
CELL_SEPARATOR = r"[,\t]"
MISSING_VALUE = "?"


def ingest_arff_files(
    spark: SparkSession, input_path: str, output_path: str, line_end: str | None = None
) -> DataFrame:
    """Load ARFF files as one row per cell, quarantining lines that do not match their file's schema.

    Returns (file_path, row_no, position, attribute, number_value, text_value).
    """
    line = F.col("line")
    trimmed_df = read_ordered_lines(spark, input_path, line_end).withColumn(
        "line", F.trim(line)
    )
    lines = materialize(trimmed_df.filter((line != "") & ~line.startswith("%")))
    valid_df = write_validated(
        parse_rows(lines), F.col("cells").isNotNull(), output_path
    ).accepted
    numbered_df = with_row_numbers(valid_df, ["line_order"], ["file_path"], "row_no")
    return numbered_df.select(
        "file_path",
        F.col("row_no").cast("int"),
        F.posexplode("cells").alias("position", "cell"),
    ).select(
        "file_path",
        "row_no",
        "position",
        "cell.attribute",
        "cell.number_value",
        "cell.text_value",
    )


def parse_rows(lines: DataFrame) -> DataFrame:
    """Parse the lines after each ``@data`` into typed ``cells``. Invalid rows get null cells and keep their text."""
    # Materialize the headers so Spark knows they are small enough to broadcast, avoiding a shuffle of the lines.
    headers = materialize(_parse_headers(lines))
    data_lines = lookup(lines, headers, ["file_path"], "inner").filter(
        F.col("line_order") > F.col("data_start")
    )
    parsed_df = with_column_once(
        data_lines,
        "typed",
        F.zip_with(F.split("line", CELL_SEPARATOR), "attributes", _parse_cell),
    )
    is_valid = F.coalesce(F.forall("typed", F.isnotnull), F.lit(False))
    return parsed_df.select(
        "file_path",
        "line_order",
        F.when(is_valid, F.col("typed")).alias("cells"),
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def pivot_cells(cells: DataFrame) -> DataFrame:
    """Pivot a single file's cells to wide format, with ``row_no`` and one column per attribute."""
    cells = materialize(cells)
    if cells.select("file_path").distinct().count() != 1:
        raise ValueError("a relation is made from the rows of exactly one file")
    attributes = (
        cells.groupBy("position", "attribute")
        .agg(F.count("text_value"))
        .orderBy("position")
        .collect()
    )
    columns = (
        F.max(
            F.when(
                F.col("position") == position,
                F.col("text_value" if text_count else "number_value"),
            )
        ).alias(name)
        for position, name, text_count in attributes
    )
    return cells.groupBy("row_no").agg(*columns)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``data_start`` and the ``attributes`` declared before it for each file that has a ``@data`` line."""
    line = F.col("line")
    declarations = lines.filter(line.startswith("@"))
    data_starts = (
        declarations.filter(line.rlike(DATA_LINE))
        .groupBy("file_path")
        .agg(F.min("line_order").alias("data_start"))
    )
    declared_type = F.regexp_extract(line, ATTRIBUTE_LINE, 2)
    nominal_values = F.transform(
        F.split(F.regexp_extract(declared_type, NOMINAL_TYPE, 1), ","),
        lambda value: F.trim(value),
    )
    attribute = F.struct(
        "line_order",
        F.regexp_extract(line, ATTRIBUTE_LINE, 1).alias("name"),
        declared_type.rlike(NUMERIC_TYPE).alias("numeric"),
        F.when(declared_type.rlike(NOMINAL_TYPE), nominal_values).alias("allowed"),
    )
    return (
        lookup(declarations, data_starts, ["file_path"], "inner")
        .filter(F.col("line_order") <= F.col("data_start"))
        .groupBy("file_path", "data_start")
        .agg(
            F.sort_array(
                F.collect_list(F.when(line.rlike(ATTRIBUTE_LINE), attribute))
            ).alias("attributes")
        )
    )


def _parse_cell(raw: Column, attribute: Column) -> Column:
    """Parse a raw value using its attribute definition. Returns null if either is null or the value is invalid."""
    text = F.trim(raw)
    number = finite_number(text)
    is_valid = first_match(
        [
            (raw.isNull() | attribute.isNull(), False),
            (text == MISSING_VALUE, True),
            (attribute["numeric"], number.isNotNull()),
            (
                attribute["allowed"].isNotNull(),
                F.array_contains(attribute["allowed"], text),
            ),
        ],
        True,
    )
    cell = F.struct(
        attribute["name"].alias("attribute"),
        F.when(attribute["numeric"], number).alias("number_value"),
        F.when(~attribute["numeric"] & (text != MISSING_VALUE), text).alias(
            "text_value"
        ),
    )
    return F.when(is_valid, cell)
