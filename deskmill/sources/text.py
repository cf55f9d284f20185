"""Read and write plain and delimited text files. Large files are read in parallel splits.

Lines end with LF, CR or CRLF unless a reader is given an explicit ``line_sep``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from deskmill.functions.columns import all_of
from deskmill.functions.numbers import finite_number, whole_number


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the text files under ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path, lineSep=line_sep).select(F.col("value").alias("line"))


def read_ordered_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read lines with their ``file_path`` and a ``line_order`` sort key within that file.

    A large file may be delivered as a ``file_path=<name>`` directory of part files that sort by name.
    ``line_order`` is only comparable within one read, so write the result before using it twice.
    """
    lines = spark.read.text(path, lineSep=line_sep)
    file_path = F.col("_metadata.file_path")
    if "file_path" in lines.columns:
        file_path = F.coalesce("file_path", F.lit(""))
        if not isinstance(lines.schema["file_path"].dataType, StringType):
            lines = spark.read.schema("value string, file_path string").text(
                path, lineSep=line_sep
            )
    line_order = F.struct(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return lines.select(
        file_path.alias("file_path"),
        line_order.alias("line_order"),
        F.col("value").alias("line"),
    )


def write_lines(
    df: DataFrame, path: str, template: str, columns: Sequence[str]
) -> None:
    """Write one line per row to a new directory of text files, using a printf-style template."""
    df.select(F.format_string(template, *columns)).write.text(path)


def parse_delimited(lines: DataFrame, schema: str, separator: str = ",") -> DataFrame:
    """Parse each ``line`` into the ``schema`` columns and add a ``valid`` flag that is true if all of them parsed.

    Quoting is not supported and extra fields are ignored. Strings are unchanged; other values are trimmed.
    Unlike the CSV reader, this keeps blank lines for reporting and distinguishes empty fields from missing ones.
    """
    raw_values = F.split("line", rf"\Q{separator}\E")
    fields = {
        field.name: _cast_field(F.get(raw_values, position), field.dataType)
        for position, field in enumerate(StructType.fromDDL(schema))
    }
    return lines.withColumns(fields).withColumn(
        "valid", all_of(F.col(name).isNotNull() for name in fields)
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return raw_value
    if isinstance(data_type, IntegralType):
        return whole_number(F.trim(raw_value), data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return finite_number(F.trim(raw_value))
    return F.trim(raw_value).try_cast(data_type)
