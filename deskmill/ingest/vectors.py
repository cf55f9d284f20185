"""Load feature vectors from text files. Unlike Spark's ``libsvm`` reader, these loaders tolerate malformed lines."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.numbers import finite_number, whole_number
from deskmill.functions.vectors import sparse_vector
from deskmill.plans.execution import with_column_once
from deskmill.sources.tables import write_table
from deskmill.sources.text import read_lines


def parse_dense(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``[label,]value value ...`` line into (line, valid, label, width, features)."""
    line = F.col("line")
    has_label = line.contains(",")
    label = F.when(has_label, finite_number(F.trim(F.substring_index(line, ",", 1))))
    tokens = F.split(F.trim(F.substr(line, F.instr(line, ",") + 1)), " +")
    parsed_df = with_column_once(
        lines_df.filter(F.trim(line) != ""),
        "features",
        F.transform(tokens, finite_number),
    )
    is_valid = F.forall("features", F.isnotnull) & (~has_label | label.isNotNull())
    return _nullify_invalid(
        parsed_df,
        is_valid,
        label=label,
        width=F.size("features"),
        features=F.col("features"),
    )


def parse_sparse(lines_df: DataFrame, max_index: int | None = None) -> DataFrame:
    """Parse each non-comment ``label index:value ...`` line into (line, valid, label, slots, slot_values).

    Input indices are 1-based and must be strictly increasing; ``slots`` are 0-based.
    """

    def parse_entry(token: Column) -> Column:
        parts = F.split(token, ":", 2)
        return F.struct(
            whole_number(parts[0], "int").alias("index"),
            finite_number(F.get(parts, 1)).alias("value"),
        )

    def is_valid_entry(entry: Column, position: Column) -> Column:
        prev_index = F.coalesce(F.get("entries", position - 1)["index"], F.lit(0))
        in_bounds = F.lit(True) if max_index is None else entry["index"] <= max_index
        return F.coalesce(
            (entry["index"] > prev_index) & in_bounds & entry["value"].isNotNull(),
            F.lit(False),
        )

    line = F.col("line")
    df = lines_df.select(F.trim(line).alias("line")).filter(
        (line != "") & ~line.startswith("#")
    )
    label = finite_number(F.substring_index(line, " ", 1))
    parsed_df = with_column_once(
        df,
        "entries",
        F.transform(F.regexp_extract_all(line, F.lit(" ([^ ]+)")), parse_entry),
    )
    is_valid = label.isNotNull() & ~F.array_contains(
        F.transform("entries", is_valid_entry), False
    )
    indices = F.transform("entries.index", lambda index: index - 1)
    return _nullify_invalid(
        parsed_df,
        is_valid,
        label=label,
        slots=indices,
        slot_values=F.col("entries.value"),
    )


def ingest_dense_vectors(
    spark: SparkSession, input_path: str, output_path: str, line_end: str | None = None
) -> DataFrame:
    """Load dense vector files into a table, with malformed lines in the ``valid=false`` partition."""
    return write_table(
        parse_dense(read_lines(spark, input_path, line_end)), output_path, ["valid"]
    )


def ingest_sparse_vectors(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width: int | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load sparse vector files into a table, with malformed lines in the ``valid=false`` partition.

    All vectors share one width, which defaults to the highest valid index. Pass ``width`` to match a test
    file to the training data; lines with higher indices are then invalid.
    """
    vectors_df = write_table(
        parse_sparse(read_lines(spark, input_path, line_end), width),
        output_path,
        ["valid"],
    )
    max_index = F.coalesce(F.max(F.array_max("slots")) + 1, F.lit(0))
    common_width = vectors_df.agg(max_index).scalar() if width is None else F.lit(width)
    return vectors_df.select(
        "line",
        "valid",
        "label",
        F.when(F.col("valid"), common_width).alias("width"),
        "slots",
        "slot_values",
    )


def to_ml_examples(vectors_df: DataFrame) -> DataFrame:
    """Return (line, label, features) for the valid rows of either loader, with ``features`` as a Spark ML vector."""
    if "slots" in vectors_df.columns:
        features = sparse_vector(F.col("width"), F.col("slots"), F.col("slot_values"))
    else:
        features = array_to_vector(F.col("features"))
    return vectors_df.filter("valid").select(
        "line", "label", features.alias("features")
    )


def _nullify_invalid(
    parsed_df: DataFrame, is_valid: Column, **columns: Column
) -> DataFrame:
    """Select ``line``, the ``valid`` flag and the given columns, which are set to null for invalid rows."""
    masked_columns = (
        F.when(F.col("valid"), column).alias(name) for name, column in columns.items()
    )
    return parsed_df.withColumn("valid", is_valid).select(
        "line", "valid", *masked_columns
    )
