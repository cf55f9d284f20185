"""Ingest people records from delimited and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.numbers import whole_number
from deskmill.operators.relational import run_sql, union_all
from deskmill.plans.execution import run_concurrently
from deskmill.sources.json_lines import infer_json_table, get_nested_string
from deskmill.sources.tables import write_table
from deskmill.sources.text import parse_delimited, read_lines

PERSON_SCHEMA = "name string, age int"
AGE_GROUP_SQL = """
SELECT name, age, format_string('Name: %s', name) AS caption
FROM people WHERE age BETWEEN :youngest AND :oldest"""


def select_age_group(
    spark: SparkSession,
    text_path: str,
    json_path: str,
    output_dir: str,
    youngest: int = 13,
    oldest: int = 19,
    line_end: str | None = None,
) -> DataFrame:
    """Load people from ``name, age`` files and JSON Lines files, and filter each source by age range.

    The delimited records are also written to Parquet, which serves as a third source. Malformed lines
    are written to the ``rejected`` table.
    """
    delimited_df = parse_delimited(
        read_lines(spark, text_path, line_end), PERSON_SCHEMA
    )
    text_df = delimited_df.filter("valid").select("name", "age")
    parquet_df, parsed_json = run_concurrently(
        spark,
        lambda: write_table(text_df, f"{output_dir}/people"),
        lambda: infer_json_table(
            read_lines(spark, json_path, line_end), scalars_as_text=True
        ),
    )
    json_df = parsed_json.accepted.select(
        get_nested_string(parsed_json.accepted, "name").alias("name"),
        whole_number(get_nested_string(parsed_json.accepted, "age"), "int").alias(
            "age"
        ),
    )
    rejected = {
        "text": delimited_df.filter(~F.col("valid")).select("line"),
        "json": parsed_json.rejected,
    }
    _union_with_source(rejected).write.parquet(f"{output_dir}/rejected")

    bounds = {"youngest": youngest, "oldest": oldest}
    sources = {"text": text_df, "parquet": parquet_df, "json": json_df}
    return _union_with_source(
        {
            source: run_sql(AGE_GROUP_SQL, {"people": df}, bounds)
            for source, df in sources.items()
        }
    )


def parse_people_with_addresses(df: DataFrame, column: str = "line") -> DataFrame:
    """Infer the nested schema of JSON strings and return name, age, city, state and a caption."""
    people_df = infer_json_table(
        df, column, scalars_as_text=True, nested=["address"]
    ).accepted
    return people_df.select(
        get_nested_string(people_df, "name").alias("name"),
        whole_number(get_nested_string(people_df, "age")).alias("age"),
        get_nested_string(people_df, "address.city").alias("city"),
        get_nested_string(people_df, "address.state").alias("state"),
    ).withColumn("caption", F.format_string("Name: %s, City: %s", "name", "city"))


def _union_with_source(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(F.lit(source).alias("source"), "*")
            for source, df in dfs_by_source.items()
        ]
    )
