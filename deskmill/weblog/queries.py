"""Jobs on the ``access_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmill.plans.workspace import resolve_output_dir
from deskmill.sources.tables import read_table
from deskmill.weblog.parsing import write_request_table
from deskmill.weblog.traffic import profile_clients


def access_log_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw lines into a typed request table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "access_log", spread=True).select(
        "line_id", "line"
    )
    return write_request_table(
        lines, f"{resolve_output_dir(spark, output_dir)}/requests"
    ).accepted


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the app's traffic by version, operating system and distribution channel."""
    return profile_clients(read_table(spark, data_dir, "access_log", spread=True))
