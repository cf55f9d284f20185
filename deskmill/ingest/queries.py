"""Ingestion jobs that read from existing tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.numbers import sum_or_zero
from deskmill.ingest.people import parse_people_with_addresses
from deskmill.ingest.polling import JobQueue
from deskmill.operators.relational import union_all
from deskmill.plans.workspace import materialize, resolve_output_dir
from deskmill.sources.tables import read_table

ORDER_QUEUE = JobQueue(
    key="o_orderkey", created="o_orderdate", status="o_orderstatus", new="O", done="F"
)


def people_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON people records in ``data_files`` with an inferred schema and select names and addresses."""
    return parse_people_with_addresses(
        read_table(spark, data_dir, "data_files").filter(F.col("kind") == "people_json")
    )


def poll_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, polls: int = 2
) -> DataFrame:
    """Poll repeatedly for open orders and return the rows emitted by each poll with their final status."""
    base_dir = resolve_output_dir(spark, output_dir)
    jobs_df = read_table(spark, data_dir, "orders")
    batches = []
    for poll_number in range(1, polls + 1):
        batch_df, jobs_df = ORDER_QUEUE.poll(jobs_df, f"{base_dir}/poll-{poll_number}")
        batches.append(
            batch_df.select(
                ORDER_QUEUE.key, F.lit(poll_number).alias("poll"), "position"
            )
        )
    final_status_df = jobs_df.select(
        ORDER_QUEUE.key, F.col(ORDER_QUEUE.status).alias("status_after")
    )
    return union_all(batches).join(final_status_df, ORDER_QUEUE.key)
