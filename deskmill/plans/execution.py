"""Helpers for avoiding recomputation and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown normally inlines a column's expression into every pushed filter. Filters on a
    generator's output are not pushed down, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def collect_as_literal_table(df: DataFrame) -> DataFrame:
    """Collect ``df`` to the driver and embed its rows in downstream plans. The caller must bound its size."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed.

    A DataFrame that was already cached is not unpersisted on exit.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
