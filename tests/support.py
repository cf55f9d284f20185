"""Test helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

import inspect
import io
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deskmill.sources.tables import SCHEMAS, as_struct


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in canonical order."""
    return canonical(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def canonical(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows into a canonical order that tolerates nulls and floating-point noise."""
    return sorted((tuple(row) for row in rows), key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence[Any]]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = canonical(expected_rows)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


def run_duckdb(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB result for the SQL statement."""
    columns, rows = run_duckdb(data_dir, statement)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_rows(df, rows)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross or nested loop joins, row-at-a-time Python UDFs or unpartitioned windows."""
    assert_scalable_plans([get_physical_plan(df)])


def assert_scalable_plans(plans: Sequence[str]) -> None:
    """Apply the `assert_scalable_plan` checks to every plan a job executed, including writes."""
    assert plans
    for plan in plans:
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan, f"{operator} in {plan}"
        assert not re.search(
            r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
        ), f"one window in {plan}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_sql_test_cases(*packages: str) -> list:
    """Build (query, statement, directory fixture) cases for queries with a statement in their package's ``sql`` module."""
    cases = []
    for package in packages:
        queries, statements = (
            vars(import_module(f"{package}.{module}")) for module in ("queries", "sql")
        )
        for name, query in queries.items():
            is_module_function = (
                inspect.isfunction(query) and query.__module__ == queries["__name__"]
            )
            if (
                is_module_function
                and not name.startswith("_")
                and name.upper() in statements
            ):
                for dir_fixture in ("data_dir", "hostile_dir"):
                    cases.append(
                        pytest.param(
                            (query, statements[name.upper()], dir_fixture),
                            id=f"{name}-{dir_fixture}",
                        )
                    )
    return cases


def table(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that reading it does not start Python workers."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_text_file(path: Path, *lines: str) -> str:
    """Write lines to a file, and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_rows_as_dicts(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows as dictionaries for use in brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
