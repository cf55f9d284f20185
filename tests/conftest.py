"""Fixtures shared by all tests."""

from tests.fixtures import (
    comparisons,
    data_dir,
    examples,
    hostile_dir,
    planted_dir,
    spark,
    tables,
)

__all__ = [
    "comparisons",
    "data_dir",
    "examples",
    "hostile_dir",
    "planted_dir",
    "spark",
    "tables",
]
