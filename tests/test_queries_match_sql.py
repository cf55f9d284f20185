"""Test that every query expressible in SQL matches DuckDB's result and has a scalable plan."""

import pytest

from deskmill.cli import PACKAGES
from tests.support import assert_scalable_plans, collect_sql_test_cases


@pytest.mark.parametrize(
    "case",
    collect_sql_test_cases(*(f"deskmill.{package}" for package in PACKAGES.split())),
)
def test_query_matches_reference_sql(comparisons, case):
    assert_scalable_plans(comparisons[case].result())
