"""Directory jobs on the ``principals`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.directory import departments
from deskmill.directory.principals import DEPARTMENT, PERSON, USER
from deskmill.messaging.model import is_live
from deskmill.operators.validation import FieldRule, find_violations
from deskmill.sources.tables import read_table

# Required fields and their maximum lengths for departments and people.
DIRECTORY_RULES = (
    FieldRule("fullname", max_length=20, applies_to=f"principal_type = {DEPARTMENT}"),
    FieldRule(
        "fullname", max_length=255, applies_to=f"principal_type IN ({USER}, {PERSON})"
    ),
    FieldRule(
        "mobile", max_length=11, applies_to=f"principal_type IN ({USER}, {PERSON})"
    ),
)


def department_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every tenant's department tree into depths, paths and child lists."""
    return departments.resolve_paths(read_table(spark, data_dir, "principals"))


def department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every department's members, including those of all its sub-departments."""
    return departments.expand_memberships(read_table(spark, data_dir, "principals"))


def membership_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's chat members with the directory to find kept, added and removed members."""
    chats = read_table(spark, data_dir, "chats").filter(is_live())
    chat_members = chats.select(
        F.col("target_id").alias("department_id"), F.col("source_id").alias("member_id")
    )
    return departments.diff_memberships(
        read_table(spark, data_dir, "principals"), chat_members
    )


def directory_validate(
    spark: SparkSession, data_dir: str, rules: Sequence[FieldRule] = DIRECTORY_RULES
) -> DataFrame:
    """Validate directory records against required-field and maximum-length rules."""
    return find_violations(
        read_table(spark, data_dir, "principals"), "principal_id", rules
    )
