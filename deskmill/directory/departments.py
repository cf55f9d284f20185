"""Department hierarchies and memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.directory.principals import DEPARTMENT, PERSON_TYPES
from deskmill.operators.hierarchy import ancestor_chains
from deskmill.operators.joins import lookup
from deskmill.operators.relational import compare_sets


def select_departments(principals: DataFrame) -> DataFrame:
    """Return (department_id, tenant_id, fullname, is_root, parent_id) for each department.

    ``parent_id`` is set to null unless it refers to a department of the same tenant. Such orphans are not roots.
    """
    departments = principals.filter(F.col("principal_type") == DEPARTMENT)
    parents = departments.select(
        F.col("principal_id").alias("parent_id"),
        F.col("tenant_id").alias("parent_tenant"),
    )
    return lookup(departments, parents, ["parent_id"]).select(
        F.col("principal_id").alias("department_id"),
        "tenant_id",
        "fullname",
        F.col("parent_id").isNull().alias("is_root"),
        F.when(F.col("tenant_id") == F.col("parent_tenant"), F.col("parent_id")).alias(
            "parent_id"
        ),
    )


def select_home_memberships(principals: DataFrame) -> DataFrame:
    """Return (department_id, member_id) for each person with a home department."""
    people = principals.filter(
        F.col("principal_type").isin(PERSON_TYPES) & F.col("parent_id").isNotNull()
    )
    return people.select(
        F.col("parent_id").alias("department_id"),
        F.col("principal_id").alias("member_id"),
    )


def resolve_paths(principals: DataFrame) -> DataFrame:
    """Compute each department's depth, id and name paths from the root, and child ids.

    Depth and paths are null if the ancestor chain is broken or contains a cycle.
    """
    nodes = select_departments(principals).fillna({"fullname": ""})
    chains = ancestor_chains(nodes, "department_id", "parent_id")
    children = (
        chains.filter(F.size("chain") > 1)
        .select(
            F.get("chain", 1)["department_id"].alias("department_id"),
            F.col("department_id").alias("child"),
        )
        .groupBy("department_id")
        .agg(F.sort_array(F.collect_list("child")).alias("child_ids"))
    )
    path_from_root = F.when(F.element_at("chain", -1)["is_root"], F.reverse("chain"))
    return chains.join(children, "department_id", "left").select(
        "department_id",
        F.col("chain")[0]["tenant_id"].alias("tenant_id"),
        (F.array_size(path_from_root) - 1).alias("depth"),
        F.array_join(path_from_root["department_id"].cast("array<string>"), "/").alias(
            "id_path"
        ),
        F.array_join(path_from_root["fullname"], "/").alias("name_path"),
        F.coalesce("child_ids", F.array()).alias("child_ids"),
    )


def expand_memberships(principals: DataFrame) -> DataFrame:
    """Return (department_id, member_id, distance) for each person's home department and all its ancestors."""
    chains = ancestor_chains(
        select_departments(principals).select("department_id", "parent_id"),
        "department_id",
        "parent_id",
    )
    return (
        lookup(select_home_memberships(principals), chains, ["department_id"], "inner")
        .select(
            "member_id",
            F.posexplode("chain.department_id").alias("distance", "department_id"),
        )
        .select("department_id", "member_id", "distance")
    )


def diff_memberships(principals: DataFrame, current_members: DataFrame) -> DataFrame:
    """Diff current members against the directory, marking each (department_id, member_id) as kept, added or removed."""
    ids = principals.filter(F.col("principal_type") == DEPARTMENT).select(
        F.col("principal_id").alias("department_id")
    )
    old, new = (
        lookup(df, ids, ["department_id"], "left_semi")
        for df in (current_members, select_home_memberships(principals))
    )
    return compare_sets(old, new)
