"""Filtering, counting, set operations and pagination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, all_of, first_match
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers


def run_sql(
    statement: str,
    tables: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query with ``:name`` parameters against the named DataFrames in ``tables``.

    Table names are scoped to this query, so they do not collide with other jobs or leak into the session.
    """
    frames = {f"table{i}": table for i, table in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, frames)
    )
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return frames["table0"].sparkSession.sql(
        f"WITH {ctes} ({query}\n)", dict(args or {}), **frames
    )


def in_range(
    value: Column,
    low: Any = None,
    high: Any = None,
    inclusive: tuple[bool, bool] = (True, True),
) -> Column:
    """Build a range predicate with optional lower and upper bounds. Null values never satisfy a bound."""
    condition = F.lit(True)
    if low is not None:
        condition &= value >= low if inclusive[0] else value > low
    if high is not None:
        condition &= value <= high if inclusive[1] else value < high
    return condition


def filter_by_values(df: DataFrame, **filters: Any) -> DataFrame:
    """Return rows where the named columns equal the given values. Filters set to None are ignored."""
    return df.filter(
        all_of(
            F.col(name) == value for name, value in filters.items() if value is not None
        )
    )


def group_count(df: DataFrame, *keys: ColumnOrName, name: str = "n") -> DataFrame:
    """Count rows per key, treating null as its own group. With no keys, return the total row count."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is no table to combine")
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def latest_rows(df: DataFrame, keys: Sequence[str], version: ColumnOrName) -> DataFrame:
    """Return the row with the highest version per key. Partial aggregation reduces rows before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_columns), version).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return rows not in ``other``, using null-safe equality. Unlike ``EXCEPT``, this preserves duplicates."""
    return lookup(df, other.select(*df.columns).distinct(), df.columns, "left_anti")


def compare_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames, with ``change`` set to kept, added or removed."""
    combined = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    change = first_match(
        [(F.bool_and("_is_new"), "added"), (F.bool_or("_is_new"), "kept")], "removed"
    )
    return combined.groupBy(*old.columns).agg(change.alias("change"))


def page(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, offset: int = 0
) -> DataFrame:
    """Return one page of ``df`` sorted ascending by ``order_by``, which should end in a unique column.

    A limit moves every row up to the end of the page into one partition, so large offsets use `with_row_numbers`.
    """
    if offset + limit <= _window_group_limit_threshold(df):
        return df.orderBy(*order_by).offset(offset).limit(limit)
    numbered = with_row_numbers(df, order_by, name="_position")
    page_rows = numbered.filter(F.col("_position").between(offset + 1, offset + limit))
    return page_rows.orderBy("_position").drop("_position")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per group, sorted ascending by ``order_by`` and numbered from 1.

    For small ``n``, each task emits at most ``n`` rows per group, so skewed groups are not a problem.
    Spark skips this optimization for large ``n``, so that case uses `with_row_numbers`.
    """
    if n <= _window_group_limit_threshold(df):
        numbered = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        numbered = with_row_numbers(df, order_by, group_by, name)
    return numbered.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def paginate_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    offsets: Sequence[int],
    page_size: int,
) -> DataFrame:
    """Return each group's pages at the given offsets, with ``position``, ``page_offset`` and the group's ``total``."""
    top_rows = top_n_per_group(df, group_by, order_by, max(offsets) + page_size)
    page_rows = top_rows.withColumn(
        "page_offset", F.explode(F.lit(list(offsets)))
    ).filter((F.col("position") - F.col("page_offset")).between(1, page_size))
    return lookup(
        page_rows, group_count(df, *group_by, name="total"), group_by, "inner"
    )


def _window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest rank limit that Spark applies per group before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
