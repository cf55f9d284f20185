"""Row numbers and running sums over groups of any size.

A window function sorts each group in one task, which does not scale to a whole table or a hot key.
Here the rows are range-partitioned into slices of about equal size at sampled boundary keys, and the
window runs within each slice. Only a group that contains a boundary can span slices, so the offsets to
add come from a table of at most two rows per boundary. The rows themselves are shuffled once.

The boundaries are fixed before any row is numbered, so a recomputed partition gets the same numbers.
Sampling affects only the partitioning, never the result. The input is counted and its key columns
are scanned two more times, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column
from deskmill.plans.execution import collect_as_literal_table, with_column_once
from deskmill.session import get_parallelism

SLICES_PER_PARTITION = 8
# There are at most twice this many boundaries, so boundaries and offsets are always small enough to broadcast.
MAX_SLICES = 16_384
# Up to this many rows, sorting in one task is faster than sampling and range partitioning.
ROWS_IN_ONE_SLICE = 250_000


def with_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    name: str = "position",
    start: Column | int = 1,
    total: str | None = None,
    max_rows: float = math.inf,
) -> DataFrame:
    """Number the rows of each ``partition_by`` group consecutively from ``start``.

    ``order`` is ascending with nulls first and should end in a unique column; negate a numeric column to
    sort descending. ``total`` names an additional column for the group's row count. ``max_rows`` is an
    optional upper bound on the input size that lets a small table skip range partitioning.
    """
    numbered = with_running_sums(
        df,
        {name: F.lit(1)},
        order,
        partition_by,
        {total: name} if total else {},
        max_rows,
    )
    return numbered.withColumn(name, F.col(name) - 1 + start)


def with_running_sums(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    max_rows: float = math.inf,
) -> DataFrame:
    """Add a running sum per group, including the current row, for each named non-null amount.

    ``order`` is as in `with_row_numbers`. ``totals`` maps additional output column names to the names of
    the amounts to sum over the whole group.
    """
    totals = totals or {}
    slice_window = Window.partitionBy("_slice", *partition_by).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    local_sums |= {
        name: F.sum(amounts[amount]).over(total_window)
        for name, amount in totals.items()
    }
    if max_rows <= ROWS_IN_ONE_SLICE:
        return (
            with_column_once(df, "_slice", F.lit(0))
            .withColumns(local_sums)
            .drop("_slice")
        )

    sliced = _with_slices(df, partition_by, order)
    group_window = Window.partitionBy("_split_group").orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = {name: F.sum(name).over(preceding_slices) for name in amounts}
    offset_cols |= {
        name: F.sum(amount).over(all_slices) - F.col(amount)
        for name, amount in totals.items()
    }
    offsets = (
        sliced.filter(F.col("_split_group").isNotNull())
        .groupBy("_split_group", "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_split_group",
            "_slice",
            *(value.alias(f"_add_{name}") for name, value in offset_cols.items()),
        )
    )
    return (
        sliced.withColumns(local_sums)
        .join(F.broadcast(offsets), ["_split_group", "_slice"], "left")
        .select(
            *(name for name in df.columns if name not in local_sums),
            *(
                (F.col(name) + F.coalesce(f"_add_{name}", F.lit(0))).alias(name)
                for name in local_sums
            ),
        )
    )


def _with_slices(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_slice``, the sort key's range index, and ``_split_group``, null unless the group contains a boundary."""
    group = F.struct(F.lit(0).alias("_all"), *partition_by)
    sort_key = F.struct(
        group.alias("group"),
        *(as_column(part).alias(f"part{i}") for i, part in enumerate(order)),
    )
    keyed = df.withColumn("_key", sort_key)

    num_slices = min(
        SLICES_PER_PARTITION * get_parallelism(df.sparkSession), MAX_SLICES
    )
    max_boundaries = 2 * num_slices - 1
    stride = df.agg(F.floor(F.count("*") / num_slices) + 1).scalar()
    sample = (
        keyed.select("_key")
        .filter(F.pmod(F.xxhash64("_key"), stride) == 0)
        .orderBy(F.hash("_key"), "_key")
        .limit(max_boundaries)
    )
    boundaries = collect_as_literal_table(
        sample.agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
    ).scalar()

    # Unroll the binary search so that it stays in generated code, where the boundaries are not copied per row.
    sliced = keyed.withColumns({"_cuts": boundaries, "_slice": F.lit(0)})
    for power in reversed(range(max_boundaries.bit_length())):
        step = 2**power
        sliced = sliced.withColumn(
            "_slice",
            F.expr(f"_slice + if(get(_cuts, _slice + {step - 1}) <= _key, {step}, 0)"),
        )

    is_boundary_group = F.expr(
        "get(_cuts, _slice - 1).group = _key.group OR get(_cuts, _slice).group = _key.group"
    )
    slice_struct = F.struct(
        "_slice", F.when(is_boundary_group, F.col("_key.group")).alias("_split_group")
    )
    # The generator blocks predicate pushdown into the search, which would expand the expression exponentially.
    return sliced.select(*df.columns, F.inline(F.array(slice_struct)))
