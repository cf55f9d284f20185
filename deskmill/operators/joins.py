"""Equi-joins that stay parallel when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import all_of
from deskmill.plans.execution import collect_as_literal_table
from deskmill.session import get_parallelism

# A key that yields fewer pairs than this is not worth splitting.
PAIRS_PER_TILE = 50_000
# Salted keys are hash-partitioned, so several salts per task balance the load better than one.
SALTS_PER_SHARE = 4


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` on null-safe keys to ``lookup_df``, which has one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key of ``df`` across tasks only if both sides come directly
    from a shuffle, which is not the case for a table just grouped by the same keys. Null-safe keys hash
    differently from plain ones, so this join gets its own shuffles and can be split. Two consecutive
    lookups on the same keys would share one shuffle; join the two lookup tables first instead. Spark still
    broadcasts ``lookup_df`` if its measured size is small enough.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run `lookup` with hot keys salted, for rows that are expensive to process downstream.

    Such keys cause stragglers long before they are large enough in bytes for AQE to split them.
    The keys of ``df`` are counted first. The rows of a key with more than half a task's share are salted
    by ``row_id``, and its rows in ``lookup_df`` are replicated for every salt.
    """
    num_shares = 2 * get_parallelism(df.sparkSession)
    key_shares = F.ceil(F.col("count") * num_shares / df.agg(F.count("*")).scalar())
    # Fewer than ``num_shares`` keys can exceed one share, which bounds the size of the broadcast.
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .select(*keys, (key_shares * SALTS_PER_SHARE).alias("_salts"))
    )
    hot_keys = F.broadcast(
        collect_as_literal_table(hot_keys.filter(F.col("_salts") > SALTS_PER_SHARE))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = lookup(df, hot_keys, keys).select(
        *df.columns, F.pmod(F.xxhash64(row_id), num_salts).alias("_salt")
    )
    replicated = lookup(lookup_df, hot_keys, keys).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def fan_out(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    grids: DataFrame | None = None,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Run an inner join whose output may be far larger than its input, such as messages with group members.

    AQE detects skew by input size and misses output skew, so the row pairs of the hottest keys are split
    into a grid of tiles. A left row is salted by ``left_id`` into one grid row and replicated along it, and
    a right row likewise by ``right_id`` into one grid column. Each pair is joined in exactly one tile.

    The keys of both sides are counted first. If ``left`` is expensive to compute, pass ``grids`` from
    `compute_tile_grids` on a cheaper table with a similar key distribution.
    """
    num_partitions = get_parallelism(left.sparkSession)
    grids = F.broadcast(
        compute_tile_grids(left, right, keys, pairs_per_tile)
        if grids is None
        else grids
    )
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(
        df: DataFrame, row_id: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.join(grids, list(keys), "left")
            .select(
                *df.columns,
                F.pmod(F.xxhash64(row_id), F.coalesce(f"{salt_col}s", F.lit(1))).alias(
                    salt_col
                ),
                F.explode(
                    F.sequence(F.lit(0), F.coalesce(f"{replica_col}s", F.lit(1)) - 1)
                ).alias(replica_col),
            )
            .repartition(num_partitions, *tile_keys)
        )

    # The merge hint stops Spark from broadcasting a side based on a size estimate that ignores the replication.
    pairs = assign_tiles(left, left_id, "_row", "_column").join(
        assign_tiles(right, right_id, "_column", "_row").hint("merge"), tile_keys
    )
    return pairs.drop("_row", "_column")


def compute_tile_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Compute tile grid dimensions for the join keys that produce the most pairs.

    The number of keys is capped at the number of tasks, since any other key yields less than one task's share.
    """
    num_partitions = get_parallelism(left.sparkSession)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.count_if("_is_left").cast("double").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )
    num_pairs = F.col("_left") * F.col("_right")
    num_tiles = F.least(
        F.ceil(num_pairs / pairs_per_tile), F.lit(SALTS_PER_SHARE * num_partitions)
    )
    # Square tiles minimize row replication.
    grid_rows = F.least(
        F.ceil(F.sqrt(num_tiles * F.col("_left") / F.col("_right"))), num_tiles
    )
    return collect_as_literal_table(
        key_counts.filter(num_pairs > pairs_per_tile)
        .orderBy(num_pairs.desc(), *keys)
        .limit(num_partitions)
        .select(
            *keys,
            grid_rows.alias("_rows"),
            F.ceil(num_tiles / grid_rows).alias("_columns"),
        )
    )
