"""Sequential pattern mining with PrefixSpan.

PrefixSpan needs each sequence in a single row, but a skewed key may hold a large fraction of all events.
Long sequences are therefore pruned first, removing steps that no pattern up to the maximum length needs
(Fleischer and Kufleitner, "Testing Simon's congruence", 2018). Pruning does not change the results, can
run in chunks, and bounds the sequence length in terms of distinct steps rather than the number of events.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import bind
from deskmill.mining.support import count_to_support, support_to_count
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.operators.relational import group_count
from deskmill.plans.workspace import materialize

STEPS_PER_CHUNK = 10_000
# Maximum number of items in a prefix's projected database for PrefixSpan to process it in a single task.
ITEMS_PER_LOCAL_SEARCH = 1_000_000


def mine_sequences(
    events: DataFrame,
    key_col: str,
    time_col: str,
    item_col: str,
    min_support: float = 0.5,
    max_length: int = 5,
    steps_per_piece: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Return (sequence, freq) for patterns of at most ``max_length`` items that meet ``min_support``.

    Each key is one sequence, and its items with the same timestamp form one step. Patterns may skip steps.
    """
    item_events = (
        events.select(key_col, time_col, item_col)
        .toDF("key", "time", "item")
        .dropna(subset="item")
    )
    num_sequences, max_sequence_length = (
        group_count(item_events, "key").agg(F.count("*"), F.max("n")).first()
    )
    min_count = support_to_count(min_support, num_sequences)
    frequent_items = (
        item_events.groupBy("item")
        .agg(F.count_distinct("key").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    steps = (
        lookup(item_events, frequent_items.select("item"), ["item"], "left_semi")
        .groupBy("key", "time")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    while max_sequence_length and max_sequence_length > steps_per_piece:
        steps = materialize(
            prune_sequences(materialize(steps), max_length, steps_per_piece)
        )
        max_sequence_length = group_count(steps, "key").agg(F.max("n")).first()[0]
        steps_per_piece *= 4

    sequences_by_key = steps.groupBy("key").agg(
        _collect_sorted_steps()["items"].alias("sequence")
    )
    sequences = materialize(sequences_by_key.select("sequence"))
    support = count_to_support(min_count, sequences.count())
    miner = PrefixSpan(
        minSupport=support,
        maxPatternLength=max_length,
        maxLocalProjDBSize=ITEMS_PER_LOCAL_SEARCH,
    )
    patterns = miner.findFrequentSequentialPatterns(sequences)
    return patterns.withColumn(
        "sequence", F.transform("sequence", lambda items: F.sort_array(items))
    )


def prune_sequences(
    steps: DataFrame, max_length: int, steps_per_piece: int
) -> DataFrame:
    """Drop redundant (key, time, items) steps, preserving each key's subsequences of up to ``max_length`` steps."""
    numbered = with_row_numbers(steps, ["time"], ["key"], start=0)
    chunks = numbered.groupBy("key", F.floor(F.col("position") / steps_per_piece)).agg(
        _collect_sorted_steps().alias("steps")
    )
    return chunks.select(
        "key", F.inline(_find_required_steps(F.col("steps"), max_length))
    )


def _collect_sorted_steps() -> Column:
    return F.sort_array(F.collect_list(F.struct("time", "items")))


def _find_required_steps(steps: Column, max_length: int) -> Column:
    """Return the steps that end the leftmost match of some pattern of up to ``max_length`` steps.

    For each distinct itemset, ``depths`` holds the length of the shortest pattern whose leftmost match
    would end at the next occurrence of that itemset.
    """

    def scan_steps(itemsets: Column) -> Column:
        def update_state(state: Column, step: Column) -> Column:
            depth = F.element_at(
                state["depths"], F.array_position(itemsets, step["items"]).cast("int")
            )
            depths = F.zip_with(
                itemsets,
                state["depths"],
                lambda itemset, prev: F.when(
                    itemset == step["items"], depth + 1
                ).otherwise(F.least(prev, depth + 1)),
            )
            next_state = F.struct(
                depths.alias("depths"),
                F.concat(state["kept"], F.array(step)).alias("kept"),
            )
            return F.when(depth <= max_length, next_state).otherwise(state)

        initial_state = F.struct(
            F.array_repeat(F.lit(1), F.size(itemsets)).alias("depths"),
            F.slice(steps, 1, 0).alias("kept"),
        )
        return F.aggregate(steps, initial_state, update_state)["kept"]

    return bind(F.array_distinct(steps["items"]), scan_steps)
