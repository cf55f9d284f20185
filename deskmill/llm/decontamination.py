"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

1. Item parts. Cleaning can remove lines from a leaked item, so its lines are also searched for as separate items.
2. Sliding windows. Documents are split into word windows of each item length; a shorter document is a single
   window. Windows with too few benchmark shingles to pass step 4 are pruned before they are built.
3. Candidate generation. Items are fingerprinted on all their words, windows on the words covered by benchmark shingles.
   Fingerprints are split into blocks. Any pair within the radius differs by at most ``radius // BLOCKS`` bits in some
   block, so an equi-join on an index of bit-flipped item blocks finds every such pair (multi-index hashing).
4. Verification. A candidate matches if its shingles cover enough of the item's words, measured by exact weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import bind, indices
from deskmill.llm.corpus import (
    digest,
    extract_terms,
    text_key,
    unique_column_name,
    sanitized_text,
)
from deskmill.llm.staging import join_stage_table, write_stage_table
from deskmill.plans.execution import with_column_once
from deskmill.plans.workspace import scoped_scratch_dir

BLOCKS, BLOCK_BITS = 6, 10
FINGERPRINT_BITS = BLOCKS * BLOCK_BITS
# Each addition updates three packed bit counters. With 20 bits per lane, a window can have up to a million words.
LANES, LANE_BITS = 3, 20
WEIGHT_SCALE = 1_000_000
WINDOW = ["text_key", "first_word", "n_words"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a window to an item: minimum similarity, shingle size and Hamming radius.

    Short word sequences recur by chance, so a partial match must weigh at least as much as ``part_words`` rare words.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 23
    part_words: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document row and each benchmark item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``item_id``, the window's zero-based ``first_word`` and ``n_words``, the Hamming
    ``distance``, and ``similarity``, the weighted fraction of the item's words covered by shingles in the window.
    Words are lowercased alphanumeric tokens. Each is weighted by the IDF of its most common shingle,
    ``ln(1 + items / items containing the shingle)``, which downweights wording shared by many items. A shingle
    repeated in the item is matched from left to right, up to the number of times it occurs in the window.

    If the full item does not match, one of its parts may, and the columns then describe that part. The parts are each
    line, extended with subsequent lines to reach the minimum weight, and the first and last lines concatenated.
    The window covering the most weight is reported, with ties broken by highest similarity, then earliest position.

    Clean documents, null or empty texts, and texts or items shorter than one shingle produce no rows.
    Duplicate document rows produce duplicate matches; benchmark rows are deduplicated.
    """
    doc_keys = docs.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"))
    return join_stage_table(
        doc_keys, _find_best_matches(docs, benchmark, config), ["text_key"], "inner"
    ).drop("text_key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    join_key = unique_column_name(docs, "text_key")
    contaminated_keys = _find_best_matches(docs, benchmark, config).select(
        F.col("text_key").alias(join_key)
    )
    return join_stage_table(
        docs.withColumn(join_key, text_key()),
        contaminated_keys,
        [join_key],
        "left_anti",
    ).drop(join_key)


def simhash(words: Column) -> Column:
    """Compute a SimHash fingerprint by taking the bitwise majority of the word hashes."""
    lane_mask = sum(1 << lane * LANE_BITS for lane in range(LANES))

    def compute_bits_at(hashes: Column, shift: Column) -> Column:
        def pack_majority_bits(counts: Column) -> Column:
            lane_counts = (
                F.shiftright(counts, lane * LANE_BITS).bitwiseAND((1 << LANE_BITS) - 1)
                for lane in range(LANES)
            )
            majority_bits = (
                (2 * count > F.size(hashes)).cast("bigint") for count in lane_counts
            )
            return reduce(
                add,
                (
                    F.shiftleft(bit, lane * LANE_BITS)
                    for lane, bit in enumerate(majority_bits)
                ),
            )

        def accumulate_counts(acc: Column, word_hash: Column) -> Column:
            return acc + F.call_function("shiftright", word_hash, shift).bitwiseAND(
                lane_mask
            )

        counts = F.aggregate(hashes, F.lit(0).cast("bigint"), accumulate_counts)
        return F.call_function("shiftleft", bind(counts, pack_majority_bits), shift)

    def compute_fingerprint(hashes: Column) -> Column:
        shifts = F.sequence(F.lit(0), F.lit(LANE_BITS - 1))
        return F.aggregate(
            shifts,
            F.lit(0).cast("bigint"),
            lambda acc, shift: acc + compute_bits_at(hashes, shift),
        )

    return bind(F.transform(words, lambda word: F.xxhash64(word)), compute_fingerprint)


def build_block_index(items: DataFrame, radius: int) -> DataFrame:
    """Index items (``item_key``, ``n_words``, ``fingerprint``) by all block values within ``radius // BLOCKS`` bits."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_flips)
    ]
    return (
        _explode_blocks(items.select("item_key", "n_words", "fingerprint"))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            "n_words",
            "block",
            F.col("value").bitwiseXOR(F.col("flip")).alias("value"),
            "item_key",
            F.col("fingerprint").alias("item_fingerprint"),
        )
    )


def join_within_radius(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join each window once to every same-length item within the radius, adding ``item_key`` and ``distance``."""
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_matches = F.array(
        *(
            F.bit_count(_extract_block(diff_bits, block)) <= radius // BLOCKS
            for block in range(BLOCKS)
        )
    )
    is_first_matching_block = (
        F.array_position(block_matches, True) == F.col("block") + 1
    )
    return (
        join_stage_table(
            _explode_blocks(windows), index, ["n_words", "block", "value"], "inner"
        )
        .filter(is_first_matching_block & (F.bit_count(diff_bits) <= radius))
        .select(*windows.columns, "item_key", F.bit_count(diff_bits).alias("distance"))
    )


def _extract_block(fingerprint: Column, block: int) -> Column:
    return F.shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(
        (1 << BLOCK_BITS) - 1
    )


def _explode_blocks(df: DataFrame) -> DataFrame:
    values = F.array(
        *(_extract_block(F.col("fingerprint"), block) for block in range(BLOCKS))
    )
    return df.select("*", F.posexplode(values).alias("block", "value"))


def _with_words(df: DataFrame) -> DataFrame:
    return with_column_once(df, "words", extract_terms(sanitized_text())).drop("text")


def _explode_shingles(df: DataFrame, shingle_size: int, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start ``position``."""
    exploded = df.withColumn(
        "position", F.explode(indices(F.size("words") - shingle_size + 1))
    )
    shingle = F.concat_ws(
        " ",
        *(F.col("words")[F.col("position") + offset] for offset in range(shingle_size)),
    )
    return exploded.select(*keep_cols, "position", shingle.alias("shingle"))


def _covered_positions(starts: Column, shingle_size: int) -> Column:
    """Return the distinct word positions covered by the shingles at the given start positions."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + shingle_size - 1)
            )
        )
    )


def _shingle_hashes(starts: Column, shingle_size: int) -> Column:
    """Hash the shingles of ``words`` at the given start positions."""
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start + 1, shingle_size))
    )


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(
        weights, F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a stage table with the best match for each distinct text and item."""
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        keyed_benchmark = benchmark.select(
            F.col("item_id").cast("bigint"), text_key().alias("whole_key"), "text"
        )
        items = _build_items_and_parts(
            keyed_benchmark.select("whole_key", "text").distinct(), config, scratch_dir
        )
        shingles = write_stage_table(_item_shingles(items, config), scratch_dir)
        texts = docs.select(text_key().alias("text_key"), "text")
        starts = write_stage_table(
            _find_window_starts(texts, shingles, config, scratch_dir), scratch_dir
        )
        windows = write_stage_table(_build_windows(texts, starts, config), scratch_dir)
        candidates = join_within_radius(
            windows,
            write_stage_table(build_block_index(items, config.radius), scratch_dir),
            config.radius,
        )
        verified = _score_candidates(candidates, items, shingles, config).filter(
            F.col("covered") >= F.col("least")
        )
        match_cols = ["first_word", "n_words", "distance"]
        ranking_key = F.struct(
            "is_whole", "covered", "similarity", *(-F.col(name) for name in match_cols)
        )
        best_matches = verified.groupBy("text_key", "whole_key").agg(
            F.max_by(F.struct(*match_cols, "similarity"), ranking_key).alias("best")
        )
        item_ids = write_stage_table(
            keyed_benchmark.select("whole_key", "item_id").distinct(), scratch_dir
        )
        return write_stage_table(
            join_stage_table(best_matches, item_ids, ["whole_key"], "inner").select(
                "text_key", "item_id", "best.*"
            )
        )


def _shingle_weight(n_items: int, items_with_shingle: Column) -> Column:
    """Compute a shingle's IDF weight as a scaled integer, so that sums are order-independent."""
    return F.round(F.log1p(n_items / items_with_shingle) * WEIGHT_SCALE).cast("bigint")


def _build_items_and_parts(
    texts: DataFrame, config: MatchConfig, scratch_dir: str
) -> DataFrame:
    """Stage items and their parts with ``words``, ``weights``, ``fingerprint`` and minimum match weight (``least``)."""
    line_numbers = F.transform(
        F.split(sanitized_text(), "\n"),
        lambda line, idx: F.array_repeat(idx, F.size(extract_terms(line))),
    )
    full_items = _with_words(texts.withColumn("line_numbers", F.flatten(line_numbers)))
    full_items = write_stage_table(
        full_items.filter(F.size("words") >= config.shingle_words), scratch_dir
    )
    n_items = full_items.count()
    lines = F.col("lines")
    min_part_weight = config.part_words * _shingle_weight(n_items, F.lit(1))

    def extend_to_min_weight(span: Column, line: Column) -> Column:
        return F.when(_sum_weights(span.weight) >= min_part_weight, span).otherwise(
            F.concat(span, line)
        )

    line_spans = F.transform(
        lines,
        lambda line, idx: F.aggregate(
            F.slice(lines, idx + 2, F.size(lines)), line, extend_to_min_weight
        ),
    )
    # A leaked item's first and last lines merge with the surrounding text, so they survive line deduplication.
    boundary_lines = F.flatten(
        F.filter(lines, lambda _, idx: (idx == 0) | (idx == F.size(lines) - 1))
    )
    parts = F.array_distinct(
        F.concat(F.array(F.flatten(lines), boundary_lines), line_spans)
    )
    min_covered_weight = F.ceil(
        _sum_weights(F.col("weights")) * config.similarity - 1e-3
    )
    items = (
        _weighted_lines(full_items, n_items, config)
        .select("whole_key", F.posexplode(parts).alias("number", "part"))
        .select(
            "whole_key",
            digest(
                F.concat("whole_key", F.col("number").cast("string").cast("binary"))
            ).alias("item_key"),
            (F.col("number") == 0).alias("is_whole"),
            F.size("part").alias("n_words"),
            F.col("part.word").alias("words"),
            F.col("part.weight").alias("weights"),
        )
        .withColumn(
            "least",
            F.greatest(min_covered_weight, F.when(~F.col("is_whole"), min_part_weight)),
        )
        .filter(F.col("is_whole") | (_sum_weights(F.col("weights")) >= min_part_weight))
    )
    hashes = _shingle_hashes(
        indices(F.col("n_words") - config.shingle_words + 1), config.shingle_words
    )
    return write_stage_table(
        items.withColumns({"hashes": hashes, "fingerprint": simhash(F.col("words"))}),
        scratch_dir,
    )


def _weighted_lines(
    full_items: DataFrame, n_items: int, config: MatchConfig
) -> DataFrame:
    """Return each item's ``lines`` that contain words, as arrays of (``position``, ``word``, ``weight``) structs."""
    shingles = _explode_shingles(full_items, config.shingle_words, "whole_key")
    shingle_weights = shingles.groupBy("shingle").agg(
        _shingle_weight(n_items, F.count_distinct("whole_key")).alias("weight")
    )
    word_weights = (
        shingles.join(shingle_weights, "shingle")
        .withColumn(
            "position",
            F.explode(_covered_positions(F.array("position"), config.shingle_words)),
        )
        .groupBy("whole_key", "position")
        .agg(F.min("weight").alias("weight"))
    )
    word_struct = F.struct("position", F.col("placed.words").alias("word"), "weight")
    return (
        full_items.select(
            "whole_key",
            F.posexplode(F.arrays_zip("words", "line_numbers")).alias(
                "position", "placed"
            ),
        )
        .join(word_weights, ["whole_key", "position"])
        .groupBy("whole_key", "placed.line_numbers")
        .agg(F.sort_array(F.collect_list(word_struct)).alias("line"))
        .groupBy("whole_key")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def _item_shingles(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``positions`` of each item's shingles and the minimum shingle count ``needed`` to match the item."""
    min_shingles = F.ceil(
        F.col("least") / (F.array_max("weights") * config.shingle_words)
    )
    items_with_threshold = items.withColumn(
        "needed", F.greatest(min_shingles, F.lit(1)).cast("int")
    )
    return (
        _explode_shingles(
            items_with_threshold, config.shingle_words, "item_key", "n_words", "needed"
        )
        .groupBy("item_key", "n_words", "needed", "shingle")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )


def _find_window_starts(
    texts: DataFrame, shingles: DataFrame, config: MatchConfig, scratch_dir: str
) -> DataFrame:
    """For each text, find the ``starts`` of windows with enough shingle hits to possibly match.

    A hit is a shingle that also occurs in an item of the window's length. Windows are grouped by their first hit,
    with the positions of the ``hits`` from that point on. A text shorter than ``n_words`` is a single window.
    """
    benchmark_hashes = shingles.groupBy(
        F.xxhash64("shingle").alias("hash"), "n_words"
    ).agg(F.min("needed").alias("needed"))
    tokenized = _with_words(texts).withColumn("text_words", F.size("words"))
    text_shingles = _explode_shingles(
        tokenized, config.shingle_words, "text_key", "text_words"
    )
    text_hashes = text_shingles.withColumn("hash", F.xxhash64("shingle")).drop(
        "shingle"
    )
    hits = (
        join_stage_table(
            text_hashes,
            write_stage_table(benchmark_hashes, scratch_dir),
            ["hash"],
            "inner",
        )
        .groupBy("text_key", "text_words", "n_words")
        .agg(
            F.sort_array(F.collect_set("position")).alias("hits"),
            F.min("needed").alias("needed"),
        )
    )
    shingles_per_window = F.col("n_words") - config.shingle_words + 1

    def get_start_range(hit: Column, hit_idx: Column) -> Column:
        last_required_hit = F.coalesce(
            F.get("hits", hit_idx + F.col("needed") - 1),
            F.col("text_words") + shingles_per_window,
        )
        after_previous_hit = F.coalesce(F.get("hits", hit_idx - 1) + 1, F.lit(0))
        first_start = F.greatest(
            after_previous_hit, last_required_hit - shingles_per_window + 1
        )
        last_start = F.least(
            hit, F.greatest(F.col("text_words") - F.col("n_words"), F.lit(0))
        )
        return F.struct(
            first_start.alias("first"),
            last_start.alias("last"),
            F.slice("hits", hit_idx + 1, shingles_per_window).alias("hits"),
        )

    return (
        hits.select(
            "text_key", "n_words", F.inline(F.transform("hits", get_start_range))
        )
        .filter(F.col("first") <= F.col("last"))
        .groupBy("text_key")
        .agg(
            F.collect_list(F.struct("n_words", "first", "last", "hits")).alias("starts")
        )
    )


def _build_windows(
    texts: DataFrame, starts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Build the ``words`` and ``fingerprint`` of each window in ``starts``, once per distinct text.

    Words outside benchmark shingles do not affect similarity, so they are also excluded from the fingerprint.
    """
    candidate_texts = join_stage_table(
        texts, starts, ["text_key"], "inner"
    ).dropDuplicates(["text_key"])
    relative_hits = F.transform("hits", lambda hit: hit - F.col("first_word"))
    window_hits = F.filter(
        relative_hits, lambda hit: hit <= F.col("n_words") - config.shingle_words
    )
    covered_words = F.transform(
        _covered_positions(window_hits, config.shingle_words),
        lambda idx: F.col("words")[idx],
    )
    return (
        _with_words(candidate_texts)
        .select("text_key", "words", F.inline("starts"))
        .withColumn("first_word", F.explode(F.sequence("first", "last")))
        .select(
            *WINDOW,
            "hits",
            F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words"),
        )
        .withColumns(
            {
                "hashes": _shingle_hashes(window_hits, config.shingle_words),
                "fingerprint": simhash(covered_words),
            }
        )
        .drop("hits")
    )


def _score_candidates(
    candidates: DataFrame, items: DataFrame, shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the item weight ``covered`` by each candidate and its fraction of the total (``similarity``)."""
    pair_keys = [*WINDOW, "item_key", "distance"]
    candidates = candidates.withColumn("n_words", F.size("words"))
    # The wide radius admits items that share no shingle with the window; filter them out before the shuffle.
    item_hashes = items.select("item_key", F.col("hashes").alias("item_hashes"))
    overlapping = join_stage_table(
        candidates, item_hashes, ["item_key"], "inner"
    ).filter(F.arrays_overlap("hashes", "item_hashes"))
    shingle_counts = (
        _explode_shingles(
            overlapping.drop("hashes", "item_hashes").repartition(*pair_keys),
            config.shingle_words,
            *pair_keys,
        )
        .groupBy(*pair_keys, "shingle")
        .agg(F.count("*").cast("int").alias("in_window"))
    )
    matched = (
        join_stage_table(
            shingle_counts,
            shingles.drop("n_words", "needed"),
            ["item_key", "shingle"],
            "inner",
        )
        .groupBy(*pair_keys)
        .agg(
            F.flatten(
                F.collect_list(F.slice("positions", 1, F.col("in_window")))
            ).alias("matched")
        )
    )
    covered_weights = F.transform(
        _covered_positions(F.col("matched"), config.shingle_words),
        lambda idx: F.col("weights")[idx],
    )
    weighted_matches = join_stage_table(
        matched,
        items.drop("n_words", "words", "hashes", "fingerprint"),
        ["item_key"],
        "inner",
    )
    scored = with_column_once(
        weighted_matches, "covered", _sum_weights(covered_weights)
    )
    return scored.withColumn(
        "similarity", F.col("covered") / _sum_weights(F.col("weights"))
    )
