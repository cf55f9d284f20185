"""Test pattern mining against brute-force results and graph clustering by cut weight."""

import random
from collections import Counter, defaultdict

import pytest

from deskmill.mining import queries
from deskmill.mining.graph import cluster_vertices
from deskmill.mining.itemsets import derive_rules, mine_itemsets
from deskmill.mining.sequences import mine_sequences, prune_sequences
from deskmill.mining.support import support_to_count
from tests.support import assert_rows, read_rows_as_dicts, collect_sorted_rows, table

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def contains(sequence, pattern):
    steps = iter(sequence)
    return all(any(set(itemset) <= step for step in steps) for itemset in pattern)


def frequent_patterns(events, min_support, max_length):
    timelines = defaultdict(lambda: defaultdict(set))
    for key, time, item in events:
        if item is not None:
            timelines[key][time].add(item)
    sequences = [
        [timeline[time] for time in sorted(timeline)] for timeline in timelines.values()
    ]
    items = {item for _, _, item in events if item is not None}
    candidates = [[[item]] for item in items]
    for _ in range(max_length):
        counts = [
            (pattern, sum(contains(sequence, pattern) for sequence in sequences))
            for pattern in candidates
        ]
        frequent = [
            (pattern, n)
            for pattern, n in counts
            if n >= support_to_count(min_support, len(sequences))
        ]
        yield from frequent
        candidates = [[*pattern, [item]] for pattern, _ in frequent for item in items]
        candidates += [
            [*prefix, [*last, item]]
            for (*prefix, last), _ in frequent
            for item in items
            if item > last[-1]
        ]


def test_itemset_support_is_exact_over_all_baskets(spark):
    rows = [(basket, "seven") for basket in range(7)] * 2 + [
        (basket, "six") for basket in range(6)
    ]
    baskets = table(
        spark,
        rows + [(basket, f"own {basket}") for basket in range(100)],
        "basket int, item string",
    )
    assert_rows(mine_itemsets(baskets, "basket", "item", 0.07), [(["seven"], 7)])
    assert_rows(mine_itemsets(baskets, "basket", "item", 0.5), [])


def test_rule_confidence_threshold_is_inclusive(spark):
    itemsets = table(
        spark,
        [(["x"], 20), (["y"], 40), (["y", "x"], 16)],
        "items array<string>, freq bigint",
    )
    assert_rows(derive_rules(itemsets, 0.8), [(["x"], "y", 16, 0.8)])


def test_activity_sequences_match_brute_force(spark, tables):
    events = [
        (row["instance_id"], row["start_time"], row["activity_name"])
        for row in read_rows_as_dicts(tables, "activities")
    ]
    patterns = frequent_patterns(events, 0.5, 5)
    expected = [
        (" > ".join(map(",".join, pattern)), sum(map(len, pattern)), n)
        for pattern, n in patterns
    ]
    assert expected
    assert_rows(queries.activity_sequences(spark, tables), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_pruning_long_sequences_preserves_patterns(spark, seed):
    rng = random.Random(seed)
    events = [
        (key, rng.randrange(60), rng.choices("abc", [30, 3, 1])[0])
        for key in range(6)
        for _ in range(10 * key + 5)
    ]
    events_df = table(spark, events, "k int, t int, i string")
    patterns = mine_sequences(
        events_df, "k", "t", "i", min_support=0.1, max_length=4, steps_per_piece=15
    )
    assert_rows(patterns, frequent_patterns(events, 0.1, 4))


def test_pruning_shortens_long_repeating_sequence(spark):
    steps = table(
        spark,
        [(1, time, ["abc"[time % 3]]) for time in range(3000)],
        "key int, time int, items array<string>",
    )
    assert prune_sequences(steps, max_length=5, steps_per_piece=1000).count() <= 3 * 15


def test_clustering_cuts_weak_edge_and_keeps_star_in_one_cluster(spark):
    chain = [(0, 1, 9), (1, 2, 9), (2, 3, 9), (3, 4, 1), (4, 5, 9)]
    star = [(10, leaf, 4) for leaf in range(11, 17)]
    clusters = dict(
        collect_sorted_rows(
            cluster_vertices(table(spark, chain + star, EDGES_SCHEMA)), "id", "cluster"
        )
    )
    cluster_ids = [
        {clusters[vertex] for vertex in group}
        for group in (range(4), (4, 5), range(10, 17))
    ]
    assert [len(ids) for ids in cluster_ids] == [1, 1, 1] and cluster_ids[
        0
    ] != cluster_ids[1]


def test_clustering_handles_empty_and_single_edge_graphs(spark):
    assert_rows(cluster_vertices(table(spark, [], EDGES_SCHEMA), iterations=1), [])
    assert_rows(
        cluster_vertices(table(spark, [(1, 2, 3)], EDGES_SCHEMA), iterations=1),
        [(1, 3, 0), (2, 3, 0)],
    )


def test_contact_clusters_have_lower_cut_weight_than_random_assignment(spark, data_dir):
    direct_messages = (
        row
        for row in read_rows_as_dicts(data_dir, "messages")
        if row["target_type"] in (2, 13)
    )
    edges = [
        edge
        for row in direct_messages
        if len(edge := {row["source_id"], row["target_id"]} - {0}) == 2
    ]
    vertices = queries.contact_graph_clusters(spark, data_dir).collect()
    assert {row.principal_id: row.degree for row in vertices} == Counter(
        vertex for edge in edges for vertex in edge
    )
    first_cluster = {row.principal_id for row in vertices if row.cluster == 0}
    degree_share = sum(len(edge & first_cluster) for edge in edges) / (2 * len(edges))
    assert 0 < degree_share < 1
    assert sum(len(edge & first_cluster) == 1 for edge in edges) / len(
        edges
    ) < 0.8 * 2 * degree_share * (1 - degree_share)
