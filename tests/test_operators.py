"""Test generic DataFrame operators against brute-force results and under key skew."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmill.operators import relational
from deskmill.operators.changes import patch_rows, upsert
from deskmill.operators.hierarchy import ancestor_chains
from deskmill.operators.joins import fan_out, lookup, salted_lookup
from deskmill.operators.numbering import with_row_numbers, with_running_sums
from deskmill.operators.sampling import assign_split, train_test_split
from deskmill.operators.validation import FieldRule, find_violations
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    table,
)

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )


def largest_task_share(df, computed_col):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(computed_col))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "hot", "hot", "hot", ""]),
            st.none() | st.integers(-3, 3),
        ),
        max_size=400,
    )
)
def test_running_sums_match_brute_force(spark, pairs):
    rows = [(key, rank, row_id) for row_id, (key, rank) in enumerate(pairs)]
    totals = Counter()
    running_sums = Counter()
    expected = []
    for key, _, row_id in rows:
        totals[key] += row_id
    for key, rank, row_id in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    ):
        running_sums[key] += row_id
        expected.append((key, rank, row_id, running_sums[key], totals[key]))
    df = table(spark, rows, "key string, rank int, id int")
    assert_rows(
        with_running_sums(
            df, {"so_far": F.col("id")}, ["rank", "id"], ["key"], {"all": "so_far"}
        ),
        expected,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbering_splits_skewed_group_across_partitions(spark, by):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        numbered = with_row_numbers(make_skewed_df(spark, 100_000), ["id"], by, start=0)
        expected = (
            F.when(F.col("key") == 0, F.col("id") / 2).otherwise(0)
            if by
            else F.col("id")
        )
        assert numbered.filter(F.col("position") == expected).count() == 100_000
        assert largest_task_share(numbered, "position") < 0.3


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered = with_row_numbers(
        make_skewed_df(spark, 5000).repartition(7), [F.xxhash64("id"), "id"], ["key"]
    )
    before = collect_sorted_rows(numbered)
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(numbered) == before


@pytest.mark.parametrize(("posts", "members"), [(3000, 20), (2, 30_000), (250, 250)])
def test_fan_out_emits_each_pair_once_and_balances_partitions(spark, posts, members):
    left = spark.range(-5, posts).select(
        F.col("id").alias("post"), F.least("id", F.lit(0)).alias("key")
    )
    right = spark.range(-3, members).select(
        F.col("id").alias("member"), F.least("id", F.lit(0)).alias("key")
    )
    pairs = fan_out(left, right, ["key"], "post", "member", pairs_per_tile=100)
    assert pairs.count() == pairs.distinct().count() == posts * members + 3
    assert largest_task_share(pairs, F.col("post") + F.col("member")) < 0.35


def test_lookup_against_aggregate_uses_skew_join(spark):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, CLUSTER_LIKE_SETTINGS | skew_join_settings):
        df = make_skewed_df(spark, 50_000)
        joined = lookup(df, relational.group_count(df, "key"), ["key"])
        assert len(joined.collect()) == 50_000
        assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_hot_key_regardless_of_input_size(spark, hot_key):
    df = make_skewed_df(spark, 20_000).replace(0, hot_key, "key")
    names = table(spark, [(hot_key, "hot"), (1, "one")], "key bigint, name string")
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        joined = salted_lookup(df, names, ["key"], "id")
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            lookup(df, names, ["key"])
        )
        assert largest_task_share(joined, "name") < 0.3


def test_subtract_rows_keeps_duplicates_and_is_null_safe(spark):
    df = table(spark, [(1, None), (1, None), (2, 5), (2, 5), (3, None)], "a int, b int")
    assert_rows(
        relational.subtract_rows(df, table(spark, [(1, None)], "a int, b int")),
        [(2, 5), (2, 5), (3, None)],
    )


def test_set_comparison(spark):
    changes = relational.compare_sets(spark.range(1, 5), spark.range(3, 7))
    assert_rows(
        changes,
        [
            (1, "removed"),
            (2, "removed"),
            (3, "kept"),
            (4, "kept"),
            (5, "added"),
            (6, "added"),
        ],
    )


def test_latest_rows(spark):
    df = table(
        spark,
        [("a", 9, "old"), ("a", 10, None), (None, 1, "x")],
        "key string, version int, value string",
    )
    assert_rows(
        relational.latest_rows(df, ["key"], "version"),
        [("a", 10, None), (None, 1, "x")],
    )


def test_sql_parameter_binding_prevents_injection(spark):
    people = table(spark, [("Ann",), ("x' OR '1'='1",)], "name string")
    result = relational.run_sql(
        "SELECT * FROM staff WHERE name = :name",
        {"staff": people},
        {"name": "x' OR '1'='1"},
    )
    assert result.count() == 1


def test_run_sql_preserves_order_and_braces_and_leaves_no_temp_view(spark):
    statement = "WITH big AS (SELECT id FROM numbers WHERE id > 0) SELECT id, '{x}' FROM big ORDER BY id DESC -- last"
    assert relational.run_sql(statement, {"numbers": spark.range(3)}).collect() == [
        (2, "{x}"),
        (1, "{x}"),
    ]
    assert not spark.catalog.tableExists("numbers")


def test_small_top_n_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        relational.top_n_per_group(make_skewed_df(spark, 100), ["key"], ["id"], 3)
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("offset", [0, 5, 4000])
def test_global_pagination(spark, offset):
    assert_rows(
        relational.page(spark.range(5000), [-F.col("id")], 2, offset),
        [(4999 - offset,), (4998 - offset,)],
    )


def test_pagination_preserves_order_at_large_offset(spark):
    page_df = relational.page(
        spark.range(5000), [-F.col("id")], limit=2000, offset=1500
    )
    assert [row.id for row in page_df.collect()] == list(range(3499, 1499, -1))


def test_per_group_pagination_at_large_offset(spark):
    pages = relational.paginate_per_group(
        make_skewed_df(spark, 5000), ["key"], ["id"], offsets=[2000], page_size=2
    )
    assert_rows(pages, [(4000, 0, 2001, 2000, 2500), (4002, 0, 2002, 2000, 2500)])


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4),
            st.sampled_from([None, 0, 1, 3]),
            st.none() | st.booleans(),
        ),
        max_size=30,
    )
)
def test_patch_rows_matches_sequential_updates(spark, patches):
    base = {0: (0, None), 1: (1, True), 2: (3, False), 3: (0, False)}
    state = dict(base)
    for key, status, pinned in patches:
        if key in state and state[key][0] != 3:
            state[key] = tuple(
                old if new is None else new
                for old, new in zip(state[key], (status, pinned))
            )
    patched = patch_rows(
        table(
            spark,
            [(key, *values) for key, values in base.items()],
            "key int, status int, pinned boolean",
        ),
        table(
            spark,
            [(*patch, n) for n, patch in enumerate(patches)],
            "key int, status int, pinned boolean, n int",
        ),
        ["key"],
        "n",
        frozen=F.col("status") == 3,
    )
    assert_rows(patched, [(key, *values) for key, values in state.items()])


def test_upsert_updates_and_inserts_rows(spark):
    base = table(spark, [(None, "a"), (1, "b")], "key int, value string")
    updates = table(spark, [(None, "c"), (2, "d")], "key int, value string")
    assert_rows(upsert(base, updates, ["key"]), [(None, "c"), (1, "b"), (2, "d")])


def test_ancestor_chains_handle_deep_trees_missing_parents_and_cycles(spark):
    rng = random.Random(1)
    parents = {node: node - 1 for node in range(1, 150)} | {
        0: None,
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        204: 999,
    }
    parents |= {node: rng.randrange(300, 360) for node in range(300, 360)}

    def get_ancestor_chain(node):
        chain = []
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        return chain

    chains = ancestor_chains(
        table(spark, parents.items(), "id bigint, parent bigint"), "id", "parent"
    )
    assert_rows(
        chains.select("id", "chain.id"),
        [(node, get_ancestor_chain(node)) for node in parents],
    )


def test_splits_match_weights_and_are_independent_of_partitioning(spark):
    split_col = assign_split("id", {"a": 5, "never": 0, "b": 3, "c": 2}, seed=3).alias(
        "part"
    )
    assignments = collect_sorted_rows(spark.range(10_000).select("id", split_col))
    assert assignments == collect_sorted_rows(
        spark.range(10_000).repartition(5).select("id", split_col)
    )
    split_sizes = defaultdict(int, Counter(name for _, name in assignments))
    assert [split_sizes[name] for name in ("a", "never", "b", "c")] == pytest.approx(
        [5000, 0, 3000, 2000], rel=0.06
    )


def test_train_and_test_are_disjoint_and_complete(spark):
    train, test = train_test_split(spark.range(500), "id", 0.7)
    assert sorted(collect_sorted_rows(train) + collect_sorted_rows(test)) == [
        (row_id,) for row_id in range(500)
    ]


def test_optional_fields_may_be_empty(spark):
    df = table(spark, [(1, None), (2, "   "), (3, "ok")], "id int, note string")
    assert_rows(
        find_violations(df, "id", [FieldRule("note", 2, required=False)]),
        [(2, "note", "too_long", 3)],
    )
    assert_rows(find_violations(df, "id", []), [])
