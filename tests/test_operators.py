"""Tests that compare generic DataFrame operators with brute-force reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, lit

from mendline.operators.frames import create_local_df
from mendline.operators.graph import connected_components, find_roots
from mendline.operators.joins import prefilter_by_keys, salted_join, skew_join
from mendline.operators.latest import latest_per_key
from mendline.operators.ordering import assign_batch_number, running_total
from mendline.operators.patch import apply_assessment, assess_patch, refused_rows
from tests.comparison import assert_same_rows


def table(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def test_latest_per_key_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, 3), (None, None, 4)]
    latest = latest_per_key(
        table(spark, rows, "k string, t int, id int"),
        ["k"],
        ["t", "id"],
        n=count(lit(1)),
    )
    assert_same_rows(latest, [("a", 1, 2, 3), (None, None, 4, 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = table(spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = table(spark, [("a", 10), (None, 20), ("c", 30)], "k string, w int")
    assert_same_rows(skew_join(left, right, "k", how), left.join(right, "k", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("rows", [0, 600])
def test_salted_join_matches_regular_join(spark, configure, how, rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = ["hot", "hot", None, "unmatched"]
    left = table(
        spark,
        [([*keys, f"k{n}"][n % 5], n % 3) for n in range(rows)],
        "k string, v int",
    )
    right = table(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k4", 4), ("unused", 5)],
        "k string, w int",
    )
    assert_same_rows(
        salted_join(left, right, "k", how, by="v"), left.join(right, "k", how)
    )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 20_000), (256, 1_400)], ids=["crowded", "roomy"]
)
def test_prefilter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, configure, words, most_kept
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(20_000), spark.range(0, 20_000, 20), "id", words
        ).collect()
    }
    assert retained_ids >= set(range(0, 20_000, 20)) and len(retained_ids) <= most_kept


def test_prefilter_keeps_matching_rows_with_wider_key_type(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(
        prefilter_by_keys(spark.range(100), table(spark, [(7,)], "id int"), "id"),
        [(7,)],
    )


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_join(table(spark, [], "k int"), table(spark, [], "k bigint"), "k")


def test_running_total_accumulates_across_partitions(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), id, rng.randrange(5))
        for id in range(2000)
    ]
    df = table(spark, rng.sample(rows, len(rows)), "k string, id int, weight int")
    expected = []
    for key in ("hot", "cold", None):
        group_rows = [row for row in rows if row[0] == key]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    assert_same_rows(
        running_total(df, col("weight"), ["k"], ["id"], "so_far", "total"), expected
    )


def test_batches_are_contiguous_and_balanced_with_larger_batches_first(spark):
    expected = [
        (position, total, batch)
        for total in range(1, 30)
        for position, batch in enumerate(
            sorted(index % 8 + 1 for index in range(total)), start=1
        )
    ]
    numbered = table(spark, expected, "position bigint, total bigint")
    assert_same_rows(
        numbered.withColumn(
            "batch", assign_batch_number(col("position"), col("total"), 8)
        ),
        expected,
    )


def test_find_roots_handles_deep_chains_cycles_and_missing_parents(spark):
    rng = random.Random(2)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 300)},
        300: 300,
        301: 303,
        302: 301,
        303: 302,
        304: -1,
    }
    parents.update(
        {node: rng.choice([5, rng.randrange(700)]) for node in range(305, 700)}
    )

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots = find_roots(table(spark, parents.items(), "id int, parent int"))
    assert_same_rows(roots, [(node, *find_root_and_depth(node)) for node in parents])


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (900, 900),
        (1, None),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    components = {}
    for a, b in edges:
        if b is not None:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(table(spark, edges * 2, "a int, b int")), expected
    )


@pytest.fixture
def target(spark):
    return table(
        spark,
        [(id, "old", "kept") for id in "abcde"],
        "id string, value string, other string",
    )


@pytest.fixture
def patch(spark):
    rows = [
        ("a", "new"),
        ("a", "new"),
        ("b", "one"),
        ("b", None),
        ("c", None),
        ("d", "old"),
        ("z", "new"),
    ]
    return table(spark, rows, "key string, offered string")


def test_assess_patch_returns_one_outcome_per_id(target, patch):
    assessment = assess_patch(target, patch, "key", {"offered": "value"})
    assert_same_rows(
        assessment.drop("new_values"),
        [
            ("a", 2, "UPDATED", True, ("old",)),
            ("b", 2, "CONFLICT", False, ("old",)),
            ("c", 1, "NO_VALUE", False, ("old",)),
            ("d", 1, "UPDATED", False, ("old",)),
            ("z", 1, "NO_MATCH", False, None),
        ],
    )
    expected_rejects = [
        ("b", "one", "CONFLICT"),
        ("b", None, "CONFLICT"),
        ("z", "new", "NO_MATCH"),
    ]
    assert_same_rows(refused_rows(patch, "key", assessment), expected_rejects)


def test_rejects_patch_row_with_null_id(spark, target):
    patch = table(spark, [(None, "new")], "key string, offered string")
    assessment = assess_patch(target, patch, "key", {"offered": "value"})
    assert_same_rows(
        refused_rows(patch, "key", assessment), [(None, "new", "NO_MATCH")]
    )


def test_patching_is_update_only_and_idempotent(target, patch):
    patched = apply_assessment(
        target, assess_patch(target, patch, "key", {"offered": "value"})
    )
    assert_same_rows(
        patched, [("a", "new", "kept"), *((id, "old", "kept") for id in "bcde")]
    )
    assert (
        assess_patch(patched, patch, "key", {"offered": "value"})
        .filter("changed")
        .isEmpty()
    )


def test_patching_writes_nulls_when_write_nulls_is_enabled(target, patch):
    patched = apply_assessment(
        target,
        assess_patch(target, patch, "key", {"offered": "value"}, write_nulls=True),
    )
    assert_same_rows(patched.filter("id = 'c'"), [("c", None, "kept")])
