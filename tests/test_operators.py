"""Test generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from tests.builders import to_multiset
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.itemsets import find_frequent_itemsets, count_item_pairs
from tillstream.operators.joins import (
    join_lookup,
    many_to_many_join,
    salted_join,
    filter_by_keys,
)
from tillstream.operators.medians import exact_medians
from tillstream.operators.nested import flatten
from tillstream.operators.ranges import covering_ranges
from tillstream.operators.running import with_row_numbers, with_running_aggregates
from tillstream.operators.vector_search import find_top_matches


@pytest.fixture
def generator() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_flatten_keeps_null_elements_and_drops_empty_arrays(spark):
    nested_df = spark.createDataFrame(
        [(("x",), [(1,), None, (1,)]), (None, [(2,)]), (("y",), []), (("z",), None)],
        "head struct<name string>, parts array<struct<size int>>",
    )
    flat_df = flatten(nested_df, ["head.name"], "parts", position="place")
    assert flat_df.columns == ["name", "place", "size"]
    assert to_multiset(flat_df) == to_multiset(
        [("x", 1, 1), ("x", 2, None), ("x", 3, 1), (None, 1, 2)]
    )


@pytest.mark.parametrize("fixed_blocks", [True, False])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(
    spark, as_if_large, generator, fixed_blocks, include_current
):
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (generator.choice(keys), step, generator.randint(-9, 99)) for step in range(400)
    ]
    expected = []
    for key in set(keys):
        group_rows = [row for row in rows if row[0] == key]
        values = [row[2] for row in group_rows]
        cumulative = list(zip(accumulate(values), accumulate(values, max)))
        cumulative = cumulative if include_current else [(None, None), *cumulative]
        expected += [
            (*row, *aggregates) for row, aggregates in zip(group_rows, cumulative)
        ]

    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, step long, value long"),
        ["key"],
        ["step"],
        {"total": (F.sum, col("value")), "peak": (F.max, col("value"))},
        block=shiftright("step", 4) if fixed_blocks else None,
        include_current=include_current,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_row_numbers_follow_descending_order(spark, as_if_large):
    numbered_df = with_row_numbers(spark.range(500), [desc("id")], "place")
    assert to_multiset(numbered_df) == to_multiset([(i, 500 - i) for i in range(500)])


@pytest.mark.parametrize("accuracy", [10, 20_000])
def test_exact_medians(spark, either_size, generator, accuracy):
    groups = {
        "hot": [generator.lognormvariate(0, 2) for _ in range(4_000)],
        "odd": [generator.random() for _ in range(301)],
        "ties": [float(generator.randrange(3)) for _ in range(200)],
        "split": [-5.0] * 50 + [8.0] * 50,
        "single": [1.5],
    }
    rows = [
        (key, index, value) for key in groups for index, value in enumerate(groups[key])
    ]
    df = spark.createDataFrame(rows, "key string, place int, value double")
    result_df = exact_medians(df, ["key"], "value", "median", ["place"], accuracy)
    assert dict(result_df.collect()) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, as_if_large, how
):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 10, col("id") % 7)
    left_df = spark.range(1_000).withColumn("key", join_key)
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key long, x string"
    )

    joined_df = salted_join(left_df, right_df, ["key"], ["id"], how, rows_per_task=25)
    assert to_multiset(joined_df, "key", "id", "x") == to_multiset(
        left_df.join(right_df, "key", how)
    )
    key_partitions = joined_df.select("key", spark_partition_id()).distinct().collect()
    assert sum(row.key == 0 for row in key_partitions) > 4


@pytest.mark.parametrize(
    ("left_copies", "right_copies"), [(1, 1), (90, 1), (1, 90), (90, 90)]
)
def test_many_to_many_join_handles_skew_on_either_side(
    spark, as_if_large, left_copies, right_copies
):
    def make_skewed_df(id_col: str, hot_key_count: int, other_keys: list):
        keys = ["hot"] * hot_key_count + other_keys
        return spark.createDataFrame(list(enumerate(keys)), f"{id_col} int, key string")

    left_df = make_skewed_df("a", left_copies, ["x", "y", None])
    right_df = make_skewed_df("b", right_copies, ["x", None])
    joined_df = many_to_many_join(
        left_df, right_df, ["key"], ["a"], ["b"], [expr("2 * a <= b")], 5
    )

    conditions = [left_df["key"] == right_df["key"], expr("2 * a <= b")]
    assert to_multiset(joined_df, "a", "b") == to_multiset(
        left_df.join(right_df, conditions, "left"), "a", "b"
    )
    key_partitions = joined_df.select("key", spark_partition_id()).distinct().collect()
    assert (sum(row.key == "hot" for row in key_partitions) > 4) == (
        left_copies + right_copies > 2
    )


@pytest.mark.parametrize(
    ("limit", "is_salted"), [("10MB", False), ("1", True), ("-1", True)]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, configure, capsys, limit, is_salted
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    df = spark.range(20).withColumn("key", col("id") % 4)
    joined_df = join_lookup(df, spark.range(2).toDF("key"), ["key"], ["id"])
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted
    assert joined_df.count() == 10


def test_filter_by_keys_is_null_safe(spark, either_size):
    history_df = spark.createDataFrame([(1,), (2,), (None,), (5_000,)], "day int")
    batch_df = spark.createDataFrame([(2,), (2,), (None,)], "day int")
    assert to_multiset(filter_by_keys(history_df, batch_df)) == to_multiset(
        [(2,), (None,)]
    )


def test_filter_by_keys_distributes_hot_key_across_partitions(spark, as_if_large):
    history_df = spark.range(900_000).withColumn("card", lit("house"))
    partition_sizes_df = (
        filter_by_keys(history_df, history_df.select("card"))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 900_000 / 2


def test_ranges_cover_all_values_and_exclude_widest_gaps(spark):
    values = [-(2**63), 0, *range(5_000, 6_000), 7_000, 2**63 - 1, None]
    df = spark.createDataFrame(list(zip(values)), "value bigint")
    extremes = [(-(2**63), -(2**63)), (2**63 - 1, 2**63 - 1)]
    assert covering_ranges(df, col("value"), 4) == [
        extremes[0],
        (0, 0),
        (5_000, 7_000),
        extremes[1],
    ]
    assert covering_ranges(df.limit(0), col("value")) == []


def test_connected_components_of_chains_stars_and_self_loops(
    spark, either_size, generator
):
    graphs = {
        "chain": [(step, step + 1) for step in range(300)],
        "star": [(0, leaf) for leaf in range(1, 200)],
        "loop": [(0, 0)],
        "tangle": [
            (node, generator.randrange(node)) for node in range(1, 80) for _ in range(2)
        ],
    }
    edges = [(f"{name}-{a}", f"{name}-{b}") for name in graphs for a, b in graphs[name]]
    result_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    labels = result_df.collect()

    assert sorted(row.node for row in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({row.component for row in labels}) == len(graphs)
    assert all(row.node.split("-")[0] == row.component.split("-")[0] for row in labels)


def test_page_rank(spark, either_size, generator):
    pairs = generator.sample(list(combinations(range(12), 2)), 40) + [(12, 13)]
    edges = [(a, b, generator.randint(1, 9)) for a, b in pairs]
    weights = np.zeros((14, 14))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(14, 1 / 14)
    for _ in range(7):
        scores = 0.15 / 14 + 0.85 * weights @ (scores / weights.sum(axis=0))

    edges_df = spark.createDataFrame(edges, "source int, target int, weight long")
    actual = sorted(page_rank(edges_df, iterations=7).collect())
    assert [row.degree for row in actual] == list((weights > 0).sum(axis=0))
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-12)


def test_pair_counts_across_stripes_of_large_baskets(spark, generator):
    sizes = [0, 1, 2, 2, 31, 32, 33, 34, 64, 65, 66, 100]
    baskets = [sorted(generator.sample(range(110), size)) for size in sizes] * 2
    result_df = count_item_pairs(
        spark.createDataFrame(list(zip(baskets)), "items array<int>")
    )
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert {(a, b): count for a, b, count in result_df.collect()} == expected


def test_frequent_itemsets(spark, either_size, generator):
    baskets = [
        sorted(generator.sample("abcdefghijkl", generator.randint(1, 6)))
        for _ in range(90)
    ]
    baskets += [list("acegik")] * 4
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    basket_counts = list(Counter(map(tuple, baskets)).items())
    result_df = find_frequent_itemsets(
        spark.createDataFrame(basket_counts, "items array<string>, copies long"), 4
    )
    assert sorted(
        (tuple(items), count) for items, count in result_df.collect()
    ) == sorted(entry for entry in support_counts.items() if entry[1] >= 4)


@pytest.mark.parametrize("block_rows", [12, 1_000])
def test_top_matches_are_exact_for_any_block_size(spark, capsys, block_rows):
    rng = np.random.default_rng(3)
    query_vectors = rng.normal(size=(25, 4))
    candidate_vectors = rng.normal(size=(30, 4))
    excluded = [list(range(index * 30 // 24)) for index in range(25)]
    queries_df = spark.createDataFrame(
        [
            (f"q{index}", query_vectors[index].tolist(), excluded[index])
            for index in range(25)
        ],
        "key string, vector array<double>, excluded array<int>",
    )
    candidates_df = spark.createDataFrame(
        [
            (f"c{index}", index, candidate_vectors[index].tolist())
            for index in range(30)
        ],
        "key string, id int, vector array<double>",
    )
    expected = []
    for index, scores in enumerate(query_vectors @ candidate_vectors.T):
        allowed = [
            candidate
            for candidate in np.argsort(-scores)
            if candidate not in excluded[index]
        ]
        expected += [
            (f"q{index}", f"c{candidate}", rank)
            for rank, candidate in enumerate(allowed[:3], 1)
        ]

    result_df = find_top_matches(queries_df, candidates_df, 3, block_rows)
    result_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == (block_rows < 30)
    assert to_multiset(result_df, "query", "candidate", "match_rank") == to_multiset(
        expected
    )
