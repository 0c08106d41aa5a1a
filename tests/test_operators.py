"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from playmart.operators import graphs
from playmart.operators.joins import lookup_join
from playmart.operators.quantiles import exact_percentiles
from playmart.operators.ranking import number_rows
from playmart.operators.set_similarity import (
    generate_candidate_pairs,
    find_similar_sets,
)
from tests.support import collect_sorted, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(200).selectExpr("nullif(id % 7, 6) AS key", "id")
    lookup_df = spark.range(8).selectExpr("nullif(id % 5, 4) AS key", "id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 0, id % 17) AS hot")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted(
            number_rows(df, [F.desc("hot"), "id"], "number"), "number", "id"
        )
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.hot, row.id))
    assert actual == [(number, row.id) for number, row in enumerate(sorted_rows, 1)]


def test_percentiles_are_exact_over_full_bigint_range(spark):
    rng = random.Random(0)
    groups = {
        "wide": [
            -(2**63),
            2**63 - 1,
            *(rng.randrange(-(2**63), 2**63) for _ in range(99)),
        ],
        "close": [rng.randrange(-(2**22), 2**22) for _ in range(200)],
        "ties": [-1] * 50 + [0] * 50,
        "single": [7],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "name STRING, value BIGINT")
    percentiles = [1, 50, 95, 100]
    assert collect_sorted(
        exact_percentiles(df, "name", "value", percentiles)
    ) == sorted(
        (name, percentile, sorted(values)[ceil(percentile * len(values) / 100) - 1])
        for name, values in groups.items()
        for percentile in percentiles
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    base_sets = [
        {int(80 * rng.random() ** 2) for _ in range(rng.randrange(1, 40))}
        for _ in range(25)
    ]
    sets = [
        {i for i in base if rng.random() < sample_rate}
        for base in base_sets
        for sample_rate in (1, 1, 0.7, 0.5, 0.3)
    ]
    members = spark.createDataFrame(
        [(n, i) for n, s in enumerate(sets) for i in s], "set_id INT, item INT"
    )
    assert collect_sorted(find_similar_sets(members, threshold, min_size=2)) == [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 2 and len(a & b) / len(a | b) >= threshold
    ]


def test_similarity_join_returns_all_pairs_for_many_identical_sets(spark, as_if_large):
    members = spark.range(301 * 20).selectExpr("id DIV 20 AS set_id", "id % 20 AS item")
    pairs = find_similar_sets(members.filter("set_id > 0 OR item < 10"), 0.5)
    counts = collect_sorted(pairs.groupBy("shared", "similarity").count())
    assert counts == [(10, 0.5, 300), (20, 1.0, 300 * 299 // 2)]


def test_sets_of_frequent_items_yield_few_candidates_with_high_recall(spark):
    rng = random.Random(0)
    sets = [set(rng.choices(range(100), k=20)) for _ in range(1800)]
    for n, original in enumerate(sets[:200]):
        sets.append(
            {
                *rng.sample(sorted(original), len(original) - n % 7),
                *rng.sample(range(100), n % 7 + 1),
            }
        )
    members = spark.createDataFrame(
        [(n, i) for n, s in enumerate(sets) for i in s], "set_id INT, item INT"
    )
    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    assert generate_candidate_pairs(members, sizes, Fraction(1, 2)).count() < 50_000

    similarities = (
        ((m, n), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
    )
    expected = {
        pair: similarity for pair, similarity in similarities if similarity >= 0.5
    }
    actual = {
        (m, n): similarity
        for m, n, _, similarity in find_similar_sets(members, 0.5).collect()
    }
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.98 * len(expected) > 150
    )
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity >= 0.7
    )


def make_undirected_edges(spark, pairs):
    return spark.createDataFrame(
        [*pairs, *((b, a) for a, b in pairs)], "src BIGINT, dst BIGINT"
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = make_undirected_edges(
        spark, [*zip(chain, chain[1:]), *((299, i) for i in range(200, 299))]
    )
    components = graphs.connected_components(spark.range(301).toDF("node"), edges)
    assert collect_sorted(components) == [
        (i, 0 if i < 200 else 200 if i < 300 else 300) for i in range(301)
    ]


def test_shortest_paths_have_no_depth_limit(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LEVELS_PER_PLAN", 3)
    edges = make_undirected_edges(
        spark, [*((i, (i + 1) % 14) for i in range(14)), (20, 21)]
    )
    paths = collect_sorted(graphs.shortest_paths(spark.range(1).toDF("node"), edges))
    assert paths[:8] == [(0, 0, None), *((i, i, i - 1) for i in range(1, 8))]
    assert paths[8:] == [(i, 14 - i, (i + 1) % 14) for i in range(8, 14)]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1, 1), (1, 2, 1), (2, 3, 5), (3, 0, 1)],
        [(0, 1, 3), (0, 2, 1), (1, 0, 2)],
    ],
)
def test_page_rank_matches_reference_power_iteration(spark, edges):
    out_weights = defaultdict(int)
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = [1 / 4] * 4
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in enumerate(scores) if node not in out_weights
        )
        contributions = [
            sum(scores[s] * w / out_weights[s] for s, d, w in edges if d == node)
            for node in range(4)
        ]
        scores = [
            0.15 / 4 + 0.85 * (contribution + dangling_mass / 4)
            for contribution in contributions
        ]

    edges_df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight BIGINT")
    actual = collect_sorted(
        graphs.page_rank(spark.range(4).toDF("node"), edges_df, iterations=7)
    )
    assert [score for _, score in actual] == pytest.approx(scores, rel=1e-12)
