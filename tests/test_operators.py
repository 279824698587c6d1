"""Test the distributed operators against brute-force results on random data with a hot key."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from orderloom.operators.graph import (
    connected_components,
    shortest_distances,
    page_rank,
)
from orderloom.operators.intervals import find_covering_interval
from orderloom.operators.keys import number_inserts
from orderloom.operators.layout import sieve, sieved_out
from orderloom.operators.similarity import find_one_edit_edges, find_similar_sets
from orderloom.operators.versions import deduplicate_by_key
from tests.building import columns, minutes_after_noon
from tests.comparing import to_sorted_tuples


@pytest.fixture
def random():
    return Random(3)


def table(spark, column_names, rows):
    return columns(spark, **dict(zip(column_names.split(), zip(*rows))))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(edges):
    component_by_node = {}
    for source, target in edges:
        if source != target:
            merged = component_by_node.get(source, {source}) | component_by_node.get(
                target, {target}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("partitions", [1, 7, 300])
def test_new_ids_have_no_gaps(spark, partitions):
    df = spark.range(200).selectExpr(
        "id", "IF(id % 3 = 0, 'kept', 'inserted') AS outcome"
    )
    numbered = number_inserts(df.repartition(partitions), "id", lambda: 1000)
    assert numbered.counts == {"inserted": 133, "kept": 67}
    assert [row[0] for row in to_sorted_tuples(numbered.rows)] == [
        *range(0, 200, 3),
        *range(1001, 1134),
    ]


def test_deduplication_detects_conflicts_with_null_safe_equality(spark):
    df = table(
        spark, "key value", [(1, None), (1, None), (2, None), (2, "x"), (3, "x")]
    )
    actual = deduplicate_by_key(df, ["key"]).select("key", "is_conflict")
    assert to_sorted_tuples(actual) == [(1, False), (2, True), (3, False)]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    history = spark.range(50_000)
    batch = spark.range(0, 50_000, 100)
    passed, dropped = (
        set(to_sorted_tuples(filter_fn(history, batch, "id")))
        for filter_fn in (sieve, sieved_out)
    )
    assert set(to_sorted_tuples(batch)) <= passed and len(passed) < 550
    assert not passed & dropped and len(passed | dropped) == 50_000


def test_finds_covering_interval_with_max_payload(spark, random):
    starts = [random.randrange(500) for _ in range(60)]
    intervals = [
        (
            minutes_after_noon(s),
            minutes_after_noon(s + random.choice([-1, 0, 1, 9, 70])),
            s,
        )
        for s in starts
    ]
    intervals.append((minutes_after_noon(-40_000_000), minutes_after_noon(3), -1))
    timestamps = [minutes_after_noon(n / 2) for n in range(-10, 1200)] + [
        minutes_after_noon(-39_000_000)
    ]
    actual = find_covering_interval(
        columns(spark, moment=timestamps), table(spark, "first last payload", intervals)
    )
    matches = group_by_key(
        (ts, payload)
        for ts in timestamps
        for start, end, payload in intervals
        if start <= ts <= end
    )
    assert to_sorted_tuples(actual) == sorted(
        (ts, max(payloads)) for ts, payloads in matches.items()
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark, random):
    edges = [(n, n + 1) for n in range(300)] + [(999, n) for n in range(400, 600)]
    edges += [
        (random.randrange(1000, 1200), random.randrange(1000, 1200)) for _ in range(120)
    ]
    actual = connected_components(table(spark, "source target", [*edges, (7000, 7000)]))
    assert to_sorted_tuples(actual) == find_connected_components(edges)


def test_shortest_distances_have_no_depth_limit(spark):
    edges = [(n, n + 1) for n in range(20)] + [(20, 3), (50, 1), (60, 61), (61, 60)]
    actual = shortest_distances(
        table(spark, "source target", edges), columns(spark, node=[0, 50])
    )
    assert to_sorted_tuples(actual) == [*((n, n, 0) for n in range(21)), (50, 0, 50)]


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, random, iterations):
    weights = Counter(
        (random.randrange(15), random.randrange(10, 25)) for _ in range(70)
    )
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(source for source, _ in weights.elements())
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_rank = sum(ranks[node] for node in nodes - out_weights.keys())
        previous_ranks, ranks = ranks, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_rank) / len(nodes)
        )
        for (source, target), weight in weights.items():
            ranks[target] += (
                0.85 * previous_ranks[source] * weight / out_weights[source]
            )
    edges = table(
        spark, "source target weight", [(*edge, w) for edge, w in weights.items()]
    )
    actual = page_rank(edges, iterations, 0.85).select("node", "rank")
    assert dict(to_sorted_tuples(actual)) == pytest.approx(ranks, rel=1e-9)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, random, threshold):
    sets = [
        {0, *random.sample(range(n % 5 * 8, n % 5 * 8 + 16), n % 13 + 3)}
        for n in range(150)
    ]
    sets += sets[:40] + [sets[9]] * 90
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    expected = [
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert (
        to_sorted_tuples(
            find_similar_sets(table(spark, "owner item", rows), threshold, 5)
        )
        == expected
    )


def test_heavily_duplicated_set_yields_each_owner_pair_once(spark):
    identical_sets = spark.range(1500 * 6).selectExpr(
        "id DIV 6 AS owner", "id % 6 AS item"
    )
    similar_set = spark.range(8).selectExpr("-1L AS owner", "id AS item")
    pairs = find_similar_sets(identical_sets.union(similar_set), Fraction(1, 2), 5)
    assert to_sorted_tuples(pairs.groupBy("jaccard").count()) == [
        (0.75, 1500),
        (1.0, 1500 * 1499 // 2),
    ]


def test_one_edit_edges_yield_same_components_as_all_pairs(spark, random):
    def generate_one_edit_variants(text):
        edits = product(range(len(text) + 1), ["", *"ab𝄞"], [0, 1])
        return {
            text[:pos] + replacement + text[pos + skip :]
            for pos, replacement, skip in edits
        }

    words = (
        "".join(random.choices("ab𝄞", k=random.randrange(1, 8))) for _ in range(150)
    )
    rows = [(node, random.choice("xy"), word) for node, word in enumerate(words)]
    reference_edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and b[2] in generate_one_edit_variants(a[2])
    ]
    actual_edges = to_sorted_tuples(
        find_one_edit_edges(table(spark, "node block text", rows))
    )
    assert find_connected_components(actual_edges) == find_connected_components(
        reference_edges
    )
