from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from orderloom.llm.hamming import (
    find_spanning_edges,
    group_correlated_bits,
    plan_search,
)
from orderloom.llm.simhash import (
    document_near_duplicates,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    count_value_combinations,
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def make_clustered_fingerprints():
    """Generate chains of nearby fingerprints and a dense cluster that varies in only 12 bits."""
    rng = random.Random(0)
    cluster_base = rng.getrandbits(64)
    fingerprints = {cluster_base ^ rng.getrandbits(12) << 20 for _ in range(400)}
    for _ in range(150):
        fp = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(fp)
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
    return sorted(fp - 2**64 * (fp >> 63) for fp in fingerprints)


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (7, "One  TWO\nthree"),
        (3, "one two three"),
        (8, "a b c d e"),
    ]
    rows += [
        (10 + i, f"{generate_text(i % 6, 300)} {generate_text(50 + i, i // 4)}")
        for i in range(60)
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        set(fingerprints), find_pairs_within_radius(set(fingerprints), 4)
    )
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (i, fp) for (i, _), fp in zip(rows, fingerprints) if i is not None
    ):
        min_doc_ids.setdefault(components[fp], doc_id)
    assert len(set(components.values())) < len(components)

    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert count_value_combinations(
        document_near_duplicates(spark, str(tmp_path)), "*"
    ) == Counter(
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    ("radius", "block_size"), [(1, 4096), (4, 4096), (4, 64), (6, 256)]
)
def test_spanning_edges_preserve_components_without_emitting_all_pairs(
    spark, radius, block_size
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = find_spanning_edges(fingerprints_df, radius, block_size).collect()
    pairs = find_pairs_within_radius(fingerprints, radius)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < max(len(pairs) / 2, 1000)


def test_thresholds_are_exact_and_adapt_to_dense_clusters(spark):
    fingerprints = make_clustered_fingerprints()
    plan = plan_search(
        create_dataframe(spark, zip(fingerprints), "fingerprint long"), 4, 4096
    )
    thresholds = plan.thresholds(np.array(fingerprints))
    assert sorted(np.concatenate(plan.partitions)) == list(range(64))
    assert set((thresholds + 1).sum(axis=0)) == {5}
    assert thresholds.min() == -1
    assert len(np.unique(thresholds, axis=1).T) > 1


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, 1::4] = bits[:, [1]]
    first_partition, *_ = group_correlated_bits(bits.T @ bits / 2000, 4)
    assert sorted(first_partition) == list(range(1, 64, 4))


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 2000) for seed in range(3))
    rows = [(5, a), (5, a), (9, f"{a} more"), (None, a), (5, b), (None, c), (None, c)]
    rows += [(2, None), (3, "")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "fingerprint", "component", "id_hash")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "fingerprint",
        "component",
        "id_hash",
    ]
    assert count_value_combinations(deduplicated_df, "doc_id", "text") == Counter(
        [(5, a), (5, b), (None, c), (2, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(documents(spark, [], "fingerprint")).collect() == []
    )
