from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from orderloom.llm.decontamination import (
    BitPrefixSums,
    HammingIndex,
    SearchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpus import (
    count_value_combinations,
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(500 + item_id, size)
    for item_id, size in enumerate((5, 14, 33, 60, 90, 400))
}


def benchmark(spark, items):
    return create_dataframe(spark, items, "item_id long, text string")


def found(docs_df, items_df, config=SearchConfig()):
    matches_df = find_benchmark_items(docs_df, items_df, config).selectExpr(
        "doc_id", "inline(matches)"
    )
    return {
        (m.doc_id, m.item_id): (m.similarity, m.first_word)
        for m in matches_df.collect()
    }


def shingles(words):
    return Counter(tuple(words[start : start + 5]) for start in range(len(words) - 4))


def max_window_similarity(text, item):
    words = text.split()
    size = len(item.split())
    item_shingles = shingles(item.split())
    windows = (shingles(words[start : start + size]) for start in range(len(words)))
    return max(
        (item_shingles & window).total() / (item_shingles | window).total()
        for window in windows
    )


@pytest.mark.parametrize("size", [1, 8, 255, 300])
def test_sliding_fingerprints_match_bitwise_majority_vote(size):
    features = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = np.array(
        [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(701 - size)
        ]
    )
    fingerprints = BitPrefixSums(features, size).fingerprints(size, 700)
    assert fingerprints.tobytes() == np.packbits(majority_bits).tobytes()


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((5000, 64)) < radius / 64).view(np.uint64)
    queries = rng.choice(entries, 5000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert set(zip(*HammingIndex(entries, radius).near(queries))) == set(zip(*expected))


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(size_tolerance=0, block_words=700)]
)
def test_finds_verbatim_items_at_any_offset(spark, search):
    rows = [
        (n, f"{generate_text(n, 10 * n)} {item} {generate_text(20 + n, 30)}")
        for n, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (10, f"{generate_text(10, 60_000)}\n{BENCHMARK_ITEMS[2]}"),
        (11, "“" + BENCHMARK_ITEMS[3].upper().replace(" ", ",\xa0") + "”"),
        (12, f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"),
        (13, BENCHMARK_ITEMS[4][:300]),
        (14, BENCHMARK_ITEMS[4][300:]),
        (None, BENCHMARK_ITEMS[1]),
        (15, generate_text(7, 40)),
    ]
    items = [
        *BENCHMARK_ITEMS.items(),
        (1, BENCHMARK_ITEMS[1]),
        (7, None),
        (8, ""),
        (9, "one"),
        (None, generate_text(7, 40)),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(), "matches").coalesce(1)
    assert found(docs_df, benchmark(spark, items), search) == {
        **{(item_id, item_id): (1.0, 10 * item_id) for item_id in BENCHMARK_ITEMS},
        (10, 2): (1.0, 60_000),
        (11, 3): (1.0, 0),
        (12, 1): (1.0, 0),
        (12, 2): (1.0, 14),
        (None, 1): (1.0, 0),
        (15, None): (1.0, 0),
    }


def test_fuzzy_matching_agrees_with_brute_force(spark):
    items = {
        item_id: generate_text(600 + item_id, 40 + item_id) for item_id in range(120)
    }
    rows = []
    for i, item in items.items():
        words = item.split()
        for edit in range(1 + i % 3):
            words[(i * 7 + edit * 19) % len(words)] = "changed"
        rows.append(
            (
                i,
                f"{generate_text(i, 50)} {' '.join(words)} {generate_text(200 + i, 50)}",
            )
        )
    expected = {i: max_window_similarity(text, items[i]) for i, text in rows}
    matches = found(documents(spark, rows), benchmark(spark, items.items()))
    for (doc_id, item_id), (similarity, _) in matches.items():
        assert doc_id == item_id
        assert 0.8 <= similarity == pytest.approx(expected[doc_id])
    assert (
        len(matches)
        >= 0.95 * sum(similarity >= 0.8 for similarity in expected.values())
        > 50
    )


def test_shared_prompt_alone_does_not_match(spark):
    prompt = generate_text(1, 200)
    items_df = benchmark(
        spark, [(n, f"{prompt} {generate_text(10 + n, 12)}") for n in range(20)]
    )
    rows = [
        (1, f"{prompt} {generate_text(99, 12)}"),
        (2, f"{prompt} {generate_text(13, 12)}"),
    ]
    assert found(documents(spark, rows), items_df) == {(2, 3): (1.0, 0)}


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(2, None), (3, "twice"), (3, "twice")]
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[2]), *clean_rows], "matches")
    decontaminated_df = drop_contaminated(
        docs_df, benchmark(spark, BENCHMARK_ITEMS.items())
    )
    assert count_value_combinations(decontaminated_df, "*") == Counter(
        (*row, "clash") for row in clean_rows
    )


def test_empty_inputs_return_no_matches(spark):
    assert not found(documents(spark, [(1, BENCHMARK_ITEMS[2])]), benchmark(spark, []))
    assert not found(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items()))
