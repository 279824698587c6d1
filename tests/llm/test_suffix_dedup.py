from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.suffix_dedup import document_repeats, mark_repeats, remove_repeats
from orderloom.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm.corpus import (
    count_value_combinations,
    documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_deduplicate(rows, min_length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    windows = [
        [
            text[start : start + min_length]
            for start in range(len(text) - min_length + 1)
        ]
        for text in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, encoded_texts, windows):
        removal_mask = bytearray(len(text))
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            removal_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def marked(docs_df, *args):
    marked_df = mark_repeats(docs_df, *args).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    return Counter(
        (i, tuple(map(tuple, spans)), bytes(kept_bytes))
        for i, spans, kept_bytes in marked_df.collect()
    )


@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["good hash", "colliding hash"])
def test_suffix_sort_is_exact_regardless_of_hash_collisions(base):
    text = bytes(random.Random(0).choices(b"ab", k=400))
    starts = np.arange(400)
    group_offsets = np.array([0, 1, 38, 400])
    lengths = np.minimum(400 - starts, 12)
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, lengths, group_offsets, base
    )
    for group_start, group_end in zip(group_offsets, group_offsets[1:]):
        suffixes = [
            text[start : start + 12] for start in suffix_array[group_start:group_end]
        ]
        assert sorted(suffix_array[group_start:group_end]) == list(
            range(group_start, group_end)
        )
        assert suffixes == sorted(suffixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
        ]
        assert lcp[group_start:group_end].tolist() == [-1, *expected_lcp]


def test_repeats_match_brute_force(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        (1, f"A{passage[:200]}A {passage[300:499]}A"),
        (2, f"B{passage[:200]}B{passage[300:499]}B"),
        (3, f"{generate_text(3, 50)} and again {generate_text(3, 50)} the end"),
        (4, "b" * 200),
        (5, "c" * 201),
        (6, f"start {'The ' * 300}middle {'of it ' * 100} end"),
        (7, generate_text(900, 75_000)[60_000:70_000]),
        (8, f"é{passage[600:900]}ä"),
        (9, f"©{passage[600:900]}ö"),
    ]
    docs_df = documents(
        spark, rows, "key", "id_hash", "bytes", "kept_bytes", "stretches"
    )
    assert marked(docs_df) == Counter(brute_force_deduplicate(rows, 200))


@pytest.mark.parametrize(("length", "max_group"), [(13, 1024), (16, 6), (1, 64)])
def test_dense_repeats_match_brute_force_across_group_sizes(spark, length, max_group):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(70)]
    rows += [(100, "z"), (101, "abc" * 30)]
    assert marked(documents(spark, rows), length, max_group) == Counter(
        brute_force_deduplicate(rows, length)
    )


def test_shared_boilerplate_line_does_not_mask_longer_repeats(spark):
    shared_line = generate_text(0, 40)[:150]
    rows = [
        (
            i,
            f"{generate_text(i % 50 + 1, 20)}|{shared_line}|{generate_text(i + 100, 20)}",
        )
        for i in range(60)
    ]
    expected = Counter(brute_force_deduplicate(rows, 200))
    assert sum(bool(spans) for _, spans, _ in expected) == 20
    assert marked(documents(spark, rows), 200, 8) == expected


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    shared_text = generate_text(1, 60)
    rows = [
        (1, f"xé{shared_text}äy"),
        (2, f"©{shared_text}ö "),
        (3, None),
        (4, ""),
        (5, "untouched"),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows, "kept_text"))
    assert deduplicated_df.columns == ["doc_id", "text", "kept_text"]
    assert set(count_value_combinations(deduplicated_df, "doc_id", "text")) == {
        (1, "xy"),
        (3, None),
        (4, ""),
        (5, "untouched"),
    }


def test_report_counts_bytes_and_spans(spark, tmp_path):
    rows = [(1, f"é{'a' * 300}-{'b' * 201}"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert set(
        count_value_combinations(document_repeats(spark, str(tmp_path)), "*")
    ) == {
        (1, 504, 501, 2, hashlib.sha256("é-".encode()).hexdigest()),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest()),
    }


def test_empty_input_returns_no_rows(spark):
    assert not marked(documents(spark, []))
