from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.language import (
    document_languages,
    identify_language,
    train_language_model,
)
from orderloom.llm.runtime import read_table
from tests.llm.corpus import (
    count_value_combinations,
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ren tus va".split(),
    "bb": "ka lo mu rin tas vé".split(),
    "cc": "да не ко ли ст".split(),
}
TRAINING_ROWS = [
    (generate_text(seed, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(8)
]


def reference_ppm_bits(training_texts, text, order):
    """Return the code length in bits under PPM method C, using explicit exclusion sets."""

    def iter_contexts_and_symbols(sample):
        padded = b"\xff" * order + sample.encode()
        for pos in range(order, len(padded)):
            yield [padded[pos - size : pos] for size in range(order, -1, -1)], padded[
                pos
            ]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, symbol in (
        pair for sample in training_texts for pair in iter_contexts_and_symbols(sample)
    ):
        for context in contexts:
            context_counts[context][symbol] += 1
    for contexts, symbol in iter_contexts_and_symbols(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for candidate, n in counts.items() if candidate not in excluded
            ) + len(counts)
            bits -= math.log2((counts[symbol] or len(counts)) / total)
            if symbol in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_dataframe(spark, [*TRAINING_ROWS, (None, "dd"), ("x", None)], SCHEMA)
    )


@pytest.fixture(scope="module")
def split_model(spark):
    return train_language_model(
        create_dataframe(spark, TRAINING_ROWS, SCHEMA), max_grams=150
    )


def test_code_lengths_match_reference_ppm(model):
    texts = [
        "",
        "k",
        "ka",
        "unseen ☃ bytes",
        *(generate_text(50, 40, syllables) for syllables in SYLLABLES.values()),
    ]
    assert list(model.trees) == list(SYLLABLES)
    for lang, bits in zip(model.trees, model.code_lengths(pa.array(texts))):
        training_texts = [text for text, label in TRAINING_ROWS if label == lang]
        assert bits == pytest.approx(
            [reference_ppm_bits(training_texts, text, model.order) for text in texts]
        )


def test_code_length_covers_text_spanning_multiple_chunks(model):
    bits_once, bits_twice, bits_many = model.code_lengths(
        pa.array(["kalo mi " * n for n in (1, 2, 300_000)])
    )[0]
    assert bits_many == pytest.approx(
        bits_once + 299_999 * (bits_twice - bits_once), rel=1e-9
    )


def test_broadcast_model_is_size_bounded_and_normalized(split_model):
    assert 0 < sum(map(len, split_model.trees.values())) <= 150
    for context in (b"kalo", b"zzzz", b"\xff\xff\xff\xff"):
        ngrams = np.arange(256) << 32 | int.from_bytes(context, "little")
        for tree in split_model.trees.values():
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_split_model_matches_fully_broadcast_model(spark, model, split_model):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            generate_text(50, 40, syllables) for syllables in SYLLABLES.values()
        ),
        (7, "ka lo"),
    ]
    docs_df = documents(spark, rows, "digest", "key", "lang", "bits")
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    expected, actual = (
        identify_language(docs_df, lang_model).toArrow().sort_by(sort_keys)
        for lang_model in (model, split_model)
    )
    metric_columns = ["score", "bits_per_byte"]
    assert model.rare is None and split_model.rare is not None
    assert (
        actual.drop_columns(metric_columns).to_pylist()
        == expected.drop_columns(metric_columns).to_pylist()
    )
    for column in metric_columns:
        assert actual[column].to_pylist() == pytest.approx(
            expected[column].to_pylist(), abs=1e-8
        )


def test_edge_case_rows_get_valid_predictions(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 34 = ?")]
    predictions_df = identify_language(
        documents(spark, rows, "score", "lang_pred"), model
    )
    no_letter_flags = [(i, not any(map(str.isalpha, text or ""))) for i, text in rows]
    actual = count_value_combinations(
        predictions_df,
        "doc_id",
        "lang_pred = 'und'",
        "score = 0",
        "score BETWEEN 0 AND 1",
    )
    assert actual == Counter(
        (i, has_no_letters, has_no_letters, True)
        for i, has_no_letters in no_letter_flags
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        create_dataframe(spark, [("same", "b"), ("same", "a")], SCHEMA)
    )
    predictions_df = identify_language(documents(spark, [(1, "some")]), tied_model)
    assert list(count_value_combinations(predictions_df, "lang_pred", "score")) == [
        ("a", 0.5)
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(create_dataframe(spark, [], SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    true_labels = dict(
        read_table(spark, sample_tables, "documents", "doc_id", "lang").collect()
    )
    rows = document_languages(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
