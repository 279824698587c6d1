from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.logistic import CsrMatrix, fit_calibrated, sigmoid
from orderloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from orderloom.llm.runtime import read_table
from tests.llm.corpus import (
    SYLLABLES,
    count_value_combinations,
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def sample(seed):
    """Return (text, quality label), applying one of three synthetic corruptions for every fourth seed."""
    text = generate_text(seed, 25 + seed % 200)
    corrupted_texts = (
        text.upper(),
        text.replace(" ", " >> "),
        text.replace(" ", f" {seed} "),
    )
    return (text, 1) if seed % 4 else (corrupted_texts[seed % 3], 0)


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(
        spark,
        [(seed, sample(seed)[0]) for seed in range(240)] + make_edge_case_rows(),
        "turn",
    )
    labels = [(seed, sample(seed)[1]) for seed in range(240)]
    labels += [(None, 1), (5, None), (4, 1), (1000, 1), (2001, 1), (7777, 0)]
    return train_quality_model(train_df, create_dataframe(spark, labels, LABEL_SCHEMA))


def test_base_statistics_match_brute_force(spark, model):
    eight_words = "a b c d e f g h"
    rows = [
        *make_edge_case_rows(),
        (1, f"{eight_words} x {eight_words}\n{generate_text(1, 40)}"),
        (2, eight_words),
        (3, eight_words),
        (4, "same\nsame\n \n \nsame\r\n#*$%&|<>!"),
        (5, "w " * 9 + generate_text(2, 21)),
        (6, "w " * 9 + generate_text(2, 20)),
        (7, generate_text(3, 19)),
        (8, generate_text(3, 20)),
        (9, " ".join("x" * 40 + str(i % 9) for i in range(30))),
    ]
    scored_df = score_quality(documents(spark, rows, "n_words", "kept"), model)
    assert count_value_combinations(scored_df, "doc_id", *BASE_COLUMNS) == Counter(
        (i, *compute_base_statistics(text)) for i, text in rows
    )
    assert scored_df.where("base_failed AND kept").isEmpty()


def test_classifies_held_out_texts_correctly(spark, model):
    test_df = documents(
        spark, [(seed, sample(seed)[0]) for seed in range(300, 500)], "kept"
    )
    filtered_df = drop_low_quality(test_df, model)
    assert count_value_combinations(filtered_df, "doc_id", "kept") == Counter(
        (seed, "clash") for seed in range(300, 500) if seed % 4
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    text_with_corrupted_tail = (
        generate_text(1, 3_000) + generate_text(2, 90_000).upper()
    )
    rows = [
        (1, generate_text(5, 40)),
        (2, text_with_corrupted_tail),
        (3, "!" * 50),
        (4, generate_text(5, 40)),
    ]
    scored_df = score_quality(documents(spark, rows).coalesce(1), model)
    probabilities = dict(
        count_value_combinations(scored_df, "doc_id", "quality_probability").keys()
    )
    assert probabilities[1] == pytest.approx(probabilities[4], abs=1e-12)
    assert probabilities[2] < 0.5 < probabilities[1]


def test_detects_word_repetition_in_unseen_vocabulary(spark):
    def make_text(seed, syllables):
        words = generate_text(seed, 40, syllables).split()
        return " ".join(word for word in words for _ in range(1 if seed % 2 else 2))

    train_df = documents(
        spark, [(seed, make_text(seed, SYLLABLES)) for seed in range(60)]
    )
    model = train_quality_model(
        train_df,
        create_dataframe(spark, [(seed, seed % 2) for seed in range(60)], LABEL_SCHEMA),
    )
    test_df = documents(
        spark, [(seed, make_text(seed, list("wxyzfgj"))) for seed in range(10)]
    )
    assert sorted(
        count_value_combinations(drop_low_quality(test_df, model), "doc_id")
    ) == [(1,), (3,), (5,), (7,), (9,)]


def test_drops_toxic_texts_despite_high_quality(spark):
    # Two synthetic words stand in for toxic terms.
    rows = [
        (n, f"{generate_text(n, 60)} {('zyx', 'wyg', '', '', '')[n % 5]}")
        for n in range(200)
    ]
    labels = [(n, 1, int(n % 5 < 2) if n > 9 else None) for n in range(150)] + [
        (10, 1, 0)
    ]
    labels = create_dataframe(spark, labels, f"{LABEL_SCHEMA}, toxic long")
    model = train_quality_model(documents(spark, rows, "is_toxic"), labels)
    test_df = documents(spark, [*rows[150:], (0, None)], "is_toxic")
    assert count_value_combinations(
        score_quality(test_df, model), "kept", "is_toxic"
    ) == {
        (True, True): 20,
        (True, False): 30,
        (False, False): 1,
    }
    assert set(
        count_value_combinations(drop_low_quality(test_df, model), "doc_id % 5")
    ) == {(2,), (3,), (4,)}
    assert drop_low_quality(test_df, model, keep_toxic=True).count() == 50


def test_detects_toxic_terms_across_case_suffix_and_punctuation_variants(spark):
    # "zyxwy" with any suffix is a synthetic toxic term. No row has a quality label.
    toxic_terms = [f" zyxwy{suffix}" for suffix in ("a", "en", "os")] + [""] * 6
    train_df = documents(
        spark, [(n, generate_text(n, 60) + toxic_terms[n % 9]) for n in range(180)]
    )
    labels = [(n, None, int(n % 9 < 3)) for n in range(180)]
    model = train_quality_model(
        train_df, create_dataframe(spark, labels, f"{LABEL_SCHEMA}, toxic long")
    )
    test_terms = ["ZYXWYA!", "«Zyxwyen»", "zyxwyling", "ｚｙｘｗｙｏｓ", "zyg", "«Ka»!"]
    test_df = documents(
        spark,
        [
            (n, f"{generate_text(300 + n, 40)} {term}")
            for n, term in enumerate(test_terms)
        ],
    )
    assert set(
        count_value_combinations(drop_low_quality(test_df, model), "doc_id")
    ) == {(4,), (5,)}


def test_predicts_quality_and_toxicity_for_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    scored_df = score_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
    )
    predictions = scored_df.where("NOT base_failed").drop("text").toArrow().to_pandas()
    assert (predictions.kept == predictions.quality).mean() > 0.98
    assert predictions.is_toxic[predictions.toxic == 1].mean() > 0.95
    assert predictions.is_toxic[predictions.toxic == 0].mean() < 0.005


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    column_indices = np.column_stack(
        (rng.integers(0, 2, 6000), rng.integers(2, 3000, (6000, 5)))
    )
    labels = rng.random(6000) < np.array([0.2, 0.9])[column_indices[:, 0]]
    features = CsrMatrix(
        np.arange(6001) * 6, column_indices.ravel(), np.ones(36000, np.float32), 3000
    )
    train_mask = np.arange(6000) < 3000
    weights, bias = fit_calibrated(
        features.where(train_mask), labels[train_mask], ridge=1.0
    )
    probabilities = sigmoid(features.where(~train_mask).times(weights) + bias)
    for bin_mask in (probabilities < 0.5, probabilities >= 0.5):
        assert probabilities[bin_mask].mean() == pytest.approx(
            labels[~train_mask][bin_mask].mean(), abs=0.04
        )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_falls_back_to_base_rules_without_labels_for_both_classes(spark, labels):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 50)), (2, generate_text(2, 50).upper()), (3, "short")],
    )
    fallback_model = train_quality_model(
        docs_df, create_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert set(
        count_value_combinations(drop_low_quality(docs_df, fallback_model), "doc_id")
    ) == {(1,), (2,)}


def test_filtering_scores_each_text_once_without_shuffle(spark, model, capsys):
    drop_low_quality(spark.range(3).selectExpr("string(id) AS text"), model).explain()
    plan = capsys.readouterr().out
    assert plan.count("apply(") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
