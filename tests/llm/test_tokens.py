"""Compare token counts and BPE output with reference tokenizer libraries run on unsplit text."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import string
from collections import Counter
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, models

from orderloom.llm import bpe, vocabulary
from orderloom.llm.token_counts import count_tokens
from tests.llm.corpus import count_value_combinations, documents, make_edge_case_rows

JSON_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"  \n\t\r\xa0aaeB'.1é▁Σ",
    "'s",
    "ll",
    "<|endoftext|>",
    "\N{EM SPACE}",
    "the",
]


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def load_reference_encoder(name):
    if name.endswith(".json"):
        return lambda text: library(name).encode(text, add_special_tokens=False).ids
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = vocabulary.BYTE_LEVEL_PATTERN
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.mark.parametrize(
    "name", [*JSON_FILES, "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"]
)
def test_token_counts_match_reference_on_unsplit_text(spark, name):
    rows = [*make_edge_case_rows(), *enumerate(generate_random_texts(900))]
    encode = load_reference_encoder(name)
    expected_counts = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows, "n_tokens"), name, limit=10)
    assert count_value_combinations(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == Counter((*row, row[2] > 10) for row in expected_counts)


def test_splits_texts_into_pieces_at_whitespace():
    texts = pa.array(["one two\nthree   two two ", "", "x"])
    pieces, piece_indices, offsets = vocabulary.split_distinct_pieces(
        texts, vocabulary.ASCII_SPACES
    )
    assert pieces.take(piece_indices).to_pylist() == [
        "one",
        " two",
        "\nthree",
        "   two",
        " two ",
        "x",
    ]
    assert offsets.tolist() == [0, 5, 5, 6]
    assert vocabulary.split_distinct_pieces(texts, b"")[0].to_pylist() == [
        texts[0].as_py(),
        "x",
    ]


@pytest.mark.parametrize("name", JSON_FILES)
def test_encoding_and_decoding_match_reference(spark, name):
    rows = [*make_edge_case_rows(), *enumerate(generate_random_texts(900))]
    encoded_df = bpe.encode(documents(spark, rows, "token_ids"), name)
    actual = Counter(
        (i, tuple(ids), text) for i, ids, text in bpe.decode(encoded_df, name).collect()
    )
    expected = ((i, load_reference_encoder(name)(text or "")) for i, text in rows)
    assert actual == Counter(
        (i, tuple(ids), library(name).decode(ids, False)) for i, ids in expected
    )


@pytest.mark.parametrize("name", JSON_FILES)
def test_encoding_matches_reference_across_unicode_ranges(name):
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 29),
        *range(0xE000, 0x32000, 61),
    ]
    texts = [
        f"a{chr(code_point)}1 {chr(code_point)}{chr(code_point)}."
        for code_point in code_points
    ]
    tokenizer = bpe.BpeTokenizer(vocabulary.read_tokenizer_file(name))
    actual = [
        ids
        for _, batch in tokenizer.encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == list(map(load_reference_encoder(name), texts))


def test_merges_that_enable_higher_priority_merges_apply_sequentially():
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "ab", "aba", "aa", "bb"])
    }
    merges = [("ab", "a"), ("a", "b"), ("a", "a"), ("b", "b")]
    merge_table = bpe.MergeTable(
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
    )
    for bit_pattern in range(2, 256):
        word = f"{bit_pattern:b}"[1:].replace("0", "a").replace("1", "b")
        token_ids, _ = merge_table.apply(
            np.array([vocab[c] for c in word]), np.array([0, len(word)])
        )
        assert token_ids.tolist() == [
            token.id for token in models.BPE(vocab, merges).tokenize(word)
        ]


@pytest.mark.parametrize("name", JSON_FILES)
@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, "aeo", "-=*._", "日本語のテキスト"]
)
def test_encoding_matches_reference_for_very_long_words(name, alphabet):
    rng = random.Random(1)
    texts = [
        "".join(rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(count))
        for run_lengths, count in (([1], 20_000), ([1, 1, 2, 3, 33, 130, 401], 300))
    ]
    tokenizer = bpe.BpeTokenizer(vocabulary.read_tokenizer_file(name))
    actual = [
        ids
        for _, batch in tokenizer.encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == list(map(load_reference_encoder(name), texts))


def test_merge_steps_grow_sublinearly_with_word_length():
    tokenizer = bpe.BpeTokenizer(vocabulary.read_tokenizer_file(bpe.WORD_BPE))
    step_counts = []
    for length in (2_000, 100_000):
        word = "".join(random.Random(0).choices(string.ascii_lowercase, k=length))
        with patch.object(
            tokenizer._merges, "_leftmost", wraps=tokenizer._merges._leftmost
        ) as step_spy:
            list(tokenizer.encode(pa.array([word])))
        step_counts.append(step_spy.call_count)
    assert step_counts[1] < 1.5 * step_counts[0]


def test_decoding_skips_null_and_invalid_token_ids(spark):
    token_ids_df = spark.sql(
        "FROM VALUES (array(64, NULL, -1, 999999, 65)), (NULL) AS t(token_ids)"
    )
    assert set(
        count_value_combinations(
            bpe.decode(token_ids_df, "byte_bpe_50k.json"), "decoded"
        )
    ) == {("ab",), ("",)}


def test_digests_match_sha256_of_token_ids_and_decoded_text(spark, tmp_path):
    rows = [(1, "Hello, World!"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for doc_id, n_tokens, *digests in bpe.document_token_digests(
        spark, str(tmp_path)
    ).collect():
        ids = load_reference_encoder(bpe.WORD_BPE)(dict(rows)[doc_id] or "")
        texts = " ".join(map(str, ids)), library(bpe.WORD_BPE).decode(ids, False)
        assert n_tokens == len(ids)
        assert digests == [hashlib.sha256(text.encode()).hexdigest() for text in texts]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, rows):
    docs_df = documents(spark, rows)
    expected = Counter((doc_id, 0) for doc_id, _ in rows)
    assert (
        count_value_combinations(
            count_tokens(docs_df, JSON_FILES[1]), "doc_id", "n_tokens"
        )
        == expected
    )
    assert (
        count_value_combinations(
            bpe.encode(docs_df, bpe.WORD_BPE), "doc_id", "size(token_ids)"
        )
        == expected
    )
