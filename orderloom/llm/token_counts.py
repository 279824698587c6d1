"""Token counting with each tokenizer's native library, in a single pass without a shuffle.

Texts are split at safe token boundaries and encoded in batches of similar byte size, so one long
text uses no more memory than many short ones. Pieces are deduplicated within each batch before
encoding, and only their token counts are retained.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from orderloom.llm import arrays, vocabulary
from orderloom.llm.runtime import apply_text_udf, read_table, sanitize_text

_TEXT_BATCH_BYTES = 2**25
_ENCODER_BATCH_BYTES = 2**14


class _TokenizersCounter:
    def __init__(self, content: bytes):
        self.separators = vocabulary.safe_separators(json.loads(content))
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(
            map(len, self._library.encode_batch_fast(pieces, add_special_tokens=False))
        )

    opening_lengths = lengths


class _TiktokenCounter:
    separators = vocabulary.ASCII_SPACES

    def __init__(self, content: bytes):
        entries = map(bytes.split, content.splitlines())
        self._library = tiktoken.Encoding(
            "ranks",
            pat_str=vocabulary.BYTE_LEVEL_PATTERN,
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in entries
            },
            special_tokens={},
        )

    def lengths(self, pieces: list[str]) -> list[int]:
        return [len(self._library.encode_ordinary(piece)) for piece in pieces]

    opening_lengths = lengths


class _SentencePieceCounter:
    """SentencePiece token counter. The library's dummy prefix replaces the space at each split."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        tokens = self._library.id_to_piece(list(range(len(self._library))))
        has_multiword_tokens = any("▁" in token.lstrip("▁") for token in tokens)
        self.separators = (
            b" "
            if self._library.normalize("a") == "▁a" and not has_multiword_tokens
            else b""
        )

    def opening_lengths(self, pieces: list[str]) -> list[int]:
        return list(map(len, self._library.encode(pieces, num_threads=1)))

    def lengths(self, pieces: list[str]) -> list[int]:
        return self.opening_lengths([piece[1:] for piece in pieces])


_COUNTERS = {
    ".json": _TokenizersCounter,
    ".tiktoken": _TiktokenCounter,
    ".model": _SentencePieceCounter,
}


@lru_cache(maxsize=2)
def _load_counter(suffix: str, content: bytes):
    return _COUNTERS[suffix](content)


def _count_batch_tokens(texts: pa.Array, suffix: str, content: bytes) -> pa.Array:
    counter = _load_counter(suffix, content)
    pieces, piece_ids, offsets = vocabulary.split_distinct_pieces(
        texts, counter.separators
    )
    is_first = np.zeros(len(piece_ids), bool)
    is_first[offsets[offsets < len(piece_ids)]] = True
    counts = np.zeros(len(piece_ids), np.int32)
    for mask, count_fn in (
        (is_first, counter.opening_lengths),
        (~is_first, counter.lengths),
    ):
        is_selected = np.zeros(len(pieces), bool)
        is_selected[piece_ids[mask]] = True
        selected, lengths = pieces.filter(is_selected), np.zeros(len(pieces), np.int32)
        slices = arrays.batch_slices(
            arrays.byte_view(selected)[1], _ENCODER_BATCH_BYTES
        )
        lengths[is_selected] = [
            n for rows in slices for n in count_fn(selected[rows].to_pylist())
        ]
        counts[mask] = lengths[piece_ids[mask]]
    return pa.array(arrays.segment_sums(counts, offsets))


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns computed from the full ``text``.

    ``tokenizer`` names a ``.json``, ``.model`` or ``.tiktoken`` file. No BOS or EOS token is added,
    truncation and padding are disabled, and special tokens in the text get the library's default
    handling. Texts are split only at whitespace, and not at all if the tokenizer's safe boundaries
    are unknown.

    Null text is treated as empty. Rows are counted independently and duplicates are preserved.
    Existing columns with any of the three output names are overwritten; all others pass through.
    """
    suffix = PurePath(tokenizer).suffix
    if suffix not in _COUNTERS:
        raise ValueError(f"A tokenizer file must end in one of {', '.join(_COUNTERS)}")
    content = vocabulary.read_tokenizer_file(tokenizer, tokenizer_dir)
    broadcast_content = documents.sparkSession.sparkContext.broadcast(content)
    n_tokens = apply_text_udf(
        lambda texts: _count_batch_tokens(texts, suffix, broadcast_content.value),
        "long",
        batch_bytes=_TEXT_BATCH_BYTES,
    )
    size_columns = {
        "n_bytes": octet_length(sanitize_text()).cast("long"),
        "n_tokens": n_tokens,
    }
    return documents.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents with more than 512."""
    documents = read_table(spark, location, "documents", "doc_id", "text")
    return count_tokens(documents, "byte_bpe_50k.json").drop("text")
