"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

Each task flattens the symbols of many words into one array and merges them iteratively. In each
iteration every word merges its lowest-ranked pair, with ranks found by binary search over the
sorted pair keys. Very long words also merge pairs of locally minimal rank, so the iteration count
does not grow with word length. Words are encoded once per batch, and no shuffle is needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.llm import arrays, vocabulary
from orderloom.llm.runtime import (
    apply_arrow_udf,
    map_batches,
    read_table,
    sanitize_text,
)

WORD_BPE = "word_bpe_49k.json"

_TEXT_BATCH_BYTES = 2**25
_OUTPUT_BATCH_PIECES = 2**16
_NO_MERGE = np.iinfo(np.int32).max
# Lower code points cover Latin, Greek and Cyrillic, which are stable in current Unicode versions.
_STABLE_CHAR_LIMIT = chr(0x0530)
# No normalizer changes this noncharacter, so it can delimit pieces that are normalized together.
_SENTINEL_CHAR = chr(0xFFFF)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next one from U+0100."""
    substitutes = iter(range(256, 512))
    printable = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return [
        chr(byte if is_printable else next(substitutes))
        for byte, is_printable in enumerate(printable)
    ]


class MergeTable:
    """BPE merge rules, built from rank-ordered rows of (left id, right id, merged id)."""

    def __init__(self, rules: np.ndarray):
        left, right, self._merged = rules.astype(np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        rank_by_token = np.full(rules.max(initial=0) + 1, -1)
        rank_by_token[self._merged] = ranks = np.arange(len(keys))
        # If no merge enables a lower-ranked one, all of a word's best pairs can merge at once.
        self._joins_all = bool(
            np.all(np.maximum(rank_by_token[left], rank_by_token[right]) < ranks)
        )
        lengths = [1] * len(rank_by_token)
        for left_id, right_id, merged_id in rules.reshape(-1, 3).tolist():
            lengths[merged_id] = lengths[left_id] + lengths[right_id]
        self._longest_token = max(lengths)

    def _rank_pairs(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions].astype(np.int64) << 32 | symbols[positions + 1]
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to non-empty words until no rule matches. Return tokens and new offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, source_positions = symbols.copy(), np.arange(
            len(symbols), dtype=np.int32
        )
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[1:] - 1] = True
        ranks, is_stale = np.full(len(symbols), _NO_MERGE, np.int32), ~is_word_end
        while len(symbols):
            positions = np.flatnonzero(is_stale & ~is_word_end)
            ranks[positions] = self._rank_pairs(symbols, positions)
            word_offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[source_positions[finished]] = symbols[finished]

            is_candidate = (ranks == min_ranks) & is_active
            if (
                self._joins_all
                and np.diff(word_offsets).max() > 3 * self._longest_token
            ):
                is_candidate |= self._unrivalled(ranks)
            positions = self._leftmost(np.flatnonzero(is_candidate), word_offsets)
            symbols[positions], ranks[positions] = (
                self._merged[ranks[positions]],
                _NO_MERGE,
            )
            is_word_end[positions], is_active[positions + 1] = (
                is_word_end[positions + 1],
                False,
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions] = True
            remaining = np.flatnonzero(is_active)
            symbols, source_positions, is_word_end, ranks, is_merged = (
                values[remaining]
                for values in (symbols, source_positions, is_word_end, ranks, is_merged)
            )
            is_stale = is_merged | np.roll(is_merged, -1)
        token_positions = np.flatnonzero(tokens >= 0)
        return tokens[token_positions], np.searchsorted(token_positions, offsets)

    def _unrivalled(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs guaranteed to merge regardless of the rest of their word.

        Only a token built from a lower-ranked pair could consume one of their symbols first, and
        no such pair is within the maximum token length. Runs of equal pairs merge from the left.
        """
        block_size = self._longest_token
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)),
            1,
            mode="edge",
        )
        local_mins = np.minimum.reduce(
            [block_mins[:-2], block_mins[1:-1], block_mins[2:]]
        )
        is_local_min = (ranks == np.repeat(local_mins, block_size)[: len(ranks)]) & (
            ranks != _NO_MERGE
        )
        positions = np.flatnonzero(is_local_min)
        run_offsets = arrays.run_offsets(positions - np.arange(len(positions)))
        run_starts = np.repeat(positions[run_offsets[:-1]], np.diff(run_offsets))
        is_local_min[positions] = ranks[run_starts - 1] != ranks[run_starts]
        return is_local_min

    def _leftmost(self, positions: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Select the pairs to merge in this iteration, resolving overlaps ("aaa") leftmost first."""
        if not self._joins_all:
            return positions[
                arrays.run_offsets(np.searchsorted(word_offsets, positions, "right"))[
                    :-1
                ]
            ]
        run_offsets = arrays.run_offsets(positions - np.arange(len(positions)))
        return positions[arrays.concat_ranges(0, np.diff(run_offsets)) % 2 == 0]


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json``.

    The ``tokenizers`` library is used only for its Unicode tables, which differ from Python's:
    it normalizes text and pre-tokenizes scripts that still change between Unicode versions.
    """

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        decoder = config["decoder"] or {}
        self._separators = vocabulary.safe_separators(config)
        self._decodes_bytes = decoder.get("type") == "ByteLevel"
        if (
            model["type"] != "BPE"
            or not self._separators
            or (decoder and not self._decodes_bytes)
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
        ):
            raise ValueError(
                "Only plain byte-level BPE, with or without word ends, is supported"
            )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], int)
        )
        self._inner_ids, self._final_ids = (
            np.array([vocab[char + suffix] for char in byte_chars], np.int32)
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = regex.compile(r"(\L<names>)", names=list(self._special_ids))
        self._word = regex.compile(vocabulary.split_pattern(config))
        minimal_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(minimal_config))
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

        self._spellings = self._spell(vocab, byte_chars)

    def _spell(self, vocab: dict[str, int], byte_chars: list[str]) -> pa.Array:
        """Build the lookup table from token id to decoded bytes."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        decoded_by_id = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if self._decodes_bytes
                else token
            )
            for token, token_id in vocab.items()
        }
        decoded_by_id |= {
            token_id: token for token, token_id in self._special_ids.items()
        }
        return pa.array(
            map(decoded_by_id.get, range(max(decoded_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode the texts, yielding the row slice and token ids of each output batch."""
        pieces, piece_indices, offsets = vocabulary.split_distinct_pieces(
            texts, self._separators
        )
        piece_batches = arrays.batch_slices(
            arrays.byte_view(pieces)[1], arrays.BATCH_BYTES
        )
        encoded = pa.chunked_array(
            [self._encode_pieces(pieces[rows].to_pylist()) for rows in piece_batches],
            pa.list_(pa.int32()),
        ).combine_chunks()
        for rows in arrays.batch_slices(offsets, _OUTPUT_BATCH_PIECES):
            batch_offsets = offsets[rows.start : rows.stop + 1]
            batch_tokens = encoded.take(
                piece_indices[batch_offsets[0] : batch_offsets[-1]]
            )
            yield rows, arrays.to_list_array(
                batch_tokens.values,
                batch_tokens.offsets.to_numpy()[batch_offsets - batch_offsets[0]],
            )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Map special tokens directly to their ids and encode the text segments around them."""
        joined = "".join(pieces)
        if not any(token in joined for token in self._special_ids):
            return self._encode_stretches(pieces)
        splits = list(map(self._special.split, pieces))
        segments = [segment for split in splits for segment in split[::2]]
        encoded = iter(self._encode_stretches(segments).to_pylist())
        ids = []
        for split in splits:
            ids.append(next(encoded))
            for token in split[1::2]:
                ids[-1] += [self._special_ids[token], *next(encoded)]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_stretches(self, segments: list[str]) -> pa.ListArray:
        words = list(map(self._words, self._normalized(segments)))
        data, offsets = arrays.byte_view(
            pa.array(list(chain.from_iterable(words)), pa.string())
        )
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        return arrays.to_list_array(
            tokens, offsets[arrays.lengths_to_offsets(list(map(len, words)))]
        )

    def _normalized(self, segments: list[str]) -> list[str]:
        if self._normalizer is None:
            return segments
        normalized = self._normalizer.normalize_str(
            _SENTINEL_CHAR.join(segments)
        ).split(_SENTINEL_CHAR)
        if len(normalized) == len(segments):
            return normalized
        return list(map(self._normalizer.normalize_str, segments))

    def _words(self, segment: str) -> list[str]:
        if segment.isascii() or max(segment) < _STABLE_CHAR_LIMIT:
            return self._word.findall(segment)
        return [
            segment[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(segment)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_bytes = self._spellings.take(flat_ids[is_known]).fill_null(b"")
        tokens = arrays.to_list_array(
            token_bytes,
            arrays.lengths_to_offsets(arrays.segment_sums(is_known, offsets)),
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=2)
def _load_tokenizer(content: bytes) -> BpeTokenizer:
    return BpeTokenizer(content)


def _broadcast_tokenizer(
    df: DataFrame, tokenizer: str, tokenizer_dir: str | None
) -> Broadcast:
    """Validate a tokenizer file on the driver, then broadcast its contents."""
    content = vocabulary.read_tokenizer_file(tokenizer, tokenizer_dir)
    _load_tokenizer(content)
    return df.sparkSession.sparkContext.broadcast(content)


def encode(
    documents_df: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of each full ``text``, without adding special tokens.

    With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass. Null text is
    treated as empty and produces no ids. Rows are encoded independently, so null document ids and
    duplicate rows are preserved. Other columns are ignored.
    """
    tokenizer_broadcast = _broadcast_tokenizer(documents_df, tokenizer, tokenizer_dir)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bpe_tokenizer = _load_tokenizer(tokenizer_broadcast.value)
        for chunk in arrays.batch_slices(
            arrays.byte_view(batch["text"])[1], _TEXT_BATCH_BYTES
        ):
            for rows, ids in bpe_tokenizer.encode(batch["text"][chunk]):
                columns = {"doc_id": batch["doc_id"][chunk][rows], "token_ids": ids}
                if round_trip:
                    columns["decoded"] = bpe_tokenizer.decode(ids)
                yield pa.record_batch(columns)

    texts_df = documents_df.select(col("doc_id").cast("long"), sanitize_text()).toDF(
        "doc_id", "text"
    )
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(texts_df, encode_batch, schema)


def decode(
    encoded_df: DataFrame, tokenizer: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``token_ids``, keeping special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. A null list decodes to an empty
    string, and null or out-of-vocabulary ids are skipped.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df, tokenizer, tokenizer_dir)
    decoded_text = apply_arrow_udf(
        lambda ids: _load_tokenizer(tokenizer_broadcast.value).decode(ids),
        "string",
        col("token_ids"),
    )
    return encoded_df.withColumn("decoded", decoded_text)


def document_token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document and return SHA-256 digests of both results for comparison."""
    documents_df = read_table(spark, location, "documents", "doc_id", "text")
    return encode(documents_df, WORD_BPE, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
