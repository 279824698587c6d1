"""Detect exact and near-duplicate copies of benchmark items in training documents.

A window of roughly an item's size slides over each text, and per-bit prefix sums give the SimHash
at each position. Fingerprints are split into four blocks. If two are within the Hamming radius, at
least one block is within a quarter of that radius, so index lookups find every candidate window.
Candidates are verified with the exact weighted Jaccard similarity of their word shingles. The
benchmark is broadcast so that the corpus can be scanned in place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.llm import arrays
from orderloom.llm.hamming import flips
from orderloom.llm.runtime import (
    apply_text_udf,
    read_table,
    temp_column_name,
    checkpoint_stage,
)
from orderloom.llm.words import TokenizedTexts, shingle_hashes

# Fingerprints use word bigrams because an edit changes fewer bigrams than longer shingles.
_FEATURE_WORDS = 2
_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOW_BATCH_SIZE = 2**12
# Lookup table overhead per item, measured in words of text.
_ITEM_OVERHEAD = 100

_MATCHES_SCHEMA = "array<struct<similarity: double, item_id: long, first_word: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {"similarity": pa.float64(), "item_id": pa.int64(), "first_word": pa.int64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and candidate search settings.

    Items whose sizes differ by up to ``size_tolerance`` share a window size; 0 uses exact sizes.
    A benchmark larger than ``block_words`` words is split into blocks, with one scan per block.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    size_tolerance: float = 0.125
    block_words: int = 2_000_000

    def window_size(self, num_features: int) -> int:
        """Round ``num_features`` down to the nearest geometrically spaced window size."""
        size = 1
        while (
            next_size := max(size + 1, math.ceil(size * (1 + self.size_tolerance)))
        ) <= num_features:
            size = next_size
        return size


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of the normalized, case-folded alphanumeric words."""
    words = TokenizedTexts.folded(texts)
    return words.hashes(), words.offsets


class BitPrefixSums:
    """Per-bit prefix sums of feature hashes, for windows of up to ``max_size`` features."""

    def __init__(self, features: np.ndarray, max_size: int):
        self._counts = np.zeros((len(features) + 1, 64), np.min_scalar_type(max_size))
        self._counts[1:] = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
        # Sum several counters packed into one uint64. Carries cancel out on subtraction.
        self._packed = self._counts.view(np.uint64)
        np.cumsum(self._packed, axis=0, out=self._packed)

    def fingerprints(self, window_size: int, max_windows: int) -> np.ndarray:
        """Return the SimHash of each of the first ``max_windows`` sliding windows."""
        end_sums = self._packed[window_size : window_size + max_windows]
        bit_counts = (end_sums - self._packed[: len(end_sums)]).view(self._counts.dtype)
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """An index of fingerprints, keyed by all values within a quarter of the radius of each block."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        keys = self._keys(fingerprints)[:, :, None] ^ flips(
            _BLOCK_BITS, radius // _BLOCKS
        )
        self._entries = (np.argsort(keys, axis=None) // keys[0].size).astype(np.int32)
        bucket_sizes = np.bincount(keys.ravel(), minlength=_BLOCKS << _BLOCK_BITS)
        self._is_listed = bucket_sizes > 0
        self._offsets = arrays.lengths_to_offsets(bucket_sizes).astype(np.int32)

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        keys = fingerprints.view(np.uint16).astype(np.intp).reshape(-1, _BLOCKS)
        for block in range(1, _BLOCKS):
            keys[:, block] += block << _BLOCK_BITS
        return keys

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, entry) index pairs within the radius, possibly with duplicates."""
        keys = self._keys(queries).ravel()
        hits = np.flatnonzero(self._is_listed.take(keys))
        bucket_starts = self._offsets[keys[hits]]
        bucket_sizes = self._offsets[keys[hits] + 1] - bucket_starts
        query_indices = np.repeat(hits // _BLOCKS, bucket_sizes)
        entry_indices = self._entries[arrays.concat_ranges(bucket_starts, bucket_sizes)]
        within_radius = (
            np.bitwise_count(queries[query_indices] ^ self._fingerprints[entry_indices])
            <= self._radius
        )
        return query_indices[within_radius], entry_indices[within_radius]


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item. ``sharers`` maps shingles found in multiple items to their item counts."""

    item_id: int | None
    words: np.ndarray
    sharers: dict[int, int]

    def best_window(self, words: np.ndarray, shingle_words: int) -> tuple[float, int]:
        """Return the weighted Jaccard similarity and start of the best item-sized window."""
        unmatched_counts = Counter(
            shingle_hashes(self.words, shingle_words).view(np.int64).tolist()
        )
        window_size = unmatched_counts.total()
        weights = {
            shingle: 1 / self.sharers.get(shingle, 1) for shingle in unmatched_counts
        }
        item_weight = sum(
            weights[shingle] * count for shingle, count in unmatched_counts.items()
        )
        shingles = shingle_hashes(words, shingle_words).view(np.int64).tolist()
        overlap_weight = 0.0
        extra_weight = 0.0
        best = (0.0, 0)
        for end, entering in enumerate(shingles):
            if end >= window_size:
                leaving = shingles[end - window_size]
                unmatched_counts[leaving] += 1
                if unmatched_counts[leaving] > 0:
                    overlap_weight -= weights[leaving]
                else:
                    extra_weight -= weights.get(leaving, item_weight / window_size)
            if unmatched_counts[entering] > 0:
                overlap_weight += weights[entering]
            else:
                extra_weight += weights.get(entering, item_weight / window_size)
            unmatched_counts[entering] -= 1
            if (
                similarity := round(overlap_weight / (item_weight + extra_weight), 9)
            ) > best[0]:
                best = (similarity, max(end - window_size + 1, 0))
        return best


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items matched in a single scan. Each executor builds the index locally."""

    items: list[_BenchmarkItem]
    search: SearchConfig

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Index each item's first and last window by window size, with item indices and offsets."""
        entries_by_size = {}
        for item_index, item in enumerate(self.items):
            features = shingle_hashes(item.words, _FEATURE_WORDS)
            size = self.search.window_size(len(features))
            fingerprints = BitPrefixSums(features, size).fingerprints(
                size, len(features)
            )
            for offset in {0, len(features) - size}:
                entries_by_size.setdefault(size, []).append(
                    (fingerprints[offset], item_index, offset)
                )
        columns_by_size = {
            size: map(np.array, zip(*rows)) for size, rows in entries_by_size.items()
        }
        return {
            size: (
                HammingIndex(fingerprints, self.search.radius),
                item_indices,
                offsets,
            )
            for size, (fingerprints, item_indices, offsets) in columns_by_size.items()
        }

    def _candidates(self, words: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return candidate matches as sorted columns of (text index, item index, start word)."""
        features = shingle_hashes(words, _FEATURE_WORDS)
        max_size = max(self._indexes)
        candidates = [np.zeros((3, 0), np.int64)]
        for batch_start in range(0, len(features), _WINDOW_BATCH_SIZE):
            prefix_sums = BitPrefixSums(
                features[batch_start : batch_start + _WINDOW_BATCH_SIZE + max_size],
                max_size,
            )
            for size, (index, item_indices, offsets) in self._indexes.items():
                windows, entries = index.near(
                    prefix_sums.fingerprints(size, _WINDOW_BATCH_SIZE)
                )
                if len(windows):
                    starts = batch_start + windows
                    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
                    within_text = (
                        starts + size + _FEATURE_WORDS - 1
                        <= text_offsets[text_indices + 1]
                    )
                    candidates.append(
                        np.array(
                            [
                                text_indices,
                                item_indices[entries],
                                starts - offsets[entries],
                            ]
                        )[:, within_text]
                    )
        return np.unique(np.hstack(candidates), axis=1)

    def matches(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _hash_words(texts)
        text_indices, item_indices, starts = self._candidates(words, text_offsets)
        matches = [[] for _ in range(len(texts))]
        group_offsets = arrays.run_offsets(text_indices, item_indices)
        for group_start, group_stop in zip(group_offsets, group_offsets[1:]):
            text_index = text_indices[group_start]
            item = self.items[item_indices[group_start]]
            text_words = words[text_offsets[text_index] : text_offsets[text_index + 1]]
            similarity, start = self._verify(
                item,
                text_words,
                starts[group_start:group_stop] - text_offsets[text_index],
            )
            if similarity >= self.search.min_similarity:
                matches[text_index].append((similarity, item.item_id, start))
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _verify(
        self, item: _BenchmarkItem, words: np.ndarray, starts: np.ndarray
    ) -> tuple[float, int]:
        """Return the similarity and start of the best window near ``starts``, earliest on ties."""
        size, results = len(item.words), []
        for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
            low = max(cluster[0] - size // 4, 0)
            high = cluster[-1] + size + size // 4
            similarity, start = item.best_window(
                words[low:high], self.search.shingle_words
            )
            results.append((similarity, int(low + start)))
        return max(results, key=lambda result: result[0])


def _hash_items(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = _hash_words(texts)
    counts = np.maximum(np.diff(offsets) - shingle_words + 1, 0)
    shingles = shingle_hashes(words, shingle_words)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    return arrays.to_struct_array(
        words=arrays.to_list_array(words.view(np.int64), offsets),
        shingles=arrays.to_list_array(
            shingles.view(np.int64), arrays.lengths_to_offsets(counts)
        ),
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: SearchConfig
) -> Iterator[_BenchmarkBlock]:
    """Yield items in size-limited blocks. Shingle weights are computed over the whole benchmark."""
    hashed = apply_text_udf(
        partial(_hash_items, shingle_words=config.shingle_words),
        "words array<long>, shingles array<long>",
    )
    items_df = benchmark_df.select(col("item_id").cast("long"), hashed.alias("hashed"))
    items_df = checkpoint_stage(items_df.select("item_id", "hashed.*").distinct())
    items_df = items_df.where(
        F.size("words") >= max(config.shingle_words, _FEATURE_WORDS)
    )
    items_df = items_df.withColumn("wording", xxhash64("words"))
    shingles_df = items_df.select(
        "wording", explode("shingles").alias("shingle")
    ).distinct()
    shared_shingles_df = shingles_df.join(
        shingles_df.groupBy("shingle").count().where("count > 1"), "shingle"
    )
    frequency_map = map_from_entries(collect_list(struct("shingle", "count")))
    weighted_df = items_df.join(
        shared_shingles_df.groupBy("wording").agg(frequency_map.alias("sharers")),
        "wording",
        "left",
    )

    block, block_size = [], 0
    for item_id, words, frequencies in weighted_df.select(
        "item_id", "words", "sharers"
    ).toLocalIterator():
        if block and block_size + len(words) > config.block_words:
            yield _BenchmarkBlock(block, config)
            block, block_size = [], 0
        block.append(
            _BenchmarkItem(
                item_id, np.array(words, np.int64).view(np.uint64), frequencies or {}
            )
        )
        block_size += len(words) + _ITEM_OVERHEAD
    if block:
        yield _BenchmarkBlock(block, config)


def _build_match_column(spark: SparkSession, block: _BenchmarkBlock) -> Column:
    block_broadcast = spark.sparkContext.broadcast(block)
    return apply_text_udf(
        lambda texts: block_broadcast.value.matches(texts), _MATCHES_SCHEMA
    )


def find_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    output_col: str = "matches",
) -> DataFrame:
    """Add or replace ``output_col`` with the benchmark items found in each ``text``.

    Each match has a ``similarity``, an ``item_id`` and a ``first_word`` index, and matches are
    sorted by descending similarity. Words are alphanumeric runs, compared ignoring case and
    punctuation. A shingle's weight is its occurrence count divided by the number of distinct item
    texts containing it, so a shared prompt alone does not produce a match.

    Exact copies are always found; edited copies are found if their fingerprint is within the radius.
    Null texts and items shorter than one shingle never match. Items are deduplicated, and null item
    ids are reported as null. Each document row is evaluated independently.
    """
    spark = documents_df.sparkSession
    match_exprs = [
        _build_match_column(spark, block)
        for block in _iter_benchmark_blocks(benchmark_df, config)
    ]
    first_block_matches = (
        match_exprs[0] if match_exprs else array().cast(_MATCHES_SCHEMA)
    )
    if len(match_exprs) <= 1:
        return documents_df.withColumn(
            output_col, sort_array(first_block_matches, asc=False)
        )

    # Use a separate scan for each additional block so that no executor holds two at once.
    hash_col = temp_column_name()
    extra_col = temp_column_name()
    keyed_df = documents_df.withColumn(hash_col, sha2(coalesce("text", lit("")), 256))
    block_match_dfs = (
        checkpoint_stage(keyed_df.select(hash_col, explode(expr).alias(extra_col)))
        for expr in match_exprs[1:]
    )
    extra_matches_df = (
        reduce(DataFrame.union, block_match_dfs)
        .groupBy(hash_col)
        .agg(collect_set(extra_col).alias(extra_col))
    )
    all_matches = sort_array(
        concat(first_block_matches, coalesce(extra_col, array())), asc=False
    )
    return (
        keyed_df.join(checkpoint_stage(extra_matches_df), hash_col, "left")
        .withColumn(output_col, all_matches)
        .drop(hash_col, extra_col)
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the rows with no matches from ``find_benchmark_items``, unchanged."""
    matches_col = temp_column_name()
    with_matches_df = find_benchmark_items(
        documents_df, benchmark_df, config, matches_col
    )
    return with_matches_df.where(F.size(matches_col) == 0).drop(matches_col)


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with its best match."""
    documents_df = read_table(spark, location, "documents", "doc_id", "text")
    benchmark_df = spark.read.parquet(f"{location}/benchmark.parquet")
    return find_benchmark_items(documents_df, benchmark_df).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS best_item",
        "coalesce(get(matches, 0).similarity, 0) AS similarity",
    )
