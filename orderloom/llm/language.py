"""Language identification by prediction by partial matching (PPM).

Each language has a byte-level context tree, built from counts over all its training texts. A text
is assigned to the language whose static tree encodes it in the fewest bits. Escapes follow method C
with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990).

A *gram* of order k is a byte and the k bytes before it, packed into a little-endian integer.
Shifting it right by eight bits drops the oldest context byte and preserves sort order.

The trees grow with the corpus and are never pruned. A code length is a sum over the contexts that a
text visits, so it can be computed in two parts: the most frequent contexts are broadcast, up to a
size limit, and the rest stay in a DataFrame that is joined with the few grams that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sha2, unhex

from orderloom.functions.sql import aliased_columns
from orderloom.llm import arrays
from orderloom.llm.runtime import (
    apply_arrow_udf,
    map_batches,
    read_table,
    temp_column_name,
    checkpoint_stage,
    sanitize_text,
    with_struct_fields,
)
from orderloom.llm.words import sliding_uint64

UNDETERMINED = "und"

_MAX_ORDER = 6
_GRAM_BATCH_BYTES = 2**20
# Rounding tolerance: code lengths closer than this are treated as a tie.
_ROUNDING_BITS_PER_BYTE = 1e-9
_SENTINEL_KEY = np.iinfo(np.int64).max
# A key in the rare-context table is a context or a gram, with a type tag starting at this bit.
_KIND_BIT = 8 * (_MAX_ORDER + 1)
_LANGUAGE_BITS_SCHEMA = "array<struct<lang: string, bits: double>>"


@dataclass(frozen=True)
class _CostTable:
    """Lookup table from sorted keys to costs in bits. A sentinel keeps searches in bounds."""

    keys: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, probabilities: np.ndarray) -> _CostTable:
        return cls(
            np.append(keys, _SENTINEL_KEY), np.append(-np.log2(probabilities), 0)
        )

    def find(self, lookup_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key was found and its cost in bits (0 if missing)."""
        indices = np.searchsorted(self.keys, lookup_keys)
        is_found = self.keys[indices] == lookup_keys
        return is_found, self.bits[indices] * is_found


class ContextTree:
    """PPM model for one language, built from sorted grams and counts for each order from 0 up.

    A byte seen after a context was also seen after every shorter one. The bytes an escape excludes
    thus depend only on the context being escaped, so the saving is included in that escape's cost.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self._levels = []
        lower_order_grams = lower_order_probs = None
        for order, (grams, counts) in enumerate(levels):
            contexts, context_ids = np.unique(grams % 256**order, return_inverse=True)
            distinct_counts = np.bincount(context_ids)
            totals = np.bincount(context_ids, counts) + distinct_counts
            if order:
                excluded_probs = lower_order_probs[
                    np.searchsorted(lower_order_grams, grams >> 8)
                ]
            else:
                excluded_probs = np.full(len(grams), 1 / 256)
            probs = counts / totals[context_ids]
            escape_probs = distinct_counts / totals
            escape_probs = escape_probs / (1 - np.bincount(context_ids, excluded_probs))
            self._levels.append(
                (_CostTable.of(grams, probs), _CostTable.of(contexts, escape_probs))
            )
            lower_order_grams = grams
            lower_order_probs = probs

    def __len__(self) -> int:
        return sum(len(symbols.keys) - 1 for symbols, _ in self._levels)

    def contexts(self, order: int) -> np.ndarray:
        return self._levels[order][1].keys[:-1]

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each highest-order gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for order, (symbols, escapes) in reversed(list(enumerate(self._levels))):
            is_found, cost = symbols.find(grams)
            bits[pending] += cost
            grams = grams[~is_found]
            pending = pending[~is_found]
            bits[pending] += escapes.find(grams & (256**order - 1))[1]
            grams = grams >> 8
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Context trees for all trained languages, sorted by language name.

    Contexts that did not fit into ``trees`` are stored in ``rare``, where ``bits`` is the code
    length adjustment for each occurrence of ``key`` under language ``lang``.
    """

    order: int
    trees: dict[str, ContextTree]
    rare: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits under ``trees``, with one row per language."""
        bits = np.zeros((len(self.trees), len(texts)))
        for grams, offsets in _iter_grams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            gram_ids = encoded.indices.to_numpy().astype(np.intp)
            sort_indices = np.argsort(unique_grams)
            costs = np.zeros(len(unique_grams))
            for row, tree in enumerate(self.trees.values()):
                costs[sort_indices] = tree.code_lengths(unique_grams[sort_indices])
                bits[row] += arrays.segment_sums(costs.take(gram_ids), offsets)
        return bits

    @cached_property
    def _contexts(self) -> list[np.ndarray]:
        return [
            np.unique(
                np.concatenate([tree.contexts(depth) for tree in self.trees.values()])
            )
            for depth in range(self.order + 1)
        ]

    def keys_beyond_trees(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield per-text counts of the contexts missing from all ``trees``, and of their grams."""
        for grams, offsets in _iter_grams(batch["text"], self.order):
            rows = arrays.owners(offsets)
            for depth in reversed(range(self.order + 1)):
                is_missing = ~np.isin(grams % 256**depth, self._contexts[depth])
                grams, rows = grams[is_missing], rows[is_missing]
                for type_tag, keys in enumerate(
                    (grams % 256**depth, grams), start=2 * depth
                ):
                    sort_indices = np.lexsort((keys, rows))
                    group_offsets = arrays.run_offsets(
                        rows[sort_indices], keys[sort_indices]
                    )
                    first_indices = sort_indices[group_offsets[:-1]]
                    yield pa.record_batch(
                        {
                            "digest": batch["digest"].take(rows[first_indices]),
                            "key": keys[first_indices] | type_tag << _KIND_BIT,
                            "uses": np.diff(group_offsets),
                        }
                    )
                grams = grams >> 8


def _iter_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of grams, one ending at each byte, with the text offsets within each batch.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, text_offsets = arrays.byte_view(texts)
    windows = sliding_uint64(np.concatenate((np.zeros(order, np.uint8), data)))
    for start, stop, offsets in arrays.stretches(text_offsets, _GRAM_BATCH_BYTES):
        grams = (windows[start:stop] & np.uint64(256 ** (order + 1) - 1)).view(np.int64)
        for prefix_len in range(order):
            indices = text_offsets + prefix_len - start
            grams[indices[(indices >= 0) & (indices < len(grams))]] |= (
                256 ** (order - prefix_len) - 1
            )
        yield grams, offsets


def _sum_by_gram(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(grams, kind="stable")
    offsets = arrays.run_offsets(grams[sort_indices])
    return grams[sort_indices[offsets[:-1]]], arrays.segment_sums(
        counts[sort_indices], offsets
    )


def _count_grams(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    for lang in batch["lang"].unique():
        totals = (np.zeros(0, np.int64),) * 2
        for grams, _ in _iter_grams(
            batch["text"].filter(pc.equal(batch["lang"], lang)), order
        ):
            totals = _sum_by_gram(
                *map(np.append, totals, np.unique(grams, return_counts=True))
            )
        grams, counts = totals
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
        )


def _with_frequency_grade(counts: DataFrame) -> DataFrame:
    """Add each gram's ``context`` and ``grade``, the context's log-frequency bucket.

    Frequencies are summed over all languages. A context is at least as frequent as any extension
    of it, so the top grades form complete trees.
    """
    grams = counts.selectExpr("*", "gram % shiftleft(1L, 8 * depth) AS context")
    grades = grams.groupBy("depth", "context").agg(
        *aliased_columns(grade="floor(4 * log2(sum(n)))")
    )
    return checkpoint_stage(grams.join(grades, ["depth", "context"]))


def _find_rare_grade_cutoff(graded: DataFrame, max_grams: int) -> int:
    """Return the highest grade with more than ``max_grams`` grams at or above it.

    There are at most 253 grades to collect to the driver.
    """
    grades, sizes = zip(
        *sorted(graded.groupBy("grade").count().collect(), reverse=True)
    )
    return grades[np.searchsorted(np.cumsum(sizes), max_grams, "right")]


def _compute_rare_costs(graded: DataFrame, cutoff: int) -> DataFrame:
    """Compute code length adjustments for contexts with a grade of at most ``cutoff``.

    Adjustments are relative to the code lengths from shorter contexts. Every occurrence of a
    context adds its escape cost. For a byte seen in that context, the byte's own cost replaces
    both the escape cost and its cost in the next shorter context.
    """
    window = "OVER (PARTITION BY lang, depth, context)"
    probs = checkpoint_stage(
        graded.selectExpr("*", f"n / sum(n + 1) {window} AS chance")
    )
    backoff = probs.selectExpr(
        "lang", "depth + 1 AS depth", "gram AS tail", "chance AS excluded"
    )
    escape_sql = (
        f"count(*) {window} / sum(n + 1) {window} / (1 - sum(excluded) {window})"
    )
    rare_grams = (
        probs.where(f"grade <= {cutoff}")
        .selectExpr("*", "shiftright(gram, 8) AS tail")
        .join(backoff, ["lang", "depth", "tail"], "left")
        .fillna(1 / 256, "excluded")
        .selectExpr(
            "*", f"{escape_sql} AS escaping", f"gram = min(gram) {window} AS is_first"
        )
    )
    escape_costs = rare_grams.where("is_first").selectExpr(
        "lang",
        f"context | shiftleft(2L * depth, {_KIND_BIT}) AS key",
        "-log2(escaping) AS bits",
    )
    symbol_costs = rare_grams.selectExpr(
        "lang",
        f"gram | shiftleft(2L * depth + 1, {_KIND_BIT})",
        "log2(escaping * excluded / chance)",
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    return checkpoint_stage(
        escape_costs.union(symbol_costs).withColumn(
            "bits", col("bits").cast("decimal(15, 11)")
        )
    )


def train_language_model(
    documents: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on each full ``text`` with a ``lang``.

    At most ``max_grams`` entries are broadcast and the rest stay in a DataFrame, which affects
    scoring speed but not results. Duplicate rows count each time; null texts are ignored.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    examples = documents.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text()
    )
    max_order_counts = map_batches(
        examples.toDF("lang", "text"),
        partial(_count_grams, order=order),
        "lang string, gram long, n long",
    )
    counts = checkpoint_stage(
        max_order_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("depth", explode(lit(list(range(order + 1)))))
        .groupBy(
            "lang", "depth", expr(f"shiftright(gram, 8 * ({order} - depth)) AS gram")
        )
        .agg(F.sum("n").alias("n"))
    )
    tree_sizes = dict(counts.groupBy("lang").count().collect())
    rare_costs = None
    if sum(tree_sizes.values()) > max_grams:
        graded = _with_frequency_grade(counts)
        cutoff = _find_rare_grade_cutoff(graded, max_grams)
        counts = graded.where(f"grade > {cutoff}")
        rare_costs = _compute_rare_costs(graded, cutoff)
    table = counts.select("lang", "depth", "gram", "n").toArrow()
    trees = {}
    for lang in sorted(tree_sizes):
        lang_table = table.filter(pc.equal(table["lang"], lang)).sort_by("gram")
        depths, grams, freqs = (
            lang_table[column].to_numpy() for column in ("depth", "gram", "n")
        )
        depth_masks = (depths == depth for depth in range(order + 1))
        trees[lang] = ContextTree([(grams[mask], freqs[mask]) for mask in depth_masks])
    return LanguageModel(order, trees, rare_costs)


def _with_rare_bits(
    documents: DataFrame,
    rare_costs: DataFrame,
    broadcast_model: Broadcast,
    output_col: str,
) -> DataFrame:
    """Add an array of each text's per-language code length adjustments from rare contexts."""
    digest = unhex(sha2(sanitize_text(), 256))
    key_counts = map_batches(
        documents.select(sanitize_text().alias("text"))
        .distinct()
        .withColumn("digest", digest),
        lambda batch: broadcast_model.value.keys_beyond_trees(batch),
        "digest binary, key long, uses long",
    )
    adjustments = (
        key_counts.join(rare_costs, "key")
        .groupBy("digest", "lang")
        .agg(*aliased_columns(bits="sum(uses * bits)"))
    )
    bits_by_digest = adjustments.groupBy("digest").agg(
        expr("collect_list(struct(lang, double(bits) AS bits))")
    )
    join_key = temp_column_name()
    keyed = documents.withColumn(join_key, digest)
    return keyed.join(
        checkpoint_stage(bits_by_digest.toDF(join_key, output_col)), join_key, "left"
    ).drop(join_key)


def _predict_languages(
    texts: pa.Array, rare_bits: pa.Array, model: LanguageModel
) -> pa.Array:
    bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
    langs, adjustments = rare_bits.flatten().flatten()
    lang_indices = pc.index_in(
        langs, pa.array(list(model.trees), langs.type)
    ).to_numpy()
    bits[
        lang_indices, rare_bits.value_parent_indices().to_numpy()
    ] += adjustments.to_numpy()
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    has_prediction = has_letter & bool(model.trees)
    min_bits = bits.min(axis=0)
    labels = pa.array([*model.trees, UNDETERMINED])
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    best_indices = (bits <= min_bits + _ROUNDING_BITS_PER_BYTE * n_bytes).argmax(axis=0)
    return arrays.to_struct_array(
        lang_pred=labels.take(np.where(has_prediction, best_indices, len(model.trees))),
        score=has_prediction / np.exp2(min_bits - bits).sum(axis=0),
        bits_per_byte=pa.array(min_bits / n_bytes, mask=~has_prediction),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the full ``text`` in the fewest bits.

    ``score`` is its posterior probability under equal priors, and ``bits_per_byte`` measures
    absolute fit. Ties go to the language that sorts first. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if the model is empty. Each row is scored
    independently, using only its text. Existing columns with any of the three names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        replace(model, rare=None)
    )
    rare_bits_col = temp_column_name()
    if model.rare is None:
        documents = documents.withColumn(
            rare_bits_col, lit(None).cast(_LANGUAGE_BITS_SCHEMA)
        )
    else:
        documents = _with_rare_bits(
            documents, model.rare, broadcast_model, rare_bits_col
        )
    prediction = apply_arrow_udf(
        lambda texts, rare_bits: _predict_languages(
            texts, rare_bits, broadcast_model.value
        ),
        "lang_pred string, score double, bits_per_byte double",
        sanitize_text(),
        col(rare_bits_col),
    )
    return with_struct_fields(documents, prediction).drop(rare_bits_col)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = read_table(spark, location, "documents", "doc_id", "text", "lang")
    documents = documents.withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_language(documents, model).drop("text", "lang")
