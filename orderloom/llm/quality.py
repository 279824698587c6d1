"""Quality filtering: two heuristic rules, then a calibrated classifier over hashed n-grams.

The heuristics reject very short or highly repetitive texts, which a linear model over n-gram
frequencies cannot detect. The classifier learns everything else from labelled documents. A
well-written text can still be abusive, so the ``toxic`` label has its own weights and threshold.
Scoring is a single pass without a shuffle; only the model's fixed-size weights are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from orderloom.llm import arrays
from orderloom.llm.logistic import CsrMatrix, fit_calibrated, sigmoid
from orderloom.llm.runtime import (
    apply_text_udf,
    read_table,
    checkpoint_stage,
    with_struct_fields,
)
from orderloom.llm.words import TokenizedTexts, mix64, shingle_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9
TOXICITY_THRESHOLD = 0.5

_SYMBOLS = b"#*$%&|<>"
_HASH_BITS = 17
# The upper half of the hash buckets is reserved for word unigrams.
_FIRST_WORD_BUCKET = 2**_HASH_BITS
_FEATURE_BITS = _HASH_BITS + 1
_CHARACTER_GRAMS = (2, 3)
_STEM_BYTES = (4, 5, 6)
# N-gram frequencies are small. Scale them so the weights are comparable in magnitude to the bias.
_FEATURE_SCALE = 10.0
_RIDGE_PENALTY = 0.3
_TOXIC_RIDGE, _TOXIC_FOCUS = 0.03, 3

_SCORES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, quality_probability double, quality_tier string,"
    " toxic_probability double, is_toxic boolean"
)
_VECTOR_SCHEMA = "struct<buckets: array<int>, shares: array<float>>"

# A chunk of a batch's n-grams: (hash buckets, per-text offsets, per-text value of one occurrence).
_Grams = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-bucket weights and a bias for each classifier: quality and toxicity."""

    weights: np.ndarray
    bias: float
    toxic_weights: np.ndarray
    toxic_bias: float


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)


class _BatchFeatures:
    """Statistics and features for a batch of texts, sharing one tokenization pass."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = TokenizedTexts.of(texts)
        self.word_hashes = self.words.hashes()
        self.n_words = np.diff(self.words.offsets)
        self.n_repeat_words = self._repeat_words()
        self.base_failed = (self.n_words < MIN_WORDS) | (
            100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )

    def _repeat_words(self) -> np.ndarray:
        text_indices = arrays.owners(self.words.offsets)
        shingles = shingle_hashes(self.word_hashes, REPEAT_WINDOW)
        starts = np.flatnonzero(
            text_indices[: len(shingles)] == text_indices[REPEAT_WINDOW - 1 :]
        )
        keys = shingles[starts] + text_indices[starts].astype(np.uint64)
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeat_starts = starts[order[np.concatenate((duplicates, duplicates + 1))]]
        is_repeated = np.zeros(len(text_indices), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[repeat_starts + offset] = True
        return arrays.segment_sums(is_repeated, self.words.offsets)

    def statistics(self) -> dict[str, np.ndarray]:
        encoded = self.texts.cast(pa.binary()).to_pylist()
        n_bytes = np.array([len(text) for text in encoded])
        n_spaces = n_bytes - arrays.segment_sums(
            self.words.ends - self.words.starts, self.words.offsets
        )
        lines_per_text = (
            [line for line in text.split(b"\n") if line.strip()] for text in encoded
        )
        return {
            "n_words": self.n_words,
            "word_chars": pc.utf8_length(self.texts).to_numpy() - n_spaces,
            "n_symbols": n_bytes
            - [len(text.translate(None, _SYMBOLS)) for text in encoded],
            "n_dup_lines": np.array(
                [len(lines) - len(set(lines)) for lines in lines_per_text]
            ),
            "n_repeat_words": self.n_repeat_words,
            "base_failed": self.base_failed,
        }

    def quality_grams(self) -> Iterator[_Grams]:
        """Yield hashed word unigrams, word bigrams and character n-grams of the raw text.

        Each n-gram type sums to the same total in every text, so features are length-invariant.
        """
        offsets = self.words.offsets
        word_scale = _FEATURE_SCALE / np.maximum(self.n_words, 1)
        previous = np.roll(self.word_hashes, 1)
        previous[offsets[:-1][self.n_words > 0]] = 1
        # Bigrams of two identical words share a bucket, so repetition generalizes to any word.
        bigrams = np.where(
            previous == self.word_hashes, 0, mix64(previous) + self.word_hashes
        )
        yield _FIRST_WORD_BUCKET + _hashes_to_buckets(
            self.word_hashes
        ), offsets, word_scale
        yield _hashes_to_buckets(bigrams), offsets, word_scale

        # Pad with newlines so that character n-grams never span two texts.
        padding = max(_CHARACTER_GRAMS) - 1
        joined = ("\n" * padding).join(["", *self.texts.to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(self.texts).to_numpy() + padding
        for start, stop, offsets in arrays.stretches(
            arrays.lengths_to_offsets(lengths), 2**19
        ):
            hashes = np.ones(stop - start, np.uint32)
            for lag in range(padding + 1):
                hashes += code_points[start + padding - lag : stop + padding - lag]
                hashes *= np.uint32(0x9E3779B1)
                if lag + 1 in _CHARACTER_GRAMS:
                    yield hashes >> (32 - _HASH_BITS), offsets, _FEATURE_SCALE / lengths

    def toxic_grams(self) -> Iterator[_Grams]:
        """Yield hashed words, ignoring case and punctuation, and prefixes to match inflections."""
        words = TokenizedTexts.folded(self.texts)
        scale = _FEATURE_SCALE / np.maximum(np.diff(words.offsets), 1)
        yield _FIRST_WORD_BUCKET + _hashes_to_buckets(
            words.hashes()
        ), words.offsets, scale
        for stems, offsets in map(words.stems, _STEM_BYTES):
            yield _hashes_to_buckets(stems), offsets, scale


def _to_sparse_vectors(ngrams: Iterable[_Grams], n_texts: int) -> pa.Array:
    """Aggregate hashed n-grams into one sparse feature vector per text."""
    chunks = []
    for buckets, offsets, scale in ngrams:
        flat_indices = arrays.owners(offsets) << _FEATURE_BITS | buckets
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        chunks.append((flat_indices, counts * scale[flat_indices >> _FEATURE_BITS]))
    flat_indices, values = map(np.concatenate, zip(*chunks))
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    offsets = np.searchsorted(flat_indices >> _FEATURE_BITS, np.arange(n_texts + 1))
    return arrays.to_struct_array(
        buckets=arrays.to_list_array(
            (flat_indices % 2**_FEATURE_BITS).astype(np.int32), offsets
        ),
        shares=arrays.to_list_array(
            np.bincount(inverse, values).astype(np.float32), offsets
        ),
    )


def _featurize(texts: pa.Array) -> pa.Array:
    features = _BatchFeatures(texts)
    return arrays.to_struct_array(
        base_failed=features.base_failed,
        quality_vector=_to_sparse_vectors(features.quality_grams(), len(texts)),
        toxic_vector=_to_sparse_vectors(features.toxic_grams(), len(texts)),
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_values: int = 4_000_000,
) -> QualityModel:
    """Train the classifiers on the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Up to ``max_rows`` whole documents are sampled by id hash. Each classifier is trained on as many
    of them as fit within its own budget of ``max_values`` non-zero feature values.
    Labels with a null id or value are ignored, as are documents that fail the heuristic rules.
    If an id has multiple quality labels, the minimum is used.
    With no training examples every text scores 0.5, so only the heuristic rules reject texts.

    The ``toxic`` column (0 or 1) is optional; the maximum per id is used. No text is classified as
    toxic unless the sample has at least two examples of each class.
    """
    toxic = col("toxic") if "toxic" in labels.columns else lit(None).cast("int")
    labels_by_id = labels.where(isnotnull("quality") | isnotnull(toxic)).groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_id.agg(
            (F.min("quality") > 0).alias("is_good"),
            (F.max(toxic) > 0).alias("is_toxic"),
        )
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    schema = f"base_failed boolean, quality_vector {_VECTOR_SCHEMA}, toxic_vector {_VECTOR_SCHEMA}"
    sort_key = xxhash64("doc_id", "text").alias("turn")
    sample = sample.select(sort_key, "is_good", "is_toxic", "text")
    examples = with_struct_fields(sample, apply_text_udf(_featurize, schema))
    examples = checkpoint_stage(examples.drop("text")).where("NOT base_failed")

    def fit(
        label_col: str, vector_col: str, ridge: float, focus: int = 0
    ) -> tuple[np.ndarray, float]:
        labelled = examples.selectExpr(
            "turn", f"{label_col} AS label", f"{vector_col}.*"
        ).dropna()
        features, targets = _collect_training_data(
            _limit_sample(labelled, max_rows, max_values)
        )
        pa.default_memory_pool().release_unused()
        weights, bias = fit_calibrated(features, targets, ridge, focus)
        return weights.astype(np.float32), bias

    weights, bias = fit("is_good", "quality_vector", _RIDGE_PENALTY)
    toxic_weights, toxic_bias = fit(
        "is_toxic", "toxic_vector", _TOXIC_RIDGE, _TOXIC_FOCUS
    )
    # Cap the bias so a text with no predictive words is non-toxic, regardless of class balance.
    return QualityModel(weights, bias, toxic_weights, min(toxic_bias, 0.0))


def _limit_sample(examples: DataFrame, max_rows: int, max_values: int) -> DataFrame:
    """Return the deduplicated examples with the lowest ``turn`` hashes that fit both limits."""
    sizes = (
        examples.select("turn", F.size("buckets"))
        .orderBy("turn")
        .limit(max_rows)
        .collect()
    )
    n_selected = int(
        np.searchsorted(np.cumsum([size for _, size in sizes]), max_values, "right")
    )
    within_limits = col("turn") <= (sizes[n_selected - 1].turn if n_selected else None)
    return examples.where(within_limits).dropDuplicates(["turn"])


def _collect_training_data(sample: DataFrame) -> tuple[CsrMatrix, np.ndarray]:
    """Collect the feature matrix and labels in ``turn`` order, copying the features only once."""
    table = sample.toArrow()
    order = np.argsort(table["turn"].to_numpy())

    def flatten_column(column: str, dtype: type) -> np.ndarray:
        rows = (table[column][int(row)].values.to_numpy() for row in order)
        return np.concatenate([np.zeros(0, dtype), *rows])

    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(table["buckets"]).to_numpy()[order]
    )
    buckets = flatten_column("buckets", np.int32)
    values = flatten_column("shares", np.float32)
    return (
        CsrMatrix(offsets, buckets, values, 2**_FEATURE_BITS),
        table["label"].to_numpy()[order],
    )


def _predict_probabilities(
    ngrams: Iterable[_Grams], weights: np.ndarray, bias: float
) -> np.ndarray:
    terms = (
        scale * arrays.segment_sums(weights.take(buckets), offsets)
        for buckets, offsets, scale in ngrams
    )
    return sigmoid(bias + sum(terms))


def _score_batch(
    texts: pa.Array, model: QualityModel, keep_probability: float
) -> pa.Array:
    features = _BatchFeatures(texts)
    probability = _predict_probabilities(
        features.quality_grams(), model.weights, model.bias
    )
    is_accepted = ~features.base_failed & (probability >= keep_probability)
    tier = np.select(
        [~is_accepted, probability < HIGH_QUALITY_THRESHOLD],
        ["rejected", "doubtful"],
        "high",
    )
    toxic_probability = _predict_probabilities(
        features.toxic_grams(), model.toxic_weights, model.toxic_bias
    )
    return arrays.to_struct_array(
        **features.statistics(),
        kept=is_accepted,
        quality_probability=probability,
        quality_tier=tier,
        toxic_probability=toxic_probability,
        is_toxic=toxic_probability > TOXICITY_THRESHOLD,
    )


def _build_score_column(
    spark: SparkSession, model: QualityModel, keep_probability: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: _score_batch(texts, broadcast_model.value, keep_probability),
        _SCORES_SCHEMA,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, keep_probability: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add statistics and quality and toxicity predictions, computed over each full ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in 8-word windows that occur more than once in the text. A text is
    ``base_failed`` if it has under 20 words or over 30% repeated words; otherwise it is ``kept`` if
    its ``quality_probability`` is at least ``keep_probability``. ``quality_tier`` is ``rejected``,
    ``doubtful`` or ``high`` (0.9 and above). Regardless of quality, ``is_toxic`` is true if
    ``toxic_probability`` exceeds 0.5.

    Null text is treated as empty. Rows are scored independently, so duplicates are preserved.
    Existing columns with these names are replaced, and all others pass through.
    """
    return with_struct_fields(
        documents, _build_score_column(documents.sparkSession, model, keep_probability)
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    keep_probability: float = KEEP_THRESHOLD,
    keep_toxic: bool = False,
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks ``kept``, excluding toxic rows by default."""
    scores = _build_score_column(documents.sparkSession, model, keep_probability)
    return documents.where(scores["kept"] & (lit(keep_toxic) | ~scores["is_toxic"]))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Train a model on the labelled documents and score every document with it."""
    documents = read_table(spark, location, "documents", "doc_id", "text")
    model = train_quality_model(
        documents, spark.read.parquet(f"{location}/labels.parquet")
    )
    return score_quality(documents, model).drop("text")
