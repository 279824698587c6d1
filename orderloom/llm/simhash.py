"""SimHash near-duplicate detection: group documents by the Hamming distance of their fingerprints.

Texts are read once. Fingerprints are deduplicated before an exact neighbour search, and groups are
the connected components of the resulting graph.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct
from xxhash import xxh64_intdigest

from orderloom.llm import arrays
from orderloom.llm.hamming import find_spanning_edges
from orderloom.llm.runtime import (
    ROW_KEY,
    apply_text_udf,
    read_table,
    row_key,
    temp_column_name,
    checkpoint_stage,
)
from orderloom.llm.words import TokenizedTexts, is_space
from orderloom.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
# Bits are counted four at a time in 16-bit lanes. Cap the batch size so the lanes cannot overflow.
_HASH_BATCH_SIZE = 2**16 - 1
_LANE_MASK = np.uint64(0x0001_0001_0001_0001)


def _join_words(words: TokenizedTexts) -> tuple[bytes, np.ndarray]:
    """Concatenate the words, each followed by a space, and return the buffer and word offsets."""
    offsets = arrays.lengths_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    buffer = np.full(offsets[-1], ord(" "), np.uint8)
    buffer[is_word_byte] = words.data[~is_space(words.data)]
    return buffer.tobytes(), offsets


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    buffer, word_offsets = _join_words(words)
    n_words = np.diff(words.offsets)
    shingle_sizes = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - shingle_sizes + 1
    first_words = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(shingle_sizes, n_shingles)] - 1

    bit_counts = np.zeros((len(texts), 4, 16), np.int64)
    for low, high, offsets in arrays.stretches(
        arrays.lengths_to_offsets(n_shingles), _HASH_BATCH_SIZE
    ):
        bounds = zip(starts[low:high].tolist(), ends[low:high].tolist())
        hashes = np.array(
            [xxh64_intdigest(buffer[a:b], _SEED) for a, b in bounds], np.uint64
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for bit in range(16):
            counts = np.add.reduceat(hashes >> bit & _LANE_MASK, offsets[nonempty_rows])
            bit_counts[nonempty_rows, :, bit] += (
                counts.astype("<u8").view("<u2").reshape(-1, 4)
            )
    bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _assign_components(
    documents: DataFrame, columns: list, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``columns`` plus ``fingerprint`` and ``component`` (its group's min fingerprint)."""
    fingerprint = apply_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprinted = checkpoint_stage(
        documents.select(*columns, fingerprint.alias("fingerprint"))
    )
    edges = find_spanning_edges(
        checkpoint_stage(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    joined = fingerprinted.join(checkpoint_stage(components), "fingerprint", "left")
    return checkpoint_stage(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, or all the words if there are fewer. A fingerprint bit is set if more than
    half of the shingles' XXH64 hashes have it set, so ties give 0. Fingerprints within Hamming
    distance ``max_distance`` share an edge, and ``component_id`` is the minimum ``doc_id`` in the
    connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with null ids are also matched, and a group with only null ids has a null
    ``component_id``. Other columns are ignored.
    """
    components = _assign_components(documents, ["doc_id"], shingle_words, max_distance)
    groups = components.groupBy("component").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("n")
    )
    return components.join(
        checkpoint_stage(groups.where("n > 1")), "component", "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(lowest, doc_id) AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and the text hash breaks ties.
    """
    components = _assign_components(
        documents, ["doc_id", *row_key(documents)], shingle_words, max_distance
    )
    first_row = F.min(struct(isnull("doc_id"), "doc_id", *ROW_KEY)).alias("first")
    canonical_keys = (
        components.groupBy("component")
        .agg(first_row)
        .select([f"first.{key}" for key in ROW_KEY])
    )
    join_keys = [temp_column_name() for _ in ROW_KEY]
    keyed = documents.withColumns(dict(zip(join_keys, row_key(documents))))
    return (
        keyed.dropDuplicates(join_keys)
        .join(canonical_keys.toDF(*join_keys), join_keys, "left_semi")
        .drop(*join_keys)
    )


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    documents = read_table(spark, location, "documents", "doc_id", "text")
    return find_near_duplicate_groups(documents).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
