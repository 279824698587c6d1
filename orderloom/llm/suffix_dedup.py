"""Exact substring deduplication across a corpus, using a partitioned suffix array.

1. Every *window* of ``min_length`` bytes has an *anchor*: its minimizer, or lowest-hash substring.
   Equal windows have equal anchors at the same offset. Adjacent windows usually share an anchor and
   are merged into one *piece*, giving about one row (without text) per 60 bytes.
2. Only pieces whose anchor occurs more than once are joined to their bytes and grouped by anchor.
3. Within each group, the suffixes starting at the anchor and the reversed prefixes ending there are
   sorted. The two longest common prefix (LCP) arrays identify windows that match on both sides.
4. Oversized groups are split by salting. Each subgroup marks its own duplicates and forwards one
   copy of each window, keyed by a longer substring around the anchor, until no group is oversized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from orderloom.llm import arrays
from orderloom.llm.runtime import (
    ROW_KEY,
    apply_arrow_udf,
    map_batches,
    map_partitions,
    read_table,
    row_key,
    temp_column_name,
    checkpoint_stage,
    with_struct_fields,
)
from orderloom.llm.suffix_sort import PrefixHashes, sort_suffixes, true_extension

_SCAN_BYTES = 2**16
_POSITION_MASK = np.uint64(2**17 - 1)
_SORT_BATCH_ROWS = 2048
_REFINEMENT = 5

_ROW_KEY_SCHEMA = "id_hash long, text_hash long"
_ANCHORS_SCHEMA = (
    f"{_ROW_KEY_SCHEMA}, start int, stop int, anchor int, key long, run_stop int"
)
_PIECES_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, stop int, anchor int, key long, part int, bytes binary"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _WindowGeometry:
    """Anchor dimensions for windows of ``length`` bytes."""

    length: int

    @property
    def anchor_offsets(self) -> int:
        """Number of possible anchor start offsets within a window."""
        return max(self.length * 5 // 8, 1)

    @property
    def anchor_length(self) -> int:
        return self.length - self.anchor_offsets + 1


def _span_columns(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray
) -> dict[str, object]:
    """Combine the source rows' keys with span columns, which are cast to int32 except ``key``."""
    typed_columns = {
        name: values.view(np.int64) if name == "key" else values.astype(np.int32)
        for name, values in columns.items()
    }
    return {name: source[name].take(rows) for name in ROW_KEY} | typed_columns


def _slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    view = memoryview(data)
    bounds = zip(starts.tolist(), stops.tolist())
    return pa.array([view[start:stop].tobytes() for start, stop in bounds], pa.binary())


def _find_window_anchors(
    data: np.ndarray, windows: _WindowGeometry
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the hash at every position."""
    hashes = PrefixHashes(data).substrings(windows.anchor_length)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < windows.anchor_offsets:
        step = min(width, windows.anchor_offsets - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return (minimizers & _POSITION_MASK).view(np.int64), hashes


def _find_pieces(
    batch: pa.RecordBatch, windows: _WindowGeometry
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets and anchor hash of each text's pieces, without their bytes.

    Periodic text produces one piece per period. Only the first piece in a run of identical pieces
    is emitted, with ``run_stop`` set to the end of the run.
    """
    buffer, offsets = arrays.byte_view(batch["bytes"])
    for base in range(0, len(buffer) - windows.length + 1, _SCAN_BYTES):
        data = buffer[base : base + _SCAN_BYTES + windows.length - 1]
        bounds = offsets - base
        anchors, hashes = _find_window_anchors(data, windows)
        edges = np.concatenate((bounds, bounds - windows.length + 1))
        splits = np.union1d(
            arrays.run_offsets(anchors), edges[(edges > 0) & (edges < len(anchors))]
        )
        row = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] + windows.length <= bounds[row + 1]
        row = row[in_bounds]
        start = splits[:-1][in_bounds]
        stop = splits[1:][in_bounds] + windows.length - 1
        anchor, size = anchors[start], stop - start

        candidates = np.flatnonzero(
            (np.diff(hashes[anchor]) == 0) & (np.diff(size) | np.diff(row) == 0)
        )
        lcp = true_extension(
            data, start[candidates], start[candidates + 1], size[candidates]
        )
        is_run_start = np.ones(len(start) + 1, bool)
        is_run_start[candidates + 1] = lcp < size[candidates]
        first = np.flatnonzero(is_run_start[:-1])
        last = np.flatnonzero(is_run_start[1:])
        text_start = bounds[row[first]]
        yield pa.record_batch(
            _span_columns(
                batch,
                row[first],
                start=start[first] - text_start,
                stop=stop[first] - text_start,
                anchor=anchor[first] - text_start,
                key=hashes[anchor[first]],
                run_stop=np.where(last > first, stop[last] - text_start, 0),
            )
        )


def _extract_piece_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``pieces`` into one row per piece, including its bytes."""
    data, offsets = arrays.byte_view(batch["bytes"])
    pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
    text_indices = batch["pieces"].value_parent_indices().to_numpy()
    for start in range(0, len(pieces), _SORT_BATCH_ROWS):
        chunk, rows = (
            pieces[start : start + _SORT_BATCH_ROWS],
            text_indices[start : start + _SORT_BATCH_ROWS],
        )
        fields = {name: chunk[name].to_numpy() for name in chunk.column_names}
        content = _slice_bytes(
            data, offsets[rows] + fields["start"], offsets[rows] + fields["stop"]
        )
        yield pa.record_batch(_span_columns(batch, rows, **fields) | {"bytes": content})


def _rebatch_by_group(
    incoming: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted pieces on group boundaries, yielding each batch with its group offsets."""
    pending = []
    for batch in incoming:
        batch = pa.concat_batches([*pending, batch])
        group_starts = arrays.run_offsets(
            batch["key"].to_numpy(), batch["part"].to_numpy()
        )[:-1]
        for group_slice in arrays.batch_slices(group_starts, _SORT_BATCH_ROWS):
            group_offsets = group_starts[group_slice.start : group_slice.stop + 1]
            yield batch[
                group_offsets[0] : group_offsets[-1]
            ], group_offsets - group_offsets[0]
        pending = [batch[group_starts[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _find_duplicate_windows(
    data: np.ndarray,
    bounds: np.ndarray,
    anchors: np.ndarray,
    group_offsets: np.ndarray,
    windows: _WindowGeometry,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each group's duplicated windows and the first copy of each distinct window.

    Both masks have one row per anchor offset (bytes before the anchor) and one column per piece.
    Two windows are equal if, in both suffix arrays, the LCP between them never falls below the
    window's length on that side of the anchor.
    """
    bytes_before = np.arange(windows.anchor_offsets)[:, None]
    bytes_after = windows.length - bytes_before
    left_len = anchors - bounds[:-1]
    right_len = bounds[1:] - anchors
    sides = (
        (data[::-1], len(data) - anchors, left_len, bytes_before),
        (data, anchors, right_len, bytes_after),
    )
    window_keys = np.zeros((len(bytes_before), len(anchors)), np.int64)
    for text, starts, lengths, min_lcp in sides:
        order, lcp = sort_suffixes(text, starts, lengths, group_offsets)
        window_keys += np.cumsum(lcp < min_lcp, axis=1, dtype=np.int32).take(
            np.argsort(order), axis=1
        )
        window_keys <<= 21
    window_keys += np.arange(len(anchors))
    window_keys.sort(axis=1)
    offset, rank = np.nonzero(window_keys[:, 1:] ^ window_keys[:, :-1] < 2**21)
    is_repeated = np.zeros(window_keys.shape, bool)
    is_repeated[offset, window_keys[offset, rank + 1] % 2**21] = True
    is_first = ~is_repeated & (bytes_before <= left_len) & (bytes_after <= right_len)
    is_repeated[offset, window_keys[offset, rank] % 2**21] = True
    return is_repeated, is_first


def _sort_groups(
    incoming: Iterator[pa.RecordBatch], windows: _WindowGeometry, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans (null ``bytes``) and, for salted groups, pieces for the next level."""
    step = max(windows.anchor_offsets // _REFINEMENT**level, 1)
    for batch, group_offsets in _rebatch_by_group(incoming):
        pieces = _PieceBatch(batch, windows)
        is_repeated, is_first = _find_duplicate_windows(
            pieces.data, pieces.bounds, pieces.anchors, group_offsets, windows
        )
        yield pieces.stretches(is_repeated)
        is_first &= batch["part"].to_numpy() > 0
        for min_offset in range(0, windows.anchor_offsets, step):
            if (mask := is_first[min_offset : min_offset + step]).any():
                yield pieces.narrowed(
                    mask, min_offset, seed=level * windows.length + min_offset
                )


class _PieceBatch:
    """A batch of pieces whose windows are selected by masks from ``_find_duplicate_windows``."""

    def __init__(self, batch: pa.RecordBatch, windows: _WindowGeometry):
        self._batch, self._length = batch, windows.length
        self.data, self.bounds = arrays.byte_view(batch["bytes"])
        self._shift = batch["start"].to_numpy() - self.bounds[:-1]
        self.anchors = batch["anchor"].to_numpy() - self._shift

    def stretches(self, mask: np.ndarray) -> pa.RecordBatch:
        """Merge the selected windows into one span per piece, as a piece's windows all overlap."""
        rows, start, stop = self._extent(mask, 0)
        placeholders = np.zeros(len(rows), np.int64), pa.nulls(len(rows), pa.binary())
        return self._described(rows, start, stop, *placeholders)

    def narrowed(self, mask: np.ndarray, min_offset: int, seed: int) -> pa.RecordBatch:
        """Trim pieces to the mask rows from ``min_offset``, keyed by the bytes their windows share."""
        rows, start, stop = self._extent(mask, min_offset)
        overlap_start = self.anchors[rows] - min_offset
        overlaps = _slice_bytes(
            self.data, overlap_start, overlap_start + self._length - len(mask) + 1
        ).to_pylist()
        keys = np.array(
            [xxhash.xxh64_intdigest(content, seed) for content in overlaps], np.uint64
        )
        return self._described(
            rows, start, stop, keys, _slice_bytes(self.data, start, stop)
        )

    def _extent(self, mask: np.ndarray, min_offset: int) -> tuple[np.ndarray, ...]:
        rows = np.flatnonzero(mask.any(axis=0))
        max_start = self.anchors[rows] - min_offset
        start = max_start - len(mask) + 1 + mask[::-1].argmax(axis=0)[rows]
        return rows, start, max_start - mask.argmax(axis=0)[rows] + self._length

    def _described(
        self,
        rows: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        key: np.ndarray,
        data: pa.Array,
    ) -> pa.RecordBatch:
        buffer_offsets = {"start": start, "stop": stop, "anchor": self.anchors[rows]}
        text_offsets = {
            name: offset + self._shift[rows] for name, offset in buffer_offsets.items()
        }
        columns = _span_columns(
            self._batch, rows, **text_offsets, key=key, part=np.zeros(len(rows))
        )
        return pa.record_batch(columns | {"bytes": data})


def _filter_candidate_pieces(pieces: DataFrame, max_group: int) -> DataFrame:
    """Keep pieces with a duplicated key and add a salt column, ``part`` (0 for unsplit groups)."""
    group_sizes = checkpoint_stage(pieces.groupBy("key").count().where("count > 1"))
    salt_expr = f"pmod(xxhash64(id_hash, text_hash, start), ceil(count / {max_group}))"
    salt = expr(f"int(IF(count > {max_group}, 1 + {salt_expr}, 0))")
    return pieces.join(group_sizes, "key").withColumn("part", salt).drop("count")


def _find_repeated_spans(
    documents: DataFrame, min_length: int, max_group: int
) -> DataFrame:
    """Return the row key and unmerged spans (``stretches``) of each document with repeats."""
    if not 1 <= min_length <= _SCAN_BYTES or not 2 <= max_group <= 2**20:
        raise ValueError(
            "min_length must be from 1 to 2**16, and max_group from 2 to 2**20"
        )
    windows = _WindowGeometry(min_length)
    texts = documents.select(
        *row_key(documents), documents["text"].cast("binary").alias("bytes")
    )
    texts = texts.where(octet_length("bytes") >= min_length)
    anchors = checkpoint_stage(
        map_batches(texts, partial(_find_pieces, windows=windows), _ANCHORS_SCHEMA)
    )
    span_dfs = [
        anchors.where("run_stop > 0").selectExpr(*ROW_KEY, "start", "run_stop AS stop")
    ]

    piece = struct("start", "stop", "anchor", "key", "part")
    candidates = _filter_candidate_pieces(anchors, max_group).groupBy(ROW_KEY)
    candidates = checkpoint_stage(candidates.agg(collect_set(piece).alias("pieces")))
    pieces = map_batches(
        texts.join(candidates, ROW_KEY), _extract_piece_bytes, _PIECES_SCHEMA
    )
    for level in count(1):
        grouped = pieces.repartition("key", "part").sortWithinPartitions("key", "part")
        sorter = partial(_sort_groups, windows=windows, level=level)
        observation = Observation()
        result = map_partitions(grouped, sorter, _PIECES_SCHEMA)
        result = checkpoint_stage(
            result.observe(observation, F.count("bytes").alias("pieces"))
        )
        span_dfs.append(result.where("bytes IS NULL").select(*ROW_KEY, "start", "stop"))
        if not observation.get["pieces"]:
            break
        pieces = _filter_candidate_pieces(result.where("bytes IS NOT NULL"), max_group)
    spans = collect_set(struct("start", "stop")).alias("stretches")
    return reduce(DataFrame.union, span_dfs).groupBy(ROW_KEY).agg(spans)


def _remove_spans(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Merge overlapping spans and remove them. Rows without spans get null bytes and text."""
    text_indices = stretches.value_parent_indices().to_numpy().astype(np.int64)
    starts, stops = (
        np.sort(text_indices << 32 | bound.to_numpy())
        for bound in stretches.flatten().flatten()
    )
    is_gap = np.ones(len(text_indices) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    offsets = np.searchsorted(text_indices[is_gap[:-1]], np.arange(len(texts) + 1))
    starts, stops = starts[is_gap[:-1]].astype(np.int32), stops[is_gap[1:]].astype(
        np.int32
    )

    kept_bytes = [None] * len(texts)
    kept_text = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        text, span_slice = texts[row].as_py(), slice(offsets[row], offsets[row + 1])
        parts = [
            text[a:b]
            for a, b in zip([0, *stops[span_slice]], [*starts[span_slice], len(text)])
        ]
        kept_bytes[row] = b"".join(parts)
        kept_text[row] = "".join(part.decode(errors="ignore") for part in parts)
    return arrays.to_struct_array(
        removed_spans=arrays.to_list_array(
            arrays.to_struct_array(start=starts, stop=stops), offsets
        ),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        kept_text=pa.array(kept_text, pa.string()),
    )


def _with_removal_result(
    documents: DataFrame, result_col: str, min_length: int, max_group: int
) -> DataFrame:
    """Add ``result_col``, a struct of the fields documented in ``mark_repeats``."""
    repeats = _find_repeated_spans(documents, min_length, max_group)
    join_keys = [temp_column_name() for _ in ROW_KEY]
    keyed = documents.withColumns(dict(zip(join_keys, row_key(documents))))
    joined = keyed.join(repeats.toDF(*join_keys, result_col), join_keys, "left").drop(
        *join_keys
    )
    text = coalesce("text", lit(""))
    removal = apply_arrow_udf(
        _remove_spans,
        f"removed_spans {_SPANS_SCHEMA}, kept_bytes binary, kept_text string",
        when(col(result_col).isNotNull(), text.cast("binary")),
        col(result_col),
    )

    def coalesce_field(field: str, default: Column) -> Column:
        return coalesce(col(result_col)[field], default).alias(field)

    fields = coalesce_field("kept_bytes", text.cast("binary")), coalesce_field(
        "kept_text", text
    )
    return joined.withColumn(result_col, removal).withColumn(
        result_col,
        struct(col(result_col)["removed_spans"].alias("removed_spans"), *fields),
    )


def mark_repeats(
    documents: DataFrame, min_length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Add columns with the repeated spans in each ``text`` and the content left after removal.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs at
    another position in the same or another document, overlaps included. All occurrences are
    removed, including the first. ``removed_spans`` lists the maximal removed byte ranges and
    ``kept_bytes`` holds the remainder. ``kept_text`` is the decoded remainder, without partial
    characters at span boundaries. ``max_group`` is the approximate maximum number of pieces sorted
    as one group; it does not affect the result.

    Null text is treated as empty. Every row is a separate document, even with a null or duplicate
    ``doc_id``, so duplicate rows count as repeats of each other. Existing columns with these three
    names are replaced, and all others pass through.
    """
    result_col = temp_column_name()
    marked = _with_removal_result(documents, result_col, min_length, max_group)
    return with_struct_fields(marked, col(result_col)).drop(result_col)


def remove_repeats(
    documents: DataFrame, min_length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``mark_repeats``.

    Rows without repeats are unchanged, including those with null text. Rows left empty or
    whitespace-only by the removal are dropped.
    """
    result_col = temp_column_name()
    marked = _with_removal_result(documents, result_col, min_length, max_group)
    is_unchanged = F.size(col(result_col)["removed_spans"]) == 0
    kept_text = col(result_col)["kept_text"]
    # Drop rows with explode: a filter would be pushed down and evaluate the removal UDF twice.
    text_array = when(is_unchanged, array("text")).when(
        kept_text.rlike(r"\S"), array(kept_text)
    )
    return marked.withColumn("text", explode(text_array)).drop(result_col)


def document_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated 200-byte substrings."""
    documents = read_table(spark, location, "documents", "doc_id", "text")
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    return mark_repeats(documents).selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
