"""Readers that load inbound files as one row per file.

Files are stored in a folder or, when there are too many to list individually, packed into a Parquet
table. A path that ends in ``.parquet`` is treated as such a table.

Spark's file source skips empty files and names that start with ``_`` or ``.``, and cannot open
names containing a colon. Folders are therefore listed directly, and tasks read the listed files.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import literal
from orderloom.functions.text import decode_utf8
from orderloom.schema import CSV_FILES, EDI_FILES
from orderloom.session import build_file_stream_reader
from orderloom.sources.export import read_parquet
from orderloom.sources.filesystem import FileSystem, resolve_arrow_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)
_BYTES_PER_TASK = 64 * 2**20
# Estimated cost of opening a file, as the number of bytes readable in the same time.
_OPEN_COST_BYTES = 2**14

_IS_EDI = "endswith(file_name, '.edi')"
_IS_SKIPPED_BY_STREAM = "(size = 0 OR file_name RLIKE '^[_.]|:')"
_IS_UNCOMMITTED = "file_name RLIKE '(^|/)(_revisions|_temporary)/'"


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


class _Listing:
    """A folder listing. ``files`` has one row per file, with its relative path as ``file_name``."""

    def __init__(self, spark: SparkSession, folder: str, recursive: bool = False):
        self._store, root = resolve_arrow_path(
            FileSystem(spark, folder).qualified(folder)
        )
        self._root = root.rstrip("/")
        entries = self._store.get_file_info(fs.FileSelector(root, recursive=recursive))
        rows = [
            (
                entry.path.removeprefix(f"{self._root}/"),
                entry.size,
                entry.mtime_ns // 10**6 * 1000,
            )
            for entry in entries
            if entry.is_file
        ]
        columns = pa.array(rows, pa.struct(_LISTING_SCHEMA)).flatten()
        self.files = spark.createDataFrame(pa.table(columns, _LISTING_SCHEMA.names))
        total_cost_bytes = sum(size + _OPEN_COST_BYTES for _, size, _ in rows)
        min_tasks = min(spark.sparkContext.defaultParallelism, len(rows))
        self._tasks = max(math.ceil(total_cost_bytes / _BYTES_PER_TASK), min_tasks, 1)

    def read(self, selected_files: DataFrame) -> DataFrame:
        """Read the contents of the selected files into a new ``file_bytes`` column."""
        filesystem, root = self._store, self._root

        def read_bytes(name: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return stream.read()

        def append_file_bytes(batches):
            for batch in batches:
                contents = map(read_bytes, batch["file_name"].to_pylist())
                yield batch.append_column("file_bytes", pa.array(contents, pa.binary()))

        repartitioned = selected_files.repartition(self._tasks, "file_name")
        return repartitioned.mapInArrow(
            append_file_bytes, f"{selected_files.schema.toDDL()}, file_bytes binary"
        )


def _as_edi_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_name", "string(NULL) AS sender", "received_at", "file_bytes"
    )


def read_edi_folder(
    spark: SparkSession, folder: str, with_others: bool = False
) -> DataFrame:
    """Read a folder's ``*.edi`` files into the ``edi_files`` schema. Subfolders are not read.

    For files in a folder, ``sender`` is null and ``received_at`` is the modification time.
    ``with_others`` also includes non-EDI files, with empty ``file_bytes``.
    """
    if is_parquet_path(folder):
        return read_parquet(spark, folder, EDI_FILES)
    listing = _Listing(spark, folder)
    files = listing.read(listing.files.where(_IS_EDI))
    if with_others:
        files = files.union(
            listing.files.where(f"NOT {_IS_EDI}").selectExpr("*", "X''")
        )
    return _as_edi_files(files)


def stream_edi_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same files as ``read_edi_folder``, except those in ``unstreamed_edi_files``."""
    if is_parquet_path(folder):
        return read_parquet(spark, folder, EDI_FILES, as_stream=True)
    root = FileSystem(spark, folder).qualified(folder).rstrip("/")
    options = {"pathGlobFilter": "*.edi", "recursiveFileLookup": True}
    files = build_file_stream_reader(spark, _BINARY_FILE_SCHEMA).load(
        root, "binaryFile", **options
    )
    # Filters on file metadata are evaluated before any file is opened.
    root_depth = len([segment for segment in root.split("/") if segment])
    is_top_level = f"size(split(_metadata.file_path, '/+')) = {root_depth + 1}"
    return _as_edi_files(
        files.where(
            f"{is_top_level} AND NOT contains(_metadata.file_name, ':')"
        ).selectExpr(
            "substring_index(path, '/', -1) AS file_name",
            "modificationTime AS received_at",
            "content AS file_bytes",
        )
    )


def unstreamed_edi_files(
    spark: SparkSession, folder: str, known_files: DataFrame
) -> DataFrame:
    """Read the EDI files that ``stream_edi_folder`` skips, except those in ``known_files``."""
    listing = _Listing(spark, folder)
    skipped_files = listing.files.where(f"{_IS_EDI} AND {_IS_SKIPPED_BY_STREAM}")
    return _as_edi_files(
        listing.read(skipped_files.join(known_files, "file_name", "left_anti"))
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one CSV drop, or all drops under a folder, into the ``csv_files`` schema.

    The ``folder`` column is the drop's relative path, or ``.`` for the root. A dataset that Spark
    wrote as ``OrderLine.csv/part-*.csv`` yields one row per part file, all under the dataset's name.
    Only the writers' working folders, ``_revisions`` and ``_temporary``, are excluded.
    """
    if is_parquet_path(folder):
        return read_parquet(spark, folder, CSV_FILES)
    listing = _Listing(spark, folder, recursive=True)
    csv_files = listing.files.where(
        f"endswith(file_name, '.csv') AND NOT {_IS_UNCOMMITTED}"
    )
    path_pattern = literal(r"(?s)^(?:(.*?)/)??([^/]*\.csv)(?:/part-[^/]+)?$")
    return listing.read(csv_files).selectExpr(
        f"coalesce(nullif(regexp_extract(file_name, {path_pattern}, 1), ''), '.') AS folder",
        f"regexp_extract(file_name, {path_pattern}, 2) AS file_name",
        f"{decode_utf8('file_bytes')} AS file_text",
    )
