"""Spark helpers for the operators: reading tables, running Arrow UDFs and checkpointing stages."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, xxhash64

from orderloom.llm.arrays import BATCH_BYTES, batch_slices, byte_view
from orderloom.operators.layout import ensure_parallelism
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.scratch import materialize_table, create_scratch_folder

ROW_KEY = ["id_hash", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, location: str, name: str, *columns: str
) -> DataFrame:
    """Read columns from ``<location>/<name>.parquet`` with enough partitions to use every core."""
    return ensure_parallelism(
        spark.read.parquet(f"{location}/{name}.parquet").select(*columns)
    )


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key(documents: DataFrame) -> list[Column]:
    """Build a composite hash key that distinguishes documents with null or duplicate ``doc_id``."""
    hashes = (xxhash64(documents[column]) for column in ("doc_id", "text"))
    return [hash_col.alias(name) for hash_col, name in zip(hashes, ROW_KEY)]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns of the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        name: struct_df[temp_col][name]
        for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Materialize a stage in the shared checkpoint folder and clean up its upstream shuffle files.

    These files hold copies of the corpus and would otherwise remain until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one array per input column."""
    _ship_library(SparkSession.active().sparkContext)

    def apply(*arrays):
        return func(*arrays)

    return arrow_udf(apply, return_type)(*inputs)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to sanitized text as a scalar Arrow UDF, in batches of similar byte size."""

    def apply(texts: pa.Array) -> pa.Array:
        _, offsets = byte_view(texts)
        return pa.concat_arrays(
            [func(texts[rows]) for rows in batch_slices(offsets, batch_bytes)]
        )

    return apply_arrow_udf(apply, return_type, sanitize_text(column))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the DataFrame's Arrow record batches."""

    def apply(batches):
        for batch in batches:
            yield from func(batch)

    return map_partitions(df, apply, schema)


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this package to the executors. If it was imported from a zip, they already have it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)
