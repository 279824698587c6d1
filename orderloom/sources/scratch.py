"""Scratch space in the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

Intermediate results are stored there, which truncates their lineage and protects them from executor
loss. The subfolders created here are deleted when the application ends.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.sources.filesystem import FileSystem

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)
_checkpoint_folder_lock = threading.Lock()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating one in the SQL warehouse if none is configured."""
    context = spark.sparkContext
    with _checkpoint_folder_lock:
        if not context.getCheckpointDir():
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if not folder:
                folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch-{uuid.uuid4().hex}"
                if folder.startswith("file:") and not context.master.startswith(
                    "local"
                ):
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder that executors share"
                    )
                FileSystem(spark, folder).make_temporary_folder(folder)
            context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application ends, and return its path."""
    path = f"{_get_checkpoint_folder(spark)}/{prefix}_{uuid.uuid4().hex}"
    FileSystem(spark, path).make_temporary_folder(path)
    return path


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized inside the block when it exits.

    Streaming queries wrap each micro-batch in this, since the application may run indefinitely.
    """
    folder = f"{_get_checkpoint_folder(spark)}/batch_{uuid.uuid4().hex}"
    with FileSystem(spark, folder).short_lived_folder(folder):
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute and store a DataFrame so it can be reused without recomputation."""
    if _steps_folder.get():
        return materialize_table(rows)
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(
    rows: DataFrame, session: SparkSession | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back in ``session`` (by default, its own).

    This is slower to write than a checkpoint, but allows column pruning and gives the optimizer
    the true size, so a join broadcasts the table exactly when it is small.
    """
    spark = session or rows.sparkSession
    path = f"{_steps_folder.get() or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    # Dictionary encoding costs more time than it saves for such a short-lived table.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, computed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *aliased_columns(row_count="count(*)"))
    )
    return materialized, observation.get["row_count"]
