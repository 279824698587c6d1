"""Append-only run log. The latest row for a run supersedes its earlier rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from orderloom.operators.keys import INSERTED, mark_as_inserted
from orderloom.schema import RUN_LOG
from orderloom.session import single_row
from orderloom.warehouse.store import Warehouse

# Fixed success messages; the audit reports use them to identify the type of run.
LOAD_COMPLETE = "Load complete"
UPSERT_COMPLETE = {"customer": "Customer upserted", "product": "Product upserted"}

_MAX_MESSAGE_LENGTH = RUN_LOG.fields[-1].max_length


def format_error_message(error: BaseException) -> str:
    """Format an exception, truncated to fit the run log's message column."""
    return f"{type(error).__name__}: {error}"[:_MAX_MESSAGE_LENGTH]


@contextmanager
def logged_run(
    warehouse: Warehouse, success: str = LOAD_COMPLETE
) -> Iterator[datetime]:
    """Log the enclosed block as STARTED and then as SUCCESS, or as FAILED before re-raising.

    Holds the load lock for the duration of the block and yields the run's start time.
    """

    def log_status(**fields: object) -> None:
        warehouse.append(RUN_LOG, single_row(warehouse.spark, **run, **fields))

    with warehouse.turn():
        with warehouse.turn(RUN_LOG):
            run = {
                "run_id": warehouse.highest_id(RUN_LOG) + 1,
                "started_at": datetime.now(UTC),
            }
            log_status(status="STARTED")
        try:
            yield run["started_at"]
        except BaseException as error:
            log_status(
                status="FAILED",
                finished_at=datetime.now(UTC),
                message=format_error_message(error),
            )
            raise
        log_status(status="SUCCESS", finished_at=datetime.now(UTC), message=success)


@contextmanager
def logged_together(warehouse: Warehouse, runs: DataFrame) -> Iterator[None]:
    """Log one run per row as STARTED, then with the row's ``status`` and ``message`` on exit.

    If the block raises, every run is logged as FAILED. The runs execute as one batch and cannot
    race, so they get consecutive intervals: one microsecond each, with the last run covering the
    remaining time.
    """
    with warehouse.turn(RUN_LOG):
        first_id = warehouse.highest_id(RUN_LOG) + 1
        batch_start = lit(datetime.now(UTC))
        runs_with_ids = warehouse.assign_ids(RUN_LOG, mark_as_inserted(runs))
        run_index = col("run_id") - first_id

        def offset_timestamp(offset_micros: Column) -> Column:
            return timestamp_micros(unix_micros(batch_start) + offset_micros)

        def log_status(**fields: Column) -> None:
            log_df = runs_with_ids.rows.withColumns(
                {"started_at": offset_timestamp(run_index)} | fields
            )
            warehouse.append(RUN_LOG, log_df)

        log_status(status=lit("STARTED"), message=lit(None))

    def get_finish_time() -> Column:
        is_last = run_index == runs_with_ids.counts[INSERTED] - 1
        return greatest(
            offset_timestamp(run_index + 1), when(is_last, lit(datetime.now(UTC)))
        )

    try:
        yield
    except Exception as error:
        log_status(
            finished_at=get_finish_time(),
            status=lit("FAILED"),
            message=lit(format_error_message(error)),
        )
        raise
    log_status(finished_at=get_finish_time())


def log_milestones(warehouse: Warehouse, milestones_df: DataFrame) -> None:
    """Log each row's ``status`` and ``message`` as a zero-duration run at the current time."""
    now = lit(datetime.now(UTC))
    runs = mark_as_inserted(
        milestones_df.withColumns({"started_at": now, "finished_at": now})
    )
    with warehouse.turn(RUN_LOG):
        warehouse.append(RUN_LOG, warehouse.assign_ids(RUN_LOG, runs).rows)
