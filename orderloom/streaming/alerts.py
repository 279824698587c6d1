"""Streaming alerts for failed, stuck or slow runs in the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.audit.runs import LATEST_RECORD_EXPR
from orderloom.functions.sql import first_matching_case, micros_between, aliased_columns
from orderloom.schema import RUN_LOG, Field, Table
from orderloom.streaming.runner import start_stream
from orderloom.warehouse.store import Warehouse, open_trial

RUN_ALERTS = Table(
    "run_alerts",
    "reports",
    (
        Field("run_id", "bigint"),
        Field("alert", "string"),
        Field("started_at", "timestamp"),
        Field("message", "string"),
    ),
)

# Runs that have an alert or may still trigger one, plus the run with the latest event time.
_WATCHED_RUNS = Table(
    "watched_runs",
    "reports",
    (*RUN_LOG.fields, Field("last_seen", "timestamp"), Field("alert", "string")),
)

_RUN_TIMEOUT_MICROS = 3600 * 10**6


def start_run_alerts(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``RUN_ALERTS`` up to date, clearing alerts that a later record invalidates.

    Timeouts use the log's latest event time, not wall-clock time, so replays give the same alerts.
    """
    runs = log.groupBy("run_id").agg(
        *aliased_columns(
            record=LATEST_RECORD_EXPR,
            last_seen="max(greatest(started_at, finished_at))",
        )
    )
    alert_expr = first_matching_case(
        failed="status = 'FAILED'",
        stuck="finished_at IS NULL"
        f" AND {micros_between('started_at', 'clock')} > {_RUN_TIMEOUT_MICROS}",
        slow=f"{micros_between('started_at', 'finished_at')} > {_RUN_TIMEOUT_MICROS}",
    )

    def write_batch(updated_runs: DataFrame, _batch_label: str) -> None:
        updated_runs = updated_runs.select("run_id", "record.*", "last_seen")
        watched_runs = warehouse.read(_WATCHED_RUNS).drop("alert")
        merged_runs = watched_runs.join(
            updated_runs, "run_id", "left_anti"
        ).unionByName(updated_runs)
        runs_to_watch = (
            merged_runs.withColumn(
                "clock", merged_runs.selectExpr("max(last_seen)").scalar()
            )
            .selectExpr("*", f"{alert_expr} AS alert")
            .where("alert IS NOT NULL OR finished_at IS NULL OR last_seen = clock")
        )
        warehouse.replace(_WATCHED_RUNS, runs_to_watch)
        warehouse.replace(
            RUN_ALERTS, warehouse.read(_WATCHED_RUNS).where("alert IS NOT NULL")
        )

    return start_stream(warehouse, "run_alerts", runs, write_batch, every)


def stream_run_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the run log and return alerts for runs that failed, are stuck or took over an hour."""
    warehouse = open_trial(spark, location)
    start_run_alerts(warehouse, warehouse.source.stream(RUN_LOG)).awaitTermination()
    return warehouse.read(RUN_ALERTS)
