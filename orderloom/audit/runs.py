"""Reports on the run log: the state of each run, daily health, overlaps, outages and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import (
    literal,
    micros_between,
    aliased_columns,
    seconds_between,
    utc_day,
)
from orderloom.operators.intervals import find_covering_interval
from orderloom.operators.ordered import middle_values, with_preceding
from orderloom.schema import CORE_ORDER, RUN_LOG
from orderloom.sources.scratch import materialize
from orderloom.warehouse.runs import LOAD_COMPLETE, UPSERT_COMPLETE
from orderloom.warehouse.star import order_values
from orderloom.warehouse.store import open_tables

# A run's current record is the one with the latest finished_at; nulls sort first.
LATEST_RECORD_EXPR = "max(struct(finished_at, status, message, started_at))"


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest record for each run, regardless of row order or duplicates."""
    return (
        run_log.groupBy("run_id")
        .agg(*aliased_columns(record=LATEST_RECORD_EXPR))
        .select("run_id", "record.*")
    )


def audit_current_state(spark: SparkSession, location: str) -> DataFrame:
    """Return each run's latest record, duration and number of distinct versions."""
    versions = open_tables(spark, location).read(RUN_LOG).distinct()
    runs = versions.groupBy("run_id").agg(
        *aliased_columns(record=LATEST_RECORD_EXPR, versions="count(*)")
    )
    return runs.selectExpr(
        "run_id",
        "record.started_at",
        "record.finished_at",
        "record.status",
        "record.message",
        f"{seconds_between('record.started_at', 'record.finished_at')} AS duration_seconds",
        "versions",
    )


def audit_daily_health(spark: SparkSession, location: str) -> DataFrame:
    """Report daily counts of successful, failed and unfinished runs, and load durations."""
    is_load = f"status = 'SUCCESS' AND message = '{LOAD_COMPLETE}'"
    runs = get_latest_runs(open_tables(spark, location).read(RUN_LOG)).selectExpr(
        f"{utc_day('started_at')} AS run_day",
        "status",
        f"IF({is_load}, {micros_between('started_at', 'finished_at')}, NULL) AS load_micros",
    )
    daily_stats = runs.groupBy("run_day").agg(
        *aliased_columns(
            run_count="count(*)",
            succeeded="count_if(status = 'SUCCESS')",
            failed="count_if(status = 'FAILED')",
            load_count="count(load_micros)",
            longest="max(load_micros)",
        )
    )
    return daily_stats.join(
        middle_values(runs, ["run_day"], "load_micros"), "run_day", "left"
    ).selectExpr(
        "run_day",
        "run_count",
        "succeeded",
        "failed",
        "run_count - succeeded - failed AS unfinished",
        "failed / run_count AS failure_share",
        "load_count",
        "(lower + upper) / 2e6 AS median_load_seconds",
        "longest / 1e6 AS max_load_seconds",
    )


def audit_overlapping_runs(spark: SparkSession, location: str) -> DataFrame:
    """Find runs that overlapped with others and may have hit race conditions.

    Uses a sweep line to avoid a self-join. The runs that overlap a given run are those that
    start before it ends, minus those that have ended by the time it starts.
    """
    runs = get_latest_runs(open_tables(spark, location).read(RUN_LOG))
    # Order for equal timestamps: ends, starts, then probes that read the counts for each new run.
    end, start, probe = range(3)
    events = runs.where("finished_at > started_at").selectExpr(
        "run_id",
        "status",
        f"stack(3, finished_at, {end}, started_at, {start}, started_at, {probe}) AS (moment, kind)",
    )
    running_counts = with_preceding(
        events,
        group_by=[],
        order_by=["moment", "kind", "run_id"],
        sums={"started": f"int(kind = {start})", "ended": f"int(kind = {end})"},
    )
    at_start = f"FILTER (WHERE kind = {probe})"
    at_end = f"FILTER (WHERE kind = {end})"
    overlaps = running_counts.groupBy("run_id", "status").agg(
        *aliased_columns(
            overlapping_runs=f"max(started) {at_end} - max(ended) {at_start} - 1",
            active_at_start=f"max(started - ended) {at_start} - 1",
        )
    )
    return overlaps.where("overlapping_runs > 0")


def audit_failure_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Report outages: streaks of consecutive failed runs and their recovery times."""
    runs = get_latest_runs(open_tables(spark, location).read(RUN_LOG))
    finished_runs = runs.where("status IN ('SUCCESS', 'FAILED')").selectExpr(
        "run_id",
        "started_at",
        "status = 'FAILED' AS failed",
        "IF(failed, message, NULL) AS error",
    )
    # A streak and the success that ends it have the same number of preceding successes.
    with_streak_id = with_preceding(
        finished_runs, [], ["started_at", "run_id"], sums={"streak": "int(NOT failed)"}
    )
    streaks = with_streak_id.groupBy("streak").agg(
        *aliased_columns(
            opening="min(struct(started_at, run_id, error)) FILTER (WHERE failed)",
            closing="max(struct(started_at, run_id)) FILTER (WHERE failed)",
            failed_runs="count_if(failed)",
            recovered_at="max(started_at) FILTER (WHERE NOT failed)",
        )
    )
    return streaks.where("failed_runs > 0").selectExpr(
        "opening.run_id AS first_run_id",
        "closing.run_id AS last_run_id",
        "failed_runs",
        "opening.started_at AS began_at",
        "recovered_at",
        "opening.error AS first_error",
    )


def orders_per_load_run(spark: SparkSession, location: str) -> DataFrame:
    """Attribute orders to the run that was active when they were written, and count them per run.

    If several runs were active, the most recently started is used. Unmatched orders get a null run.
    """
    tables = open_tables(spark, location)
    upsert_messages = ", ".join(map(literal, UPSERT_COMPLETE.values()))
    run_intervals = (
        get_latest_runs(tables.read(RUN_LOG))
        .where(f"message IS NULL OR message NOT IN ({upsert_messages})")
        .selectExpr("started_at", "finished_at", "struct(started_at, run_id, status)")
        .toDF("first", "last", "payload")
    )
    timestamps = tables.read(CORE_ORDER).selectExpr("created_at AS moment")
    run_lookup = materialize(find_covering_interval(timestamps, run_intervals)).toDF(
        "created_at", "run"
    )
    orders = order_values(tables, keep_empty=True).join(
        run_lookup, "created_at", "left"
    )
    return orders.groupBy("run.run_id", "run.status").agg(
        *aliased_columns(
            order_count="count(*)",
            empty_orders="count_if(line_count IS NULL)",
            line_count="coalesce(sum(line_count), 0)",
        )
    )
