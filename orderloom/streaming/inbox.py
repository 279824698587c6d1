"""Streaming jobs for the EDI inbox: hourly intake, file deduplication and sender sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.edi.orders import with_parsed_order
from orderloom.edi.segments import IS_EDI_FILE
from orderloom.functions.sql import (
    NET_AMOUNT,
    micros_between,
    aliased_columns,
    period_start,
    utc_day,
)
from orderloom.operators.layout import sieve
from orderloom.operators.versions import first_per_key
from orderloom.schema import EDI_FILES, Field, Table
from orderloom.streaming.runner import start_stream
from orderloom.warehouse.store import Warehouse, open_trial

HOURLY_INTAKE = Table(
    "hourly_intake",
    "reports",
    (
        Field("hour_start", "timestamp"),
        Field("file_count", "bigint"),
        Field("byte_count", "bigint"),
        Field("skipped_files", "bigint"),
        Field("rejected_files", "bigint"),
        Field("order_files", "bigint"),
        Field("line_count", "bigint"),
        Field("net_amount", "decimal(38,2)"),
    ),
)

DISTINCT_FILES = Table(
    "distinct_edi_files",
    "inbox",
    (
        *EDI_FILES.fields,
        Field("content_sha256", "string"),
        Field("byte_count", "bigint"),
    ),
)

SENDER_SESSIONS = Table(
    "sender_sessions",
    "reports",
    (
        Field("sender", "string"),
        Field("session_start", "timestamp"),
        Field("session_end", "timestamp"),
        Field("file_count", "bigint"),
        Field("byte_count", "bigint"),
    ),
)

_SESSION_GAP_SECONDS = 30 * 60


def start_hourly_intake(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``HOURLY_INTAKE`` up to date. It has one row per hour, so it is fully overwritten."""
    file_lines = with_parsed_order(files).selectExpr(
        f"{period_start('received_at', 3600)} AS hour_start",
        "length(file_bytes) AS size",
        f"{IS_EDI_FILE} AS is_edi",
        "reason",
        f"posexplode_outer(IF({IS_EDI_FILE} AND reason IS NULL, lines, NULL)) AS (before, line)",
    )
    file_lines = file_lines.selectExpr(
        "*", "line.*", "coalesce(before, 0) = 0 AS stands_for_file"
    )
    hourly_totals = file_lines.groupBy("hour_start").agg(
        *aliased_columns(
            file_count="count_if(stands_for_file)",
            byte_count="sum(IF(stands_for_file, size, 0))",
            skipped_files="count_if(NOT is_edi)",
            rejected_files="count_if(is_edi AND reason IS NOT NULL)",
            order_files="count_if(stands_for_file AND is_edi AND reason IS NULL)",
            line_count="count(before)",
            net_amount=f"coalesce(sum({NET_AMOUNT}), 0)",
        )
    )

    def write_batch(updated_hours: DataFrame, _batch_label: str) -> None:
        unchanged_hours = warehouse.read(HOURLY_INTAKE).join(
            updated_hours, "hour_start", "left_anti"
        )
        warehouse.replace(HOURLY_INTAKE, unchanged_hours.unionByName(updated_hours))

    return start_stream(warehouse, "hourly_intake", hourly_totals, write_batch, every)


def start_resend_filter(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append ``*.edi`` files to ``DISTINCT_FILES``, deduplicated by sender and content hash.

    The table itself serves as the deduplication state. Duplicates within a batch are removed by
    aggregation, since streaming ``dropDuplicates`` would shuffle all copies of a file to one task.
    """
    hashed_files = files.where(IS_EDI_FILE).selectExpr(
        "*",
        "sha2(file_bytes, 256) AS content_sha256",
        "length(file_bytes) AS byte_count",
    )
    content_key_expr = "struct(sender, content_sha256) AS content"

    def write_batch(batch: DataFrame, _batch_label: str) -> None:
        batch = batch.selectExpr("*", content_key_expr)
        existing_keys = sieve(
            warehouse.read(DISTINCT_FILES).selectExpr(content_key_expr),
            batch,
            "content",
        )
        new_files = batch.join(existing_keys, "content", "left_anti")
        key_columns = ["sender", "content_sha256"]
        order_by = ["received_at", "file_name"]
        warehouse.append(
            DISTINCT_FILES, first_per_key(new_files, key_columns, order_by)
        )

    return start_stream(warehouse, "resend_filter", hashed_files, write_batch, every)


def start_sender_sessions(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``SENDER_SESSIONS`` up to date, partitioned by session end date.

    A batch can only change sessions that end at most one session gap before its earliest file, so
    earlier partitions are neither read nor rewritten.
    """
    single_file_sessions = files.where("sender IS NOT NULL").selectExpr(
        "sender",
        "received_at AS session_start",
        "received_at AS session_end",
        "1L AS file_count",
        "bigint(length(file_bytes)) AS byte_count",
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        if warehouse.finish_write(SENDER_SESSIONS, batch_label):
            return
        cutoff_expr = f"min(session_start) - INTERVAL {_SESSION_GAP_SECONDS} SECONDS"
        first_day = batch.selectExpr(f"string({utc_day(cutoff_expr)})").first()[0]
        recent_sessions = warehouse.read_with_parts(SENDER_SESSIONS).where(
            f"part >= '{first_day}'"
        )
        sessions = merge_sessions(recent_sessions.drop("part").union(batch))
        warehouse.replace_parts(
            SENDER_SESSIONS,
            sessions.selectExpr("*", f"string({utc_day('session_end')}) AS part"),
            batch_label,
            emptied=[
                day for day in warehouse.parts(SENDER_SESSIONS) if day >= first_day
            ],
        )

    return start_stream(
        warehouse, "sender_sessions", single_file_sessions, write_batch, every
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each sender's sessions, of one or more files, that are at most the session gap apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This limits the window input to 48 rows per sender and day, regardless of the file count.
    """
    aggregations = aliased_columns(
        session_start="min(session_start)",
        session_end="max(session_end)",
        file_count="sum(file_count)",
        byte_count="sum(byte_count)",
    )
    window_spec = "PARTITION BY sender ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = f"{micros_between(max_previous_end, 'session_start')} > {_SESSION_GAP_SECONDS * 10**6}"
    return (
        sessions.groupBy(
            "sender",
            *aliased_columns(
                period=period_start("session_start", _SESSION_GAP_SECONDS)
            ),
        )
        .agg(*aggregations)
        .selectExpr("*", f"{is_new_session} AS opens_session")
        .selectExpr("*", f"count_if(opens_session) OVER ({window_spec}) AS session_no")
        .groupBy("sender", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


def stream_hourly_intake(spark: SparkSession, location: str) -> DataFrame:
    """Stream the inbox into hourly metrics: files, bytes, rejections, lines and order value."""
    warehouse = open_trial(spark, location)
    start_hourly_intake(
        warehouse, warehouse.source.stream(EDI_FILES)
    ).awaitTermination()
    return warehouse.read(HOURLY_INTAKE)


def stream_drop_resent_files(spark: SparkSession, location: str) -> DataFrame:
    """Stream the inbox through the resend filter and return the deduplicated files."""
    warehouse = open_trial(spark, location)
    start_resend_filter(
        warehouse, warehouse.source.stream(EDI_FILES)
    ).awaitTermination()
    return warehouse.read(DISTINCT_FILES).select(
        "sender", "content_sha256", "byte_count", "file_name", "received_at"
    )


def stream_sender_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Stream the inbox and sessionize each sender's files with a 30-minute inactivity gap."""
    warehouse = open_trial(spark, location)
    start_sender_sessions(
        warehouse, warehouse.source.stream(EDI_FILES)
    ).awaitTermination()
    return warehouse.read(SENDER_SESSIONS)
