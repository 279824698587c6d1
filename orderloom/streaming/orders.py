"""Load EDI files into the star schema as they arrive.

Each order and line comes from the earliest file that contains it, by ``received_at`` and file name.
Stored rows record their source file. If an earlier file arrives late, the affected rows are updated
and keep their ids, and no other row is rewritten.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.edi.orders import filter_accepted
from orderloom.functions.sql import first_matching_case, aliased_columns, struct_of
from orderloom.operators.keys import INSERTED
from orderloom.operators.versions import first_per_key, deduplicate_by_key
from orderloom.plans.dimensions import insert_missing_members
from orderloom.plans.edi_load import (
    SALES_FACT_COLUMNS,
    parse_for_load,
    quarantine_invalid,
    build_staging_rows,
)
from orderloom.plans.facts import with_party_ids
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_PRODUCT,
    CUSTOMERS,
    EDI_FILES,
    ORDER_NO,
    PRODUCTS,
    SOURCE_FILE_FIELDS,
    STG_CUSTOMER,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STG_PRODUCT,
    STORED_LINE,
    STORED_ORDER,
    Field,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.inbox import (
    is_parquet_path,
    stream_edi_folder,
    unstreamed_edi_files,
)
from orderloom.sources.scratch import (
    materialize_counted,
    materialize_table,
    temporary_steps,
)
from orderloom.streaming.runner import start_stream, await_queries
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.star import denormalize_sales
from orderloom.warehouse.store import Warehouse, open_trial

_PRECEDENCE_COLUMNS = [field.name for field in SOURCE_FILE_FIELDS]

# Copies of the files in a watched folder that Spark's file source cannot read.
_UNSTREAMED_FILES = replace(EDI_FILES, name="unstreamed_edi_files")
_RESCAN_INTERVAL_SECONDS = 60


def watch_edi_folder(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> None:
    """Load new ``*.edi`` files from a folder, either once or indefinitely at the given interval."""
    files = stream_edi_folder(warehouse.spark, folder)
    if is_parquet_path(folder):
        await_queries(start_edi_load(warehouse, files, every))
        return

    def ingest_unstreamed_files() -> None:
        with temporary_steps(warehouse.spark):
            new_files = unstreamed_edi_files(
                warehouse.spark, folder, warehouse.read(_UNSTREAMED_FILES)
            )
            missed_files, file_count = materialize_counted(new_files)
            if file_count:
                warehouse.append(_UNSTREAMED_FILES, missed_files)

    ingest_unstreamed_files()
    query = start_edi_load(
        warehouse, files.union(warehouse.stream(_UNSTREAMED_FILES)), every
    )
    try:
        while not query.awaitTermination(_RESCAN_INTERVAL_SECONDS):
            ingest_unstreamed_files()
    finally:
        query.stop()


def start_edi_load(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch of incoming files as one logged run."""

    def write_batch(batch: DataFrame, _batch_label: str) -> None:
        with logged_run(warehouse):
            _load_parsed_files(warehouse, batch)

    return start_stream(
        warehouse, "edi_load", parse_for_load(files), write_batch, every
    )


def _load_parsed_files(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Load one batch of files. Every step is idempotent, so a replay only writes missing rows."""
    staging = build_staging_rows(parsed, "received_at")
    staging[STG_ORDER_LINE], *_ = run_concurrently(
        warehouse.spark,
        lambda: _validate_lines_per_file(
            parsed, staging[STG_ORDER_LINE], staging[STG_ORDER_HEADER]
        ),
        lambda: insert_missing_members(
            warehouse, CUSTOMERS, filter_accepted(staging[STG_CUSTOMER])
        ),
        lambda: insert_missing_members(
            warehouse, PRODUCTS, filter_accepted(staging[STG_PRODUCT])
        ),
    )

    def store_facts() -> None:
        orders = _store_orders(warehouse, filter_accepted(staging[STG_ORDER_HEADER]))
        _store_lines(warehouse, filter_accepted(staging[STG_ORDER_LINE]), orders)

    run_concurrently(
        warehouse.spark,
        store_facts,
        lambda: quarantine_invalid(warehouse, parsed, staging),
    )


def _validate_lines_per_file(
    parsed: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Set a rejection ``reason`` on lines that have an invalid header or conflict within a file.

    Existing reasons are kept. Only the few files with duplicate line numbers get a conflict check.
    """
    key_columns = ["file_name", "line_no"]
    files_with_duplicates = parsed.where(
        "size(array_distinct(lines.line_no)) < size(lines)"
    )
    candidates = filter_accepted(
        build_staging_rows(files_with_duplicates)[STG_ORDER_LINE]
    ).drop("line_position", "reason")
    conflicts = (
        deduplicate_by_key(candidates, key_columns)
        .where("is_conflict")
        .select(*key_columns, "is_conflict")
    )
    invalid_headers = headers.where("reason IS NOT NULL").selectExpr(
        "file_name", "true AS header_unfit"
    )
    reason_expr = first_matching_case(
        unfit_header="header_unfit", conflict="is_conflict"
    )
    return (
        lines.join(materialize_table(conflicts), key_columns, "left")
        .join(materialize_table(invalid_headers), "file_name", "left")
        .select(
            *_PRECEDENCE_COLUMNS,
            *STG_ORDER_LINE.columns,
            *aliased_columns(reason=f"coalesce(reason, {reason_expr})"),
        )
    )


def _store_orders(warehouse: Warehouse, headers: DataFrame) -> DataFrame:
    """Upsert the batch's orders and return their numbers and ids, scanning existing orders once."""
    earliest_headers = first_per_key(
        headers.drop("reason"), STG_ORDER_HEADER.natural_key, _PRECEDENCE_COLUMNS
    )
    existing = get_orders_in_batch(warehouse.read(STORED_ORDER), headers)
    incoming = with_party_ids(earliest_headers, warehouse.read(CORE_CUSTOMER))
    inserted = _upsert_earliest(warehouse, STORED_ORDER, incoming, existing)
    return existing.select(ORDER_NO, "order_id").union(
        inserted.select(ORDER_NO, "order_id")
    )


def _store_lines(warehouse: Warehouse, lines: DataFrame, orders: DataFrame) -> None:
    incoming = (
        first_per_key(
            lines.drop("reason"), STG_ORDER_LINE.natural_key, _PRECEDENCE_COLUMNS
        )
        .join(orders, ORDER_NO)
        .join(warehouse.read(CORE_PRODUCT).select("sku", "product_id"), "sku")
    )
    _upsert_earliest(
        warehouse,
        STORED_LINE,
        incoming,
        get_lines_for_orders(orders, warehouse.read(STORED_LINE)),
    )


def _upsert_earliest(
    warehouse: Warehouse, table: Table, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Upsert incoming rows, giving the earliest file precedence, and return the inserted rows.

    Rows written by a batch load have no source file and are never updated.
    """
    key_columns = list(table.natural_key)
    rank_expr = struct_of(_PRECEDENCE_COLUMNS)
    preserved_columns = [
        column for column in (table.id_column, "created_at") if column in table.columns
    ]
    previous = existing.selectExpr(
        *key_columns,
        f"{rank_expr} AS old_rank",
        f"{struct_of(preserved_columns)} AS old",
    )

    def build_value_expr(field: Field) -> str:
        if field.name in preserved_columns:
            return f"coalesce(old.{field.name}, {field.default})"
        return field.name if field.name in incoming.columns else field.default

    outcome_expr = first_matching_case(
        inserted="old IS NULL", updated=f"{rank_expr} < old_rank"
    )
    classified = incoming.join(previous, key_columns, "left").selectExpr(
        *(
            f"CAST({build_value_expr(field)} AS {field.type}) AS {field.name}"
            for field in table.fields
        ),
        f"{outcome_expr} AS outcome",
    )
    changes = warehouse.assign_ids(
        table, classified.where("outcome IS NOT NULL"), key_columns
    )
    if changes.counts["updated"]:
        warehouse.update(table, changes.rows.where("outcome = 'updated'"))
    if changes.counts[INSERTED]:
        warehouse.append(table, changes.inserted)
    return changes.inserted


def get_streamed_sales(warehouse: Warehouse) -> DataFrame:
    """Return the stored sales with natural keys in place of ids and each line's source file."""
    sales = denormalize_sales(warehouse, warehouse.read(STORED_LINE))
    return sales.select(*SALES_FACT_COLUMNS, "file_name")


def stream_edi_to_sales_facts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the inbox into an empty trial warehouse and return its sales."""
    warehouse = open_trial(spark, location)
    start_edi_load(warehouse, warehouse.source.stream(EDI_FILES)).awaitTermination()
    return get_streamed_sales(warehouse)
