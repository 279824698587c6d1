"""Reconciliation of every inbox file against the warehouse to detect data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.edi.orders import order_lines, parse_edi_files
from orderloom.edi.segments import IS_EDI_FILE
from orderloom.functions.sql import NET_AMOUNT, first_matching_case, aliased_columns
from orderloom.plans.edi_load import load_edi_files
from orderloom.schema import (
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    EDI_FILES,
    ORDER_NO,
    STG_ORDER_LINE,
    Field,
    Table,
)
from orderloom.sources.export import conform_to_schema
from orderloom.sources.inbox import read_edi_folder
from orderloom.sources.scratch import materialize_table
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.store import Warehouse, open_trial

INBOX_LEDGER = Table(
    "inbox_ledger",
    "reports",
    (
        Field("file_name", "string"),
        Field("outcome", "string", default="'ignored'"),
        Field(ORDER_NO, "string"),
        Field("line_count", "bigint", default="0"),
        Field("lines_found", "bigint", default="0"),
        Field("missing_amount", "decimal(38,2)", default="0"),
    ),
)


def write_ledger(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite ``INBOX_LEDGER`` with one row per file and return it, without loading the files.

    The outcome is ``ignored`` (by file name), ``rejected`` (by the parser), ``order_missing``,
    ``lines_missing`` or ``present``. A line counts as found if a warehouse line matches all its
    values, regardless of source file. ``missing_amount`` is the net amount of the unmatched lines.
    """
    parsed = parse_edi_files(files).select("file_name", "reason", ORDER_NO, "lines")
    parsed = materialize_table(parsed)
    orders = get_orders_in_batch(
        warehouse.read(CORE_ORDER).select(ORDER_NO, "order_id"), parsed
    )
    loaded_lines = (
        get_lines_for_orders(orders, warehouse.read(CORE_ORDER_LINE))
        .join(warehouse.read(CORE_PRODUCT), "product_id")
        .selectExpr(*STG_ORDER_LINE.columns, "true AS is_found")
    )
    totals = (
        order_lines(parsed, "file_name")
        .join(loaded_lines.distinct(), STG_ORDER_LINE.columns, "left")
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                lines_found="count(is_found)",
                missing_amount=f"sum(IF(is_found, 0, {NET_AMOUNT}))",
            )
        )
    )
    outcome = first_matching_case(
        rejected="reason IS NOT NULL",
        order_missing="is_loaded IS NULL",
        lines_missing="lines_found < line_count",
        present="true",
    )
    reconciled = (
        parsed.join(
            orders.selectExpr(ORDER_NO, "true AS is_loaded").distinct(),
            ORDER_NO,
            "left",
        )
        .join(totals, "file_name", "left")
        .selectExpr(
            "file_name",
            f"{outcome} AS outcome",
            f"IF(reason IS NULL, {ORDER_NO}, NULL) AS {ORDER_NO}",
            *(f"coalesce({column}, 0) AS {column}" for column in totals.columns[1:]),
        )
    )
    ignored = conform_to_schema(
        files.where(f"NOT {IS_EDI_FILE}").select("file_name"), INBOX_LEDGER
    )
    with warehouse.turn(INBOX_LEDGER):
        warehouse.replace(INBOX_LEDGER, reconciled.union(ignored))
    return warehouse.read(INBOX_LEDGER)


def check_inbox_folder(
    spark: SparkSession, folder: str, warehouse_location: str
) -> DataFrame:
    """Write the ledger for every top-level file in a folder, regardless of name, size or age."""
    files = read_edi_folder(spark, folder, with_others=True)
    return write_ledger(Warehouse(spark, warehouse_location), files)


def edi_inbox_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Load the inbox into an empty trial warehouse and reconcile each file against the result."""
    warehouse = open_trial(spark, location)
    files = warehouse.source.read(EDI_FILES)
    load_edi_files(warehouse, files)
    return write_ledger(warehouse, files)
