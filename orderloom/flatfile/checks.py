"""Pre-load validation of CSV drops that tells senders what to fix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.flatfile.records import (
    FILE_KEY,
    get_file_statuses,
    split_records,
    get_invalid_values,
)
from orderloom.functions.sql import first_matching_case, aliased_columns
from orderloom.functions.text import to_int
from orderloom.schema import (
    CORE_ORDER,
    CORE_ORDER_LINE,
    CSV_FILES,
    ORDER_NO,
    STG_CUSTOMER,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STG_PRODUCT,
    Field,
    Table,
)
from orderloom.sources.scratch import materialize, materialize_table
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.quarantine import quarantine, get_quarantine_table
from orderloom.warehouse.store import Warehouse, open_tables, open_trial

CSV_RECORDS = Table(
    "csv_records",
    "inbox",
    (
        Field("folder", "string"),
        Field("file_name", "string"),
        Field("record_no", "bigint"),
        Field("column_name", "string"),
        Field("texts", "array<string>"),
    ),
)


def quarantine_invalid_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Quarantine each invalid value with its file, record number and full record."""
    quarantine(
        warehouse,
        CSV_RECORDS,
        get_invalid_values(records).withColumnRenamed("fault", "reason"),
    )


def csv_value_faults(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine and list every CSV value that is missing, too long or of the wrong type."""
    warehouse = open_trial(spark, location)
    quarantine_invalid_records(
        warehouse, split_records(warehouse.source.read(CSV_FILES))
    )
    return warehouse.read(get_quarantine_table(CSV_RECORDS)).selectExpr(
        *FILE_KEY, "record_no", "column_name", "reason AS fault", "bad_value"
    )


def csv_drop_strict_check(spark: SparkSession, location: str) -> DataFrame:
    """Predict, for each drop in isolation, which strict load step would fail on a duplicate key."""
    tables = open_tables(spark, location)
    files = tables.read(CSV_FILES)
    key_counts = _count_natural_keys(files)

    def get_key_counts(table: Table) -> DataFrame:
        table_keys = key_counts.where(f"file_name = '{table.csv_name}'")
        return table_keys.withColumnRenamed("key_text", table.natural_key[0])

    headers = get_key_counts(STG_ORDER_HEADER)
    lines = get_key_counts(STG_ORDER_LINE)
    orders = get_orders_in_batch(
        tables.read(CORE_ORDER).select(ORDER_NO, "order_id"), headers, lines
    )
    header_flags = headers.selectExpr("folder", ORDER_NO, "true AS has_header")
    keys_by_step = {
        "customers": get_key_counts(STG_CUSTOMER),
        "products": get_key_counts(STG_PRODUCT),
        "orders": headers.join(orders, ORDER_NO, "left_anti"),
        "lines": lines.join(orders, ORDER_NO, "left")
        .join(header_flags, ["folder", ORDER_NO], "left")
        .where("order_id IS NOT NULL OR has_header")
        .join(
            get_lines_for_orders(orders, tables.read(CORE_ORDER_LINE)),
            [ORDER_NO, "line_no"],
            "left_anti",
        ),
    }
    step_counts = [
        df.selectExpr("folder", f"'{step}'", "copies")
        for step, df in keys_by_step.items()
    ]
    all_drops = files.selectExpr(
        "folder", "CAST(NULL AS STRING) AS step", "0L AS copies"
    )
    failed_step = first_matching_case(
        **{step: f"any(step = '{step}' AND copies > 1)" for step in keys_by_step}
    )
    return (
        reduce(DataFrame.union, step_counts, all_drops)
        .groupBy("folder")
        .agg(
            *aliased_columns(
                status=f"IF({failed_step} IS NULL, 'SUCCESS', 'FAILED')",
                failed_step=failed_step,
                new_headers="sum(IF(step = 'orders', copies, 0))",
                new_lines="sum(IF(step = 'lines', copies, 0))",
            )
        )
    )


def _count_natural_keys(files: DataFrame) -> DataFrame:
    """Count the occurrences (``copies``) of each natural key in each drop's valid files."""
    records = materialize(split_records(files))
    rejected_files = materialize_table(
        get_file_statuses(records).where("load_status = 'refused'")
    )
    line_no = f"IF(file_name = '{STG_ORDER_LINE.csv_name}', {to_int('texts[1]')}, NULL)"
    key_columns = aliased_columns(key_text="texts[0]", line_no=line_no)
    counts = (
        records.where("record_no > 0")
        .groupBy(*FILE_KEY, *key_columns)
        .agg(*aliased_columns(copies="count(*)"))
    )
    return materialize(counts.join(rejected_files, FILE_KEY, "left_anti"))
