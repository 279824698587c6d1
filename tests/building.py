"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import (
    CSV_FILES,
    DECIMAL,
    EDI_FILES,
    UPSERT_CALLS,
    WAREHOUSE_TABLES,
    Table,
)
from orderloom.warehouse.store import Warehouse

INPUT_TABLES = {
    table.name: table
    for table in (EDI_FILES, CSV_FILES, UPSERT_CALLS, *WAREHOUSE_TABLES)
}
DAY = date(2026, 1, 5)
NOON = datetime(2026, 1, 5, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    DECIMAL: pa.decimal128(18, 4),
}


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the table's column order.

    Trailing nulls may be omitted, and decimals may be given as plain numbers.
    """
    fields, rows = table.as_exported().fields, list(rows)
    arrays = {}
    for index, field in enumerate(fields):
        values = [row[index] if index < len(row) else None for row in rows]
        if field.type == DECIMAL:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        arrays[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    return pa.table(arrays)


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Build a DataFrame from per-column values, with types inferred by Arrow."""
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in values.items()})
    )


def write_export(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write a Parquet export from rows keyed by table name. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(table, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def overwrite_tables(warehouse: Warehouse, **rows: Iterable[tuple]) -> None:
    """Overwrite each named table with the given rows."""
    for name, table_rows in rows.items():
        warehouse.replace(
            INPUT_TABLES[name], make_df(warehouse.spark, INPUT_TABLES[name], table_rows)
        )


def make_order_file(
    order_no: str, *lines: tuple, buyer: str = "B", day: str = "20260105"
) -> bytes:
    """Build a synthetic EDIFACT order from ``(line_no, sku, quantity, price)`` tuples."""
    segments = [
        "UNH+1+ORDERS",
        f"BGM+220+{order_no}+9",
        f"DTM+137:{day}:102",
        f"NAD+BY+{buyer}::92",
    ]
    for line_no, sku, quantity, price in lines:
        segments += [
            f"LIN+{line_no}++{sku}:SA",
            f"QTY+21:{quantity}",
            f"PRI+AAA:{price}",
        ]
    return "".join(
        f"{s}'\n" for s in (*segments, f"UNT+{len(segments) + 1}+1")
    ).encode()
