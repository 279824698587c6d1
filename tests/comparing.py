"""Helpers for comparing job output against reference SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.audit.runs import get_latest_runs
from orderloom.plain_sql import statement
from orderloom.schema import CORE_TABLES, RUN_LOG, Table
from orderloom.warehouse.store import Warehouse
from tests.building import INPUT_TABLES


def run_sql(location: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an export directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES.values():
            path = Path(location, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, location: str) -> pa.Table:
    return run_sql(location, statement(name))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted nulls first with float columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for got, want in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == want or all(map(_is_close, got, want)), f"{got} != {want}"
    assert len(actual) == len(expected)


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want


def read_stored_rows(
    warehouse: Warehouse, table: Table, *expressions: str
) -> list[tuple]:
    return to_sorted_tuples(warehouse.read(table).selectExpr(*expressions))


def content(warehouse: Warehouse) -> list[list[tuple]]:
    """Return the sorted rows of each core table, excluding ``updated_at``."""
    return [
        to_sorted_tuples(warehouse.read(table).drop("updated_at"))
        for table in CORE_TABLES
    ]


def get_run_statuses(warehouse: Warehouse) -> list[str]:
    """Return the latest status of each logged run, ordered by run ID."""
    runs_df = get_latest_runs(warehouse.read(RUN_LOG))
    return [
        status for _, status in to_sorted_tuples(runs_df.select("run_id", "status"))
    ]
