"""Validation of declared primary key, natural key, not-null, length and foreign key constraints."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import literal, aliased_columns, struct_of
from orderloom.schema import CORE_TABLES, STAGING_TABLES, Field, ForeignKey, Table
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize_counted
from orderloom.warehouse.store import Tables, Warehouse, open_tables, open_trial

CONSTRAINT_VIOLATIONS = Table(
    "constraint_violations",
    "log",
    (
        Field("table_name", "string"),
        Field("check_name", "string"),
        Field("row_json", "string"),
    ),
)


def violating_rows(tables: Tables, table: Table) -> dict[str, DataFrame]:
    """Return the rows that violate each constraint of a core table, keyed by check name."""
    df = tables.read(table)
    has_null = [f"{field.name} IS NULL" for field in table.fields if field.required]
    too_long = [
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    ]
    duplicate_id_rows = _find_duplicate_key_rows(
        df.where(f"{table.id_column} IS NOT NULL"), (table.id_column,)
    )
    checks = {
        "primary_key": duplicate_id_rows.union(df.where(f"{table.id_column} IS NULL")),
        "natural_key": _find_duplicate_key_rows(df, table.natural_key),
        "not_null": df.where(" OR ".join(has_null)),
        "length": df.where(" OR ".join(too_long) or "false"),
    }
    for fk in table.foreign_keys:
        checks[f"{fk.role}_reference"] = find_dangling_rows(tables, table, fk)
    return checks


def find_dangling_rows(tables: Tables, table: Table, fk: ForeignKey) -> DataFrame:
    """Return rows whose non-null foreign key has no match in the referenced table."""
    parent_ids = tables.read(fk.target).selectExpr(
        f"{fk.target.id_column} AS {fk.column}"
    )
    return (
        tables.read(table)
        .where(f"{fk.column} IS NOT NULL")
        .join(parent_ids, fk.column, "left_anti")
    )


def _find_duplicate_key_rows(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Return rows with a duplicate key. If there are none, only the key columns are scanned."""
    keyed = df.selectExpr("*", f"{struct_of(key_columns)} AS _key")
    duplicate_keys, key_count = materialize_counted(
        keyed.groupBy("_key").count().where("count > 1")
    )
    return (
        keyed.join(duplicate_keys, "_key", "left_semi").drop("_key")
        if key_count
        else df.limit(0)
    )


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Store the violating rows in ``CONSTRAINT_VIOLATIONS`` and count them per table and check."""
    all_checks = run_concurrently(
        warehouse.spark,
        *(partial(violating_rows, warehouse, table) for table in CORE_TABLES),
    )
    violation_dfs, summary_dfs = [], []
    for table, checks in zip(CORE_TABLES, all_checks):
        table_name = f"'{table.name}' AS table_name"
        row_json = f"to_json({struct_of(table.columns)}) AS row_json"
        for name, df in checks.items():
            violation_dfs.append(
                df.selectExpr(table_name, f"'{name}' AS check_name", row_json)
            )
        row_count_df = warehouse.read(table).selectExpr("count(*) AS rows_checked")
        check_name = f"explode(array({', '.join(map(literal, checks))})) AS check_name"
        summary_dfs.append(
            row_count_df.selectExpr(table_name, check_name, "rows_checked")
        )
    warehouse.replace(CONSTRAINT_VIOLATIONS, reduce(DataFrame.union, violation_dfs))

    key_columns = ["table_name", "check_name"]
    counts = (
        warehouse.read(CONSTRAINT_VIOLATIONS)
        .groupBy(key_columns)
        .agg(*aliased_columns(violations="count(*)"))
    )
    return (
        reduce(DataFrame.union, summary_dfs)
        .join(counts, key_columns, "left")
        .fillna(0, ["violations"])
    )


def warehouse_constraint_check(spark: SparkSession, location: str) -> DataFrame:
    """Count the violating rows for each core table and declared constraint."""
    return check_constraints(open_trial(spark, location, *CORE_TABLES))


def staging_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate natural keys in staging, with their row and distinct version counts."""
    tables = open_tables(spark, location)
    reports = []
    for table in STAGING_TABLES:
        versions = tables.read(table).groupBy(table.columns).count()
        key_counts = versions.groupBy(*table.natural_key).agg(
            *aliased_columns(row_count="sum(count)", versions="count(*)")
        )
        reports.append(
            key_counts.where("row_count > 1").selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.natural_key[0]} AS key_text",
                (
                    "line_no"
                    if "line_no" in table.natural_key
                    else "CAST(NULL AS INT) AS line_no"
                ),
                "row_count",
                "versions",
            )
        )
    return reduce(DataFrame.union, reports)
