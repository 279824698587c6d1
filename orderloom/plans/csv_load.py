"""Load CSV files into the staging tables and then into the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.flatfile.checks import quarantine_invalid_records
from orderloom.flatfile.records import (
    get_file_statuses,
    build_load_report,
    split_records,
    to_staging_rows,
)
from orderloom.plans.batch_load import (
    LoadResult,
    apply_staged_batch,
    get_inserted_sales,
)
from orderloom.schema import CORE_TABLES, CSV_FILES, STAGING_TABLES, Field, Table
from orderloom.session import run_concurrently
from orderloom.sources.inbox import read_csv_folder
from orderloom.sources.scratch import materialize_table
from orderloom.warehouse.catalog import open_deployed
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.store import Warehouse, open_trial

STAGING_REPORT = Table(
    "staging_report",
    "log",
    (
        Field("folder", "string"),
        Field("csv_name", "string"),
        Field("load_status", "string"),
        Field("record_count", "bigint"),
        Field("rows_loaded", "bigint"),
        Field("reason", "string"),
    ),
)


def stage_csv_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Overwrite the staging tables with the records from valid files.

    Each file is loaded in full or not at all. ``STAGING_REPORT`` records each file's status and
    reason, and invalid records are quarantined.
    """
    records = materialize_table(split_records(files))
    file_statuses = materialize_table(get_file_statuses(records))

    def overwrite_staging_table(table: Table) -> None:
        warehouse.replace(table, to_staging_rows(records, file_statuses, table))

    with warehouse.turn():
        run_concurrently(
            warehouse.spark,
            *(partial(overwrite_staging_table, table) for table in STAGING_TABLES),
            lambda: warehouse.replace(
                STAGING_REPORT, build_load_report(files, file_statuses)
            ),
            lambda: quarantine_invalid_records(warehouse, records),
        )


def load_csv_files(warehouse: Warehouse, files: DataFrame) -> LoadResult:
    """Stage the files as one batch and load it in a single logged run."""
    with logged_run(warehouse):
        stage_csv_files(warehouse, files)
        return apply_staged_batch(warehouse)


def load_csv_folder(
    spark: SparkSession, staging_folder: str, warehouse_location: str
) -> LoadResult:
    """Load the CSV files in ``staging_folder`` and its subfolders into the warehouse."""
    warehouse = open_deployed(spark, warehouse_location)
    return load_csv_files(warehouse, read_csv_folder(spark, staging_folder))


def csv_to_staging(spark: SparkSession, location: str) -> DataFrame:
    """Stage the CSV files in a trial warehouse and return each file's status and row counts."""
    warehouse = open_trial(spark, location)
    stage_csv_files(warehouse, warehouse.source.read(CSV_FILES))
    return warehouse.read(STAGING_REPORT).drop("reason")


def csv_to_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Load the CSV files on top of the core tables in a trial warehouse; return the new lines."""
    warehouse = open_trial(spark, location, *CORE_TABLES)
    return get_inserted_sales(
        warehouse, load_csv_files(warehouse, warehouse.source.read(CSV_FILES))
    )
