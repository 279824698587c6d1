"""Convert EDI order files to staging CSV and load them into a star schema with published views."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.edi.orders import (
    filter_accepted,
    order_headers,
    order_lines,
    parse_edi_files,
    extract_parties,
    products,
)
from orderloom.functions.sql import aliased_columns
from orderloom.operators.layout import coalesce_if_tiny
from orderloom.plans.batch_load import LoadResult, apply_staged_batch
from orderloom.schema import (
    EDI_FILES,
    NOW,
    STAGING_TABLES,
    STG_CUSTOMER,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STG_PRODUCT,
    Field,
    Table,
)
from orderloom.session import run_concurrently, single_row
from orderloom.sources.inbox import read_edi_folder
from orderloom.sources.scratch import materialize_table, create_scratch_folder
from orderloom.sources.staging_csv import read_staging_csv, write_staging_csv
from orderloom.warehouse.catalog import deploy
from orderloom.warehouse.quarantine import quarantine, with_schema_violations
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.star import denormalize_sales
from orderloom.warehouse.store import Warehouse, open_tables, open_trial

PARSE_LOG = Table(
    "parse_log",
    "log",
    (
        Field("parsed_at", "timestamp", default=NOW),
        Field("order_count", "bigint"),
        Field("line_count", "bigint"),
    ),
)

SALES_FACT_COLUMNS = (
    "external_order_no",
    "line_no",
    "order_date",
    "buyer_code",
    "supplier_code",
    "sku",
    "quantity",
    "unit_price",
    "net_amount",
)


def parse_for_load(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the files, keeping raw bytes only for rejected files so they can be quarantined."""
    parsed = parse_edi_files(files, strict).drop("stated_currency")
    return parsed.withColumn("file_bytes", expr("IF(reason IS NULL, NULL, file_bytes)"))


def parse_and_materialize(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the files and materialize the result for reuse across the staging tables."""
    return coalesce_if_tiny(materialize_table(parse_for_load(files, strict)))


def build_staging_rows(
    parsed: DataFrame, *extra_columns: str
) -> dict[Table, DataFrame]:
    """Extract each staging table's rows from the parsed files, converting empty strings to null.

    Rows that violate their table's schema get a ``reason``. Headers and lines also include
    ``file_name`` and the file-level columns named in ``extra_columns``.
    """
    extracted = {
        STG_ORDER_HEADER: order_headers(parsed, "file_name", *extra_columns),
        STG_ORDER_LINE: order_lines(parsed, "file_name", *extra_columns),
        STG_CUSTOMER: extract_parties(parsed),
        STG_PRODUCT: products(parsed),
    }
    staging_rows = {}
    for table, df in extracted.items():
        string_columns = [
            field.name for field in table.fields if field.type == "string"
        ]
        normalized = df.withColumns(
            {name: expr(f"nullif({name}, '')") for name in string_columns}
        )
        staging_rows[table] = with_schema_violations(normalized, table)
    return staging_rows


def quarantine_invalid(
    warehouse: Warehouse, parsed: DataFrame, staging_rows: dict[Table, DataFrame]
) -> None:
    """Quarantine the rejected files, and the headers and lines that have a ``reason``."""
    run_concurrently(
        warehouse.spark,
        lambda: quarantine(warehouse, EDI_FILES, parsed),
        lambda: quarantine(warehouse, STG_ORDER_HEADER, staging_rows[STG_ORDER_HEADER]),
        lambda: quarantine(warehouse, STG_ORDER_LINE, staging_rows[STG_ORDER_LINE]),
    )


def export_staging_csv(
    files: DataFrame, output_folder: str, strict: bool = False
) -> dict[str, int]:
    """Write all extracted rows, including invalid ones, to the four staging CSV datasets.

    Existing datasets are replaced only after all four are written. The output folder also gets a
    quarantine table of rejected files and a ``PARSE_LOG`` entry with the returned counts.
    """
    output_warehouse = Warehouse(files.sparkSession, output_folder)
    parsed = parse_and_materialize(files, strict)
    staging_rows = build_staging_rows(parsed)
    with output_warehouse.files.revising(output_folder) as temp_folder:
        run_concurrently(
            output_warehouse.spark,
            *(
                partial(write_staging_csv, df, table, temp_folder)
                for table, df in staging_rows.items()
            ),
            lambda: quarantine(output_warehouse, EDI_FILES, parsed),
        )
    count_exprs = aliased_columns(
        order_count="count(*)", line_count="coalesce(sum(size(lines)), 0)"
    )
    totals = filter_accepted(parsed).agg(*count_exprs).first().asDict()
    output_warehouse.append(PARSE_LOG, single_row(output_warehouse.spark, **totals))
    return totals


def parse_edi_folder(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> dict[str, int]:
    """Convert the ``*.edi`` files in ``input_folder`` to staging CSV in ``output_folder``."""
    return export_staging_csv(
        read_edi_folder(spark, input_folder), output_folder, strict
    )


def load_edi_files(
    warehouse: Warehouse, files: DataFrame, strict: bool = False
) -> LoadResult:
    """Deploy the warehouse and load the files into it as one logged run.

    Valid rows are staged through CSV datasets under the warehouse's ``staging_csv`` folder, which
    are retained as a human-readable audit trail of what the run staged.
    """

    def stage_table(table: Table, df: DataFrame, csv_folder: str) -> None:
        write_staging_csv(filter_accepted(df), table, csv_folder)
        warehouse.replace(table, read_staging_csv(warehouse.spark, table, csv_folder))

    deploy(warehouse)
    with logged_run(warehouse) as started_at:
        folder = f"{warehouse.location}/staging_csv/{started_at:%Y-%m-%d-%H%M%S-%f}"
        parsed = parse_and_materialize(files, strict)
        staging_rows = build_staging_rows(parsed)
        run_concurrently(
            warehouse.spark,
            *(
                partial(stage_table, table, df, folder)
                for table, df in staging_rows.items()
            ),
            lambda: quarantine_invalid(warehouse, parsed, staging_rows),
        )
        return apply_staged_batch(warehouse)


def load_edi_folder(
    spark: SparkSession,
    input_folder: str,
    warehouse_location: str,
    strict: bool = False,
) -> LoadResult:
    """Run the end-to-end load from a folder of ``*.edi`` files to the warehouse views."""
    warehouse = Warehouse(spark, warehouse_location)
    return load_edi_files(warehouse, read_edi_folder(spark, input_folder), strict)


def edi_to_sales_facts(spark: SparkSession, location: str) -> DataFrame:
    """Load the inbox into an empty trial warehouse and return sales facts with natural keys."""
    warehouse = open_trial(spark, location)
    load_edi_files(warehouse, warehouse.source.read(EDI_FILES))
    return denormalize_sales(warehouse).select(*SALES_FACT_COLUMNS)


def edi_to_staging_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export the inbox as staging CSV, read it back and return control totals per dataset."""
    folder = create_scratch_folder(spark, "staging_csv")
    export_staging_csv(open_tables(spark, location).read(EDI_FILES), folder)
    totals = (
        _compute_control_totals(read_staging_csv(spark, t, folder), t)
        for t in STAGING_TABLES
    )
    return reduce(DataFrame.union, totals)


def _compute_control_totals(df: DataFrame, table: Table) -> DataFrame:
    null_count = " + ".join(f"int({column} IS NULL)" for column in table.columns)
    quantity_sum = (
        "coalesce(sum(quantity * count), 0)" if table == STG_ORDER_LINE else "NULL"
    )
    row_frequencies = df.groupBy(table.columns).count()
    return row_frequencies.selectExpr(
        f"'{table.csv_name}' AS csv_name",
        f"'{','.join(table.csv_columns)}' AS header_line",
        "coalesce(sum(count), 0) AS row_count",
        "count(*) AS distinct_rows",
        f"coalesce(sum(count * ({null_count})), 0) AS empty_fields",
        f"CAST({quantity_sum} AS DECIMAL(38,4)) AS quantity_sum",
    )
