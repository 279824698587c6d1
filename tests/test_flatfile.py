"""Tests for reading and writing staging CSV. Files are synthetic, and some are deliberately invalid."""

from __future__ import annotations

import csv
import io
from random import Random

from orderloom.flatfile.checks import CSV_RECORDS
from orderloom.flatfile.records import split_records, get_invalid_values
from orderloom.plans.csv_load import STAGING_REPORT, stage_csv_files
from orderloom.schema import CSV_FILES, STG_CUSTOMER, STG_ORDER_LINE, STG_PRODUCT
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.inbox import read_csv_folder
from orderloom.sources.staging_csv import read_staging_csv, write_staging_csv
from orderloom.warehouse.quarantine import get_quarantine_table
from tests.building import overwrite_tables, make_df
from tests.comparing import to_sorted_tuples


def make_edge_case_customers(count):
    rng = Random(2)
    tokens = [
        "a",
        "𝄞",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "'",
        "\0",
        "\ufeff",
    ]
    values = (
        "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(4 * count)
    )
    rows = (
        (f"{next(values)}{n}", *(next(values) or None for _ in range(3)))
        for n in range(count)
    )
    return sorted(rows)


def test_split_records_parses_python_csv_writer_output(spark):
    customers = make_edge_case_customers(500)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([STG_CUSTOMER.csv_columns, *customers])
    records_df = split_records(
        make_df(spark, CSV_FILES, [("d", "Customer.csv", buffer.getvalue())])
    )
    data_records = records_df.where("record_no > 0").orderBy("record_no").collect()
    assert [tuple(record.texts) for record in data_records] == customers


def test_values_round_trip_through_both_readers(spark, tmp_path):
    customers = make_edge_case_customers(500)
    for rows in ([("old", "old")], customers):
        with FileSystem(spark, str(tmp_path)).revising(
            str(tmp_path)
        ) as pending_revision:
            write_staging_csv(
                make_df(spark, STG_CUSTOMER, rows), STG_CUSTOMER, pending_revision
            )
    assert (
        to_sorted_tuples(read_staging_csv(spark, STG_CUSTOMER, str(tmp_path)))
        == customers
    )
    records_df = split_records(read_csv_folder(spark, str(tmp_path))).where(
        "record_no > 0"
    )
    assert sorted(tuple(record.texts) for record in records_df.collect()) == customers


def test_preserves_record_numbers_in_large_file(spark):
    invalid_record_numbers = [1, 4999, 5000, 5001, 10_000]
    rows = (
        f"S{n},{'' if n in invalid_record_numbers else 'Bolt'}\n\n"
        for n in range(1, 10_001)
    )
    files_df = make_df(
        spark, CSV_FILES, [("d", "Product.csv", "SKU,ProductName\n" + "".join(rows))]
    )
    errors_df = get_invalid_values(split_records(files_df)).select(
        "record_no", "column_name", "fault"
    )
    assert to_sorted_tuples(errors_df) == [
        (n, "ProductName", "missing") for n in invalid_record_numbers
    ]


def test_stages_each_file_atomically(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "the drops"
    for relative_path, text in {
        "Customer.csv": "CustomerName,CustomerCode\r\nAcme,C1\r\n",
        "b/Customer.csv": "CustomerCode,CustomerName,Country\nC2,Fine,DE\nC3,Long,DEU\n",
        "b/Product.csv": "SKU,ProductName,Colour\nS1,Bolt,red\n",
        "b/OrderLine.csv": "Anything\n",
        "b/notes.csv": "x\ny\n",
    }.items():
        (landing_dir / relative_path).parent.mkdir(exist_ok=True)
        (landing_dir / relative_path).write_text(text, newline="")
    overwrite_tables(
        warehouse, stg_customer=[("old", "old")], stg_order_line=[("old", 1, "old", 1)]
    )

    stage_csv_files(warehouse, read_csv_folder(spark, str(landing_dir)))

    assert to_sorted_tuples(warehouse.read(STG_CUSTOMER)) == [
        ("C1", "Acme", None, None)
    ]
    assert (
        warehouse.read(STG_PRODUCT).isEmpty()
        and warehouse.read(STG_ORDER_LINE).isEmpty()
    )
    assert to_sorted_tuples(
        warehouse.read(STAGING_REPORT).where("load_status != 'missing'")
    ) == [
        (".", "Customer.csv", "loaded", 1, 1, None),
        ("b", "Customer.csv", "refused", 2, 0, "record 2, Country: too_long"),
        ("b", "OrderLine.csv", "empty", 0, 0, None),
        ("b", "Product.csv", "refused", 1, 0, 'unknown or repeated column "Colour"'),
    ]
    quarantined_df = warehouse.read(get_quarantine_table(CSV_RECORDS)).select(
        "record_no", "reason", "texts"
    )
    assert to_sorted_tuples(quarantined_df) == [
        (2, "too_long", ["C3", "Long", None, "DEU"])
    ]
