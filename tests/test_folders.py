"""Test that every file in an input directory is loaded or reported, regardless of name, size or age."""

from __future__ import annotations

import os

import pytest

from orderloom.cli import main
from orderloom.plans.csv_load import STAGING_REPORT, stage_csv_files
from orderloom.quality.inbox_ledger import INBOX_LEDGER
from orderloom.schema import CORE_ORDER, EDI_FILES, ORDER_NO, STG_CUSTOMER
from orderloom.sources.inbox import read_csv_folder
from orderloom.warehouse.quarantine import get_quarantine_table
from tests.building import make_order_file
from tests.comparing import to_sorted_tuples

FILE_NAMES = [
    "a.edi",
    "_b.edi",
    ".c.edi",
    "ORD_2026-01-05T10:15:00.edi",
    "50% [e]*.edi",
]


@pytest.fixture
def inbox(tmp_path):
    """Create synthetic orders with edge-case file names, plus subdirectories with files too large to read."""
    inbox_dir = tmp_path / "the inbox"
    for subdir in ("archive", "day=1"):
        (inbox_dir / subdir).mkdir(parents=True)
        with (inbox_dir / subdir / "sparse.edi").open("wb") as sparse_file:
            sparse_file.truncate(2**31 + 1)
    for i, name in enumerate(FILE_NAMES):
        (inbox_dir / name).write_bytes(make_order_file(f"N{i}", (1, "S", 2, 3)))
    (inbox_dir / "empty.edi").touch()
    (inbox_dir / "_notes.txt").touch()
    return inbox_dir


def read_order_numbers(warehouse):
    return [
        order_no
        for (order_no,) in to_sorted_tuples(warehouse.read(CORE_ORDER).select(ORDER_NO))
    ]


@pytest.mark.parametrize("command", ["run", "watch"])
def test_every_order_file_is_loaded_or_quarantined(inbox, warehouse, command):
    main([command, str(inbox), warehouse.location])
    assert read_order_numbers(warehouse) == ["N0", "N1", "N2", "N3", "N4"]

    for name, order_no in (("restored.edi", "N5"), ("_restored.edi", "N6")):
        (inbox / name).write_bytes(make_order_file(order_no))
        os.utime(inbox / name, (1e9, 1e9))
    main([command, str(inbox), warehouse.location])
    assert read_order_numbers(warehouse) == [f"N{order_no}" for order_no in range(7)]
    quarantined_df = warehouse.read(get_quarantine_table(EDI_FILES)).select(
        "file_name", "reason"
    )
    assert to_sorted_tuples(quarantined_df) == [("empty.edi", "no_order_number")]


def test_ledger_reconciles_every_file(inbox, warehouse):
    main(["backfill", str(inbox), warehouse.location])
    assert main(["ledger", str(inbox), warehouse.location]) == 0

    (inbox / "amended.edi").write_bytes(
        make_order_file("N0", (1, "S", 2, 3), (2, "S", 3, "0.125"))
    )
    (inbox / "new.edi").write_bytes(make_order_file("N9", (1, "S", 1, 7)))
    assert main(["ledger", str(inbox), warehouse.location]) == 1
    ledger_df = warehouse.read(INBOX_LEDGER).selectExpr(
        "*", "string(missing_amount) AS missing"
    )
    assert set(to_sorted_tuples(ledger_df.drop("missing_amount"))) == {
        *(
            (name, "present", f"N{i}", 1, 1, "0.00")
            for i, name in enumerate(FILE_NAMES)
        ),
        ("amended.edi", "lines_missing", "N0", 2, 1, "0.38"),
        ("new.edi", "order_missing", "N9", 1, 0, "7.00"),
        ("empty.edi", "rejected", None, 0, 0, "0.00"),
        ("_notes.txt", "ignored", None, 0, 0, "0.00"),
    }


def test_every_csv_directory_is_staged_or_reported(spark, warehouse, tmp_path):
    header = "CustomerCode,CustomerName\n"
    csv_by_subdir = {
        "d1": "",
        "_d2": f"{header}C2,Two\n",
        ".d3": f"{header}C3,Three\n",
        "10:15": header,
    }
    for subdir, text in csv_by_subdir.items():
        (tmp_path / "drops" / subdir).mkdir(parents=True)
        (tmp_path / "drops" / subdir / "Customer.csv").write_text(text)
    stage_csv_files(warehouse, read_csv_folder(spark, str(tmp_path / "drops")))
    report_df = warehouse.read(STAGING_REPORT).where("csv_name = 'Customer.csv'")
    assert dict(to_sorted_tuples(report_df.select("folder", "load_status"))) == {
        "d1": "empty",
        "_d2": "loaded",
        ".d3": "loaded",
        "10:15": "empty",
    }
    assert warehouse.read(STG_CUSTOMER).count() == 2


def test_empty_directory_returns_no_files(spark, tmp_path):
    assert read_csv_folder(spark, str(tmp_path)).collect() == []
