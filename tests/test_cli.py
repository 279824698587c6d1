"""End-to-end CLI tests, from synthetic order files on disk to warehouse tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from orderloom.cli import main
from orderloom.plans.edi_load import PARSE_LOG
from orderloom.reports.stored import MONTHLY_SALES
from orderloom.schema import CORE_CUSTOMER, CORE_PRODUCT, UPSERT_CALLS
from orderloom.streaming.alerts import RUN_ALERTS
from orderloom.warehouse.star import denormalize_sales
from orderloom.warehouse.store import Warehouse
from tests.building import NOON, make_arrow_table, make_order_file
from tests.comparing import assert_results_equal, run_reference_query, to_sorted_tuples

SALES = [("N1", 1, "S", 6), ("N1", 2, "T", 5), ("N2", 1, "S", 4)]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "the inbox"
    (inbox_dir / "archive").mkdir(parents=True)
    (inbox_dir / "first order.edi").write_bytes(
        make_order_file("N1", (1, "S", 2, 3), (2, "T", 1, 5))
    )
    (inbox_dir / "2.edi").write_bytes(make_order_file("N2", (1, "S", 1, 4)))
    for ignored_path in ("archive/3.edi", "4.EDI", "5.txt"):
        (inbox_dir / ignored_path).write_bytes(
            make_order_file("IGNORED", (1, "S", 1, 1))
        )
    return inbox_dir


def run(*args):
    return main([str(arg) for arg in args])


def read_sales(warehouse):
    return to_sorted_tuples(
        denormalize_sales(warehouse).select(
            "external_order_no", "line_no", "sku", "net_amount"
        )
    )


def test_end_to_end_from_files_to_reports(spark, inbox, warehouse, tmp_path, capsys):
    assert run("run", inbox, warehouse.location) == 0
    assert json.loads(capsys.readouterr().out)["lines"] == {"inserted": 3}
    assert read_sales(warehouse) == SALES
    assert run("check", warehouse.location) == 0

    run(
        "report", "fact_sales_view", warehouse.location, "--output", tmp_path / "report"
    )
    run("export", warehouse.location, tmp_path / "extract", "--months", "2026-01")
    run("refresh", warehouse.location)
    for output_dir in ("report", "extract/order_month=2026-01-01"):
        assert spark.read.parquet(str(tmp_path / output_dir)).count() == 3
    assert warehouse.read(MONTHLY_SALES).count() == 2


def test_parse_and_load_as_separate_steps(spark, inbox, warehouse, tmp_path):
    for _ in range(2):
        run("parse", inbox, tmp_path / "staging")
    log_df = Warehouse(spark, str(tmp_path / "staging")).read(PARSE_LOG)
    assert to_sorted_tuples(log_df.drop("parsed_at")) == [(2, 3), (2, 3)]
    run("load-csv", tmp_path / "staging", warehouse.location)
    assert read_sales(warehouse) == SALES


@pytest.mark.parametrize("load", ["load", "append", "first-fill"])
def test_stage_and_load_as_separate_steps(inbox, warehouse, tmp_path, load):
    run("parse", inbox, tmp_path / "staging")
    run("stage", tmp_path / "staging", warehouse.location)
    assert run(load, warehouse.location) == 0
    assert read_sales(warehouse) == SALES


def test_watch_loads_only_new_lines_after_backfill(inbox, warehouse):
    run("backfill", inbox, warehouse.location)
    (inbox / "6.edi").write_bytes(make_order_file("N2", (1, "S", 9, 9), (2, "U", 1, 7)))
    run("watch", inbox, warehouse.location)
    assert read_sales(warehouse) == [*SALES, ("N2", 2, "U", 7)]


def test_upserts(warehouse, tmp_path):
    calls = make_arrow_table(
        UPSERT_CALLS, [(1, NOON, "product", "S", "Bolt", None, None, "KG")]
    )
    pq.write_table(calls, tmp_path / "calls.parquet")
    run("apply-calls", tmp_path / "calls.parquet", warehouse.location)
    run(
        "upsert-product",
        warehouse.location,
        "S",
        "Screw",
        "--keep-uom",
        "--list-price",
        "2.5",
    )
    run("upsert-customer", warehouse.location, "C", "O'Neil", "--country", "IE")
    assert to_sorted_tuples(warehouse.read(CORE_PRODUCT))[0][:5] == (
        1,
        "S",
        "Screw",
        "KG",
        2.5,
    )
    assert to_sorted_tuples(warehouse.read(CORE_CUSTOMER))[0][:5] == (
        1,
        "C",
        "O'Neil",
        None,
        "IE",
    )


def test_setup_imports_export_with_constraint_violations(
    spark, warehouse, awkward_tables
):
    run("setup", warehouse.location, "--take-over-from", awkward_tables)
    sales_df = spark.table(f"{warehouse.namespace('core')}.v_fact_sales")
    assert_results_equal(
        sales_df, run_reference_query("fact_sales_view", awkward_tables)
    )
    assert run("check", warehouse.location) == 1


def test_parses_files_stored_in_parquet_table(awkward_tables, tmp_path, capsys):
    run("parse", f"{awkward_tables}/edi_files.parquet", tmp_path / "staging")
    assert json.loads(capsys.readouterr().out) == {
        "order_count": len(run_reference_query("edi_order_headers", awkward_tables)),
        "line_count": len(run_reference_query("edi_order_lines", awkward_tables)),
    }


def test_generates_alerts_from_warehouse_run_log(inbox, warehouse):
    (inbox / "comma.edi").write_bytes(make_order_file("N3", (1, "S", "2,5", 1)))
    for run_count in (1, 2):
        with pytest.raises(Exception, match="bad_quantity"):
            run("run", inbox, warehouse.location, "--strict")
        run("stream", "run-alerts", warehouse.location, warehouse.location)
        assert (
            to_sorted_tuples(warehouse.read(RUN_ALERTS).select("alert"))
            == [("failed",)] * run_count
        )
