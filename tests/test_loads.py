"""Tests for warehouse state after a load: tables, IDs, timestamps, quarantine and run log."""

from __future__ import annotations

from contextvars import Context
from datetime import date
from decimal import Decimal

import pytest

from orderloom.audit.runs import audit_overlapping_runs
from orderloom.operators import layout
from orderloom.plans import batch_load, dimensions, upserts
from orderloom.plans.append_load import append_valid_rows, append_staged_batch
from orderloom.plans.backfill import backfill
from orderloom.plans.batch_load import LoadStopped, load_staged_batch
from orderloom.plans.edi_load import load_edi_files
from orderloom.plans.upserts import apply_calls, upsert_customer, upsert_product
from orderloom.quality.constraints import CONSTRAINT_VIOLATIONS, check_constraints
from orderloom.reports.stored import MONTHLY_SALES, export_sales, refresh_monthly_sales
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CUSTOMERS,
    EDI_FILES,
    RUN_LOG,
    STAGING_TABLES,
    STG_CUSTOMER,
    UPSERT_CALLS,
)
from orderloom.sources.filesystem import FileSystem
from orderloom.warehouse import turns
from orderloom.warehouse.quarantine import get_quarantine_table, quarantine_summary
from orderloom.warehouse.store import Warehouse
from tests.building import (
    DAY,
    NOON,
    overwrite_tables,
    make_df,
    minutes_after_noon,
    make_order_file,
)
from tests.comparing import (
    content,
    get_run_statuses,
    read_stored_rows,
    to_sorted_tuples,
)

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)


@pytest.fixture
def loaded(warehouse):
    """Return a warehouse seeded with one single-line order."""
    overwrite_tables(
        warehouse,
        core_customer=[(7, "B", "Acme", "Ulm", "DE", NOON)],
        core_product=[(4, "S", "Bolt", "KG", 2, NOON)],
        core_order=[(10, "OLD", DECEMBER, 7, None, "CHF", "RECEIVED", NOON)],
        core_order_line=[(20, 10, 1, 4, 1, 1)],
    )
    return warehouse


@pytest.fixture
def staged(loaded):
    """Return the seeded warehouse with a staged batch that covers every load outcome."""
    overwrite_tables(
        loaded,
        stg_customer=[
            ("B", "Acme AG", "Bonn"),
            ("TWO", "One name"),
            ("TWO", "Another"),
        ],
        stg_order_header=[
            *[("NEW", DAY, "B", "SUP")] * 2,
            ("OLD", DAY, "B"),
            ("SPLIT", DAY, "B", None, "EUR"),
            ("SPLIT", DAY, "B", None, None),
            ("LOST", DAY, "TWO"),
        ],
        stg_order_line=[
            ("OLD", 1, "S", 9, 9),
            ("OLD", 2, "S", 3, "0.125"),
            ("NEW", 1, "T", 2, None),
            ("LOST", 1, "S", 1, 1),
        ],
    )
    return loaded


@pytest.mark.parametrize(
    "limits", [(), ("TINY_BYTES", "SMALL_BYTES")], ids=["tiny", "as if large"]
)
def test_staged_batch_load_is_idempotent(staged, monkeypatch, limits):
    for threshold_name in limits:
        monkeypatch.setattr(layout, threshold_name, 0)
    assert load_staged_batch(staged).summary() == {
        "staged_headers": 6,
        "staged_lines": 4,
        "customers": {"updated": 1, "inserted": 1, "conflict": 1},
        "products": {"updated": 1, "inserted": 1},
        "orders": {
            "inserted": 1,
            "already_loaded": 1,
            "conflict": 1,
            "unknown_buyer": 1,
        },
        "lines": {"inserted": 2, "already_loaded": 1, "unknown_order": 1},
    }
    customers, _, orders, lines = snapshot = content(staged)
    assert customers[0] == (7, "B", "Acme AG", "Ulm", "DE", NOON)
    assert customers[1][:5] == (8, "SUP", "Supplier SUP", None, None)
    assert read_stored_rows(
        staged, CORE_CUSTOMER, "customer_id", "updated_at IS NULL"
    ) == [(7, 0), (8, 1)]
    assert orders[1][:7] == (11, "NEW", DAY, 7, 8, "EUR", "RECEIVED")
    assert sorted(line[1:] for line in lines) == [
        (10, 1, 4, 1, 1, 1),
        (10, 2, 4, 3, Decimal("0.125"), Decimal("0.38")),
        (11, 1, 5, 2, None, 0),
    ]
    assert check_constraints(staged).where("violations > 0").isEmpty()

    load_staged_batch(staged)
    assert content(staged) == snapshot
    assert staged.read(STG_CUSTOMER).count() == 4
    assert get_run_statuses(staged) == ["SUCCESS", "SUCCESS"]
    assert to_sorted_tuples(quarantine_summary(staged, STAGING_TABLES)) == [
        ("stg_customer", "conflict", 2),
        ("stg_order_header", "conflict", 2),
        ("stg_order_header", "unknown_buyer", 1),
        ("stg_order_line", "unknown_order", 1),
    ]


def test_stopped_or_failed_load_resumes_with_same_ids(staged, monkeypatch):
    with pytest.raises(LoadStopped):
        load_staged_batch(staged, stop_after_orders=True)
    *committed_tables, lines = content(staged)
    assert len(lines) == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(batch_load, "insert_lines", lambda _: 1 / 0)
        load_staged_batch(staged)

    assert load_staged_batch(staged).inserted_lines.count() == 2
    assert content(staged)[:3] == committed_tables
    assert get_run_statuses(staged) == ["FAILED", "FAILED", "SUCCESS"]


def test_stalled_load_stops_writing_after_losing_lock(spark, staged, monkeypatch):
    original_assign_ids = staged.assign_ids

    def assign_ids_with_lock_takeover(table, *args):
        with_ids = original_assign_ids(table, *args)
        if table == CORE_ORDER_LINE:
            monkeypatch.setattr(turns, "STALE_AFTER_SECONDS", 0)
            Context().run(load_staged_batch, Warehouse(spark, staged.location))
        return with_ids

    monkeypatch.setattr(staged, "assign_ids", assign_ids_with_lock_takeover)
    with pytest.raises(turns.LockLostError):
        load_staged_batch(staged)
    assert read_stored_rows(staged, CORE_ORDER_LINE, "order_line_id") == [
        (20,),
        (21,),
        (22,),
    ]
    assert get_run_statuses(staged) == ["FAILED", "SUCCESS"]


def test_rejected_append_does_not_block_subsequent_appends(loaded):
    overwrite_tables(
        loaded,
        stg_customer=[("C", "Dyn", "Graz", "AT")],
        stg_product=[("S", "Again", "EA"), ("T", "Nut", None)],
        stg_order_header=[("NEW", DAY, "C", "NOBODY")],
        stg_order_line=[("NEW", 1, "S", 2, 3), ("NEW", 2, "T", 1, 1)],
    )
    results = append_staged_batch(loaded)
    assert [result.rows_appended for result in results] == [1, 0, 1, 1]
    assert [violation.split(":")[0] for violation in results[1].violations] == [
        "NOT NULL",
        "UNIQUE (sku)",
    ]
    customers, products, orders, lines = content(loaded)
    assert customers[1][:5] == (8, "C", "Dyn", "Graz", "AT") and len(products) == 1
    assert orders[1][:7] == (11, "NEW", DAY, 8, None, None, "RECEIVED")
    assert lines[1] == (21, 11, 1, 4, 2, 3, 6)
    assert not any(result.rows_appended for result in append_staged_batch(loaded))


def test_initial_load_quarantines_invalid_rows(warehouse):
    overwrite_tables(
        warehouse,
        stg_customer=[("B", "Acme", "Ulm"), ("C", "Dyn", "Graz"), ("C", "Dyn", None)],
        stg_product=[("S", "Bolt", "KG", 2), ("T", "Nut", None)],
        stg_order_header=[("N1", DAY, "B", "C"), ("N2", DAY, "C")],
        stg_order_line=[("N1", 1, "S", 1), ("N1", 2, "T", 1), ("N2", 1, "S", 1)],
    )
    append_valid_rows(warehouse)
    assert [len(rows) for rows in content(warehouse)] == [1, 1, 1, 1]
    assert to_sorted_tuples(quarantine_summary(warehouse, STAGING_TABLES)) == [
        ("stg_customer", "conflict", 2),
        ("stg_order_header", "unknown_buyer", 1),
        ("stg_order_line", "unknown_order", 1),
        ("stg_order_line", "unknown_sku", 1),
        ("stg_product", "missing_uom", 1),
    ]


def test_each_upsert_call_is_logged_once(spark, loaded):
    calls = [(2, NOON, "customer", "B", "Last")] * 2 + [
        (1, NOON, "customer", "B", "First", "Bonn")
    ]
    apply_calls(
        loaded,
        CUSTOMERS,
        make_df(spark, UPSERT_CALLS, [*calls, (3, NOON, "customer", "B")]),
    )
    assert content(loaded)[0] == [(7, "B", "Last", None, None, NOON)]
    assert read_stored_rows(loaded, RUN_LOG, "status", "message") == [
        ("FAILED", "Call 3 refused: missing_entity_name"),
        *[("STARTED", None)] * 3,
        *[("SUCCESS", "Customer upserted")] * 2,
    ]
    assert read_stored_rows(loaded, RUN_LOG, "run_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    assert audit_overlapping_runs(spark, loaded.location).isEmpty()


@pytest.mark.parametrize(
    ("end", "status"), [(SystemExit, "STARTED"), (OSError, "FAILED")]
)
def test_killed_or_failed_upsert_is_logged(loaded, monkeypatch, end, status):
    def raise_error(*_):
        raise end

    monkeypatch.setattr(upserts, "merge_changes", raise_error)
    with pytest.raises(end):
        upsert_customer(loaded, "B", "Never")
    assert get_run_statuses(loaded) == [status]


def test_single_row_upsert_writes_one_row_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(dimensions, "_MAX_UPDATES", 2)
    overwrite_tables(
        warehouse,
        core_customer=[(n, f"C{n}", "Old", None, None, NOON) for n in range(1, 1001)],
    )
    for name, expected_rows_written in (("First", 1), ("Second", 1), ("Third", 1000)):
        existing_files = set(warehouse.read(CORE_CUSTOMER).inputFiles())
        upsert_customer(warehouse, "C7", name)
        customers_df = warehouse.read(CORE_CUSTOMER)
        assert (
            spark.read.parquet(*set(customers_df.inputFiles()) - existing_files).count()
            == expected_rows_written
        )
        assert dict(
            to_sorted_tuples(customers_df.groupBy("customer_name").count())
        ) == {name: 1, "Old": 999}


def test_single_row_upsert_defaults_and_validation(loaded):
    upsert_product(loaded, "S", "Screw", uom=None)
    assert content(loaded)[1] == [(4, "S", "Screw", "KG", None, NOON)]
    upsert_product(loaded, "S", "Screw", list_price=Decimal("1.5"))
    assert content(loaded)[1] == [(4, "S", "Screw", "EA", Decimal("1.5"), NOON)]
    with pytest.raises(ValueError, match="needs a code and a name"):
        upsert_customer(loaded, "C", None)
    assert get_run_statuses(loaded) == ["SUCCESS", "SUCCESS", "FAILED"]


def test_edi_load_quarantines_rejected_files_and_rows(spark, warehouse):
    payloads = {
        "good.edi": make_order_file("N1", (1, "S", 2, 3), (2, "", 1, 1)),
        "comma.edi": make_order_file("N2", (1, "S", "2,5", 3)),
        "nobody.edi": make_order_file("N3", buyer=""),
    }
    files_df = make_df(
        spark,
        EDI_FILES,
        [(name, None, NOON, payload) for name, payload in payloads.items()],
    )
    with pytest.raises(Exception, match="comma.edi: bad_quantity"):
        load_edi_files(warehouse, files_df, strict=True)
    assert warehouse.read(CORE_ORDER).isEmpty()

    load_edi_files(warehouse, files_df)
    assert get_run_statuses(warehouse) == ["FAILED", "SUCCESS"]
    assert read_stored_rows(
        warehouse, get_quarantine_table(EDI_FILES), "file_bytes"
    ) == [(payloads["comma.edi"],)]
    assert to_sorted_tuples(quarantine_summary(warehouse, STAGING_TABLES)) == [
        ("stg_order_header", "missing_buyer_code", 1),
        ("stg_order_line", "missing_sku", 1),
    ]
    sales_df = spark.table(f"{warehouse.namespace('core')}.v_fact_sales")
    assert to_sorted_tuples(sales_df) == [(1, DAY, 1, None, 1, 1, 1, 2, 3, 6)]


def test_backfill_matches_daily_loads_and_is_idempotent(spark, loaded):
    daily_payloads = [
        make_order_file("N", (9, "S", 1, 100), buyer=""),
        make_order_file("N", (1, "S", 1, 1)),
        make_order_file("N", (1, "S", 5, 5), (2, "T", 1, 2), buyer="OTHER"),
    ]
    rows = [
        (f"{n}.edi", None, minutes_after_noon(1440 * n), payload)
        for n, payload in enumerate(daily_payloads)
    ]
    totals_df = backfill(loaded, make_df(spark, EDI_FILES, rows))
    assert [row[3:] for row in to_sorted_tuples(totals_df)] == [
        (0, 0, 0, 0),
        (1, 1, 0, 1),
        (0, 1, 1, 2),
    ]
    assert (
        loaded.read(RUN_LOG).where("message LIKE 'Backfilled 2026-01-0_:%'").count()
        == 3
    )

    snapshot = content(loaded)
    backfill(loaded, make_df(spark, EDI_FILES, rows))
    assert content(loaded) == snapshot


def test_detects_key_and_not_null_violations(warehouse):
    rows = [(1, "A", "a"), (1, "B", "b"), (None, "C", "c"), (4, "C", None)]
    overwrite_tables(
        warehouse, core_customer=[(*row, None, None, NOON) for row in rows]
    )
    violations_df = (
        check_constraints(warehouse)
        .where("violations > 0")
        .select("check_name", "violations")
    )
    assert to_sorted_tuples(violations_df) == [
        ("natural_key", 2),
        ("not_null", 2),
        ("primary_key", 3),
    ]
    assert warehouse.read(CONSTRAINT_VIOLATIONS).count() == 7


def test_refreshes_only_requested_month_partitions(spark, loaded, tmp_path):
    def append_lines(*lines):
        loaded.append(CORE_ORDER_LINE, make_df(spark, CORE_ORDER_LINE, lines))

    loaded.append(CORE_ORDER, make_df(spark, CORE_ORDER, [(11, "NEW", DAY, 7)]))
    append_lines((21, 11, 1, 4, 1, 1))
    refresh_monthly_sales(loaded)
    export_sales(loaded, str(tmp_path / "extract"))

    append_lines((22, 10, 2, 4, 1, 1), (23, 11, 2, 4, 1, 1))
    for _ in range(2):
        refresh_monthly_sales(loaded, [JANUARY])
        export_df = export_sales(loaded, str(tmp_path / "extract"), [JANUARY])
    summary = read_stored_rows(
        loaded, MONTHLY_SALES, "order_month", "line_count", "order_count"
    )
    assert summary == [(DECEMBER, 1, 1), (JANUARY, 2, 1)]
    assert to_sorted_tuples(export_df.groupBy("order_month").count()) == [
        (DECEMBER, 1),
        (JANUARY, 2),
    ]


def test_next_export_restores_partition_missing_after_failure(
    loaded, tmp_path, monkeypatch
):
    export_dir = str(tmp_path / "extract")
    original_rename = FileSystem.rename

    def fail_on_new_partition(fs, source, target):
        if "/new/order_month=" in source:
            raise OSError("lost the connection")
        original_rename(fs, source, target)

    export_sales(loaded, export_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", fail_on_new_partition)
        export_sales(loaded, export_dir, [DECEMBER])
    assert to_sorted_tuples(
        export_sales(loaded, export_dir, [JANUARY]).select("order_month")
    ) == [(DECEMBER,)]
