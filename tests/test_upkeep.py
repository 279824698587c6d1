"""Test replays, amendments, repairs, merges and compaction against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from orderloom.cli import main
from orderloom.plans.amendments import AMENDMENT_LOG, amend
from orderloom.plans.facts import insert_lines
from orderloom.plans.replay import QUARANTINED_LINES, replay_lines
from orderloom.plans.upkeep import RETIRED_CUSTOMERS, repair_references
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    STAGING_TABLES,
    STORED_ORDER,
)
from orderloom.warehouse.quarantine import get_quarantine_table, quarantine_summary
from tests.building import DAY, NOON, overwrite_tables, make_df
from tests.comparing import (
    content,
    get_run_statuses,
    read_stored_rows,
    to_sorted_tuples,
)


def order(order_id, buyer_id, supplier_id=None):
    return (
        order_id,
        f"N{order_id}",
        DAY,
        buyer_id,
        supplier_id,
        None,
        "RECEIVED",
        NOON,
    )


@pytest.fixture
def loaded(warehouse):
    """Seed a customer duplicated under two codes, another customer, a product and a two-line order."""
    customers = [(1, "A", "Acme Ltd"), (2, "B", "ACME, Ltd."), (3, "C", "Dyn")]
    overwrite_tables(
        warehouse,
        core_customer=[(*customer, "Ulm", "DE", NOON) for customer in customers],
        core_product=[(4, "S", "Bolt", "KG", 2, NOON)],
        core_order=[order(10, 1, 2)],
        core_order_line=[(20, 10, 1, 4, 1, 5), (21, 10, 2, 4, 1, 7)],
    )
    return warehouse


def test_replay_loads_line_exactly_once_after_its_order_arrives(
    spark, loaded, monkeypatch
):
    lines = [
        ("N11", 1, "S", 2, 3),
        ("N11", 2, "T", 1, 1),
        ("N11", 3, "S", 1),
        ("N11", 3, "S", 2),
    ]
    overwrite_tables(loaded, stg_order_line=lines)
    insert_lines(loaded)
    overwrite_tables(loaded, stg_order_line=[])
    loaded.append(CORE_ORDER, make_df(spark, CORE_ORDER, [order(11, 1)]))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loaded, "replace", lambda *_: 1 / 0)
        replay_lines(loaded)
    for _ in range(2):
        main(["replay", loaded.location])
        assert read_stored_rows(loaded, CORE_ORDER_LINE, "*")[2:] == [
            (22, 11, 1, 4, 2, 3, 6)
        ]
        assert read_stored_rows(loaded, QUARANTINED_LINES, "line_no", "reason") == [
            (2, "unknown_sku"),
            *[(3, "conflict")] * 2,
        ]
    assert get_run_statuses(loaded) == ["FAILED", "SUCCESS", "SUCCESS"]


def test_amendments_update_only_changed_fields_and_are_logged(loaded):
    amended_date = date(2026, 2, 1)
    overwrite_tables(
        loaded,
        stg_order_header=[("N10", amended_date, "A", None, "EUR"), ("NEW", DAY, "A")],
        stg_order_line=[("N10", 1, "S", 3, "0.125"), ("N10", 2, "UNKNOWN", 1, 7)],
    )
    assert to_sorted_tuples(amend(loaded)) == [
        ("N10", None, "applied"),
        ("N10", 1, "applied"),
        ("N10", 2, "unknown_code"),
    ]
    main(["amend", loaded.location])
    assert content(loaded)[2:] == [
        [(10, "N10", amended_date, 1, None, None, "RECEIVED", NOON)],
        [(20, 10, 1, 4, 3, Decimal("0.125"), Decimal("0.38")), (21, 10, 2, 4, 1, 7, 7)],
    ]
    assert read_stored_rows(
        loaded, AMENDMENT_LOG, "field_name", "old_value", "new_value"
    ) == [
        ("order_date", "2026-01-05", "2026-02-01"),
        ("quantity", "1.0000", "3.0000"),
        ("supplier_code", "B", None),
        ("unit_price", "5.0000", "0.1250"),
    ]
    quarantine_counts = quarantine_summary(loaded, STAGING_TABLES)
    assert to_sorted_tuples(quarantine_counts) == [
        ("stg_order_line", "unknown_code", 1)
    ]


def test_repair_quarantines_rows_with_unrepairable_foreign_keys(spark, loaded):
    loaded.append(
        CORE_ORDER, make_df(spark, CORE_ORDER, [order(11, 9, 8), order(12, 3, 8)])
    )
    lines = [(22, 11, 1, 7, 2, 3), (23, 12, 1, 7, 1, 4), (24, 13, 1, 4, 1, 9)]
    loaded.append(CORE_ORDER_LINE, make_df(spark, CORE_ORDER_LINE, lines))
    assert to_sorted_tuples(repair_references(loaded)) == [
        ("core_order", 11, "unknown_buyer", 9, None),
        ("core_order", 12, "unknown_supplier", 8, None),
        ("core_order_line", 22, "order_removed", 11, 6),
        ("core_order_line", 23, "unknown_product", 7, 4),
        ("core_order_line", 24, "unknown_order", 13, None),
    ]
    main(["repair", loaded.location])
    assert read_stored_rows(loaded, CORE_ORDER, "*") == [order(10, 1, 2), order(12, 3)]
    assert read_stored_rows(loaded, CORE_ORDER_LINE, "order_line_id") == [(20,), (21,)]
    assert read_stored_rows(
        loaded, get_quarantine_table(CORE_ORDER), *CORE_ORDER.columns
    ) == [order(11, 9, 8)]


def test_customer_merge_remaps_orders_and_compaction_preserves_data(spark, loaded):
    streamed_order = make_df(spark, CORE_ORDER, [order(11, 2, 3)]).selectExpr(
        "*", "'a.edi' AS file_name"
    )
    loaded.append(STORED_ORDER, streamed_order)
    for command in ("consolidate", "consolidate", "compact"):
        main([command, loaded.location])
        assert read_stored_rows(loaded, CORE_CUSTOMER, "customer_code") == [
            ("A",),
            ("C",),
        ]
        assert read_stored_rows(
            loaded, STORED_ORDER, "order_id", "buyer_id", "supplier_id", "file_name"
        ) == [
            (10, 1, 1, None),
            (11, 1, 3, "a.edi"),
        ]
    assert read_stored_rows(
        loaded, RETIRED_CUSTOMERS, *RETIRED_CUSTOMERS.columns[:4]
    ) == [(2, "B", 1, "A")]
    assert (len(loaded.parts(CORE_ORDER)), loaded.update_count(CORE_ORDER)) == (1, 0)
