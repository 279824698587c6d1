"""Test the reports against hand-computed results on a synthetic warehouse of five orders."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from orderloom.jobs import jobs
from tests.building import NOON, minutes_after_noon, write_export
from tests.comparing import to_sorted_tuples

JAN_24 = date(2024, 1, 1)
JAN_25 = date(2025, 1, 1)
FEB_25 = date(2025, 2, 1)
ORDER_DATES = {
    1: date(2024, 1, 10),
    2: date(2025, 1, 10),
    3: date(2025, 2, 6),
    4: date(2025, 2, 7),
}


def order(order_id, order_date, buyer_id, supplier_id, currency, *load_date_parts):
    created_at = datetime(*load_date_parts, tzinfo=UTC)
    return (
        order_id,
        f"N{order_id}",
        order_date,
        buyer_id,
        supplier_id,
        currency,
        "RECEIVED",
        created_at,
    )


TABLES = {
    "core_customer": [
        (1, "A", "Acme", "Ulm", "DE", NOON),
        (2, "B", "Bolt", "Graz", "AT", NOON),
        (3, "S", "Supply", "Lyon", "FR", NOON),
    ],
    "core_product": [
        (1, "P", "Pin", "EA", 10, NOON),
        (2, "Q", "Quill", "EA", None, NOON),
    ],
    "core_order": [
        order(1, ORDER_DATES[1], 1, 3, "EUR", 2024, 1, 12),
        order(2, ORDER_DATES[2], 1, 3, None, 2025, 2, 1),
        order(3, ORDER_DATES[3], 2, 3, "EUR", 2025, 2, 5),
        order(4, ORDER_DATES[4], 1, None, "EUR", 2025, 2, 7),
        order(5, ORDER_DATES[4], 2, 3, "EUR", 2025, 2, 10),
    ],
    # Order totals are 40, 60, 20, 60 and 0. The last line is an orphan with no matching order.
    "core_order_line": [
        (1, 1, 1, 1, 4, 10),
        (2, 2, 1, 1, 5, 12),
        (3, 2, 2, 2, 1, None),
        (4, 3, 1, 1, 3, "8.335"),
        (5, 3, 2, 2, -1, "5.005"),
        (6, 4, 1, 1, 10, 6),
        (7, 9, 1, 1, 99, 99),
    ],
    "run_log": [
        (1, minutes_after_noon(0), None, "STARTED"),
        (1, minutes_after_noon(0), minutes_after_noon(1), "FAILED", "first"),
        (2, minutes_after_noon(2), None, "STARTED"),
        (3, minutes_after_noon(3), minutes_after_noon(6), "FAILED", "second"),
        (4, minutes_after_noon(5), minutes_after_noon(7), "SUCCESS"),
        (5, minutes_after_noon(7), minutes_after_noon(8), "FAILED"),
    ],
}

EXPECTED = {
    "order_totals": [
        (1, "N1", ORDER_DATES[1], 1, 1, 1, 0, 40),
        (2, "N2", ORDER_DATES[2], 1, 2, 2, 1, 60),
        (3, "N3", ORDER_DATES[3], 2, 2, 2, 0, 20),
        (4, "N4", ORDER_DATES[4], 1, 1, 1, 0, 60),
        (5, "N5", ORDER_DATES[4], 2, 0, 0, 0, 0),
    ],
    "country_trade_flows": [
        ("EUR", "AT", "FR", 1, 20, 1),
        ("EUR", "DE", None, 1, 60, 0.375),
        ("EUR", "DE", "FR", 2, 100, 0.625),
    ],
    "sales_rollup_by_geography": [
        ("city", 2024, "DE", "Ulm", 1, 1, 1, 40),
        ("city", 2025, "AT", "Graz", 2, 1, 1, 20),
        ("city", 2025, "DE", "Ulm", 3, 2, 1, 120),
        ("country", 2024, "DE", None, 1, 1, 1, 40),
        ("country", 2025, "AT", None, 2, 1, 1, 20),
        ("country", 2025, "DE", None, 3, 2, 1, 120),
        ("total", None, None, None, 6, 4, 2, 180),
        ("year", 2024, None, None, 1, 1, 1, 40),
        ("year", 2025, None, None, 5, 3, 2, 140),
    ],
    "top_products_per_month": [
        (JAN_24, 1, 1, "P", "Pin", 4, 40, 1),
        (JAN_25, 1, 1, "P", "Pin", 5, 60, 1),
        (JAN_25, 2, 2, "Q", "Quill", 1, 0, 0),
        (FEB_25, 1, 1, "P", "Pin", 13, 85.01, 85.01 / 80),
        (FEB_25, 2, 2, "Q", "Quill", -1, -5.01, -5.01 / 80),
    ],
    "product_sales_growth": [
        (1, JAN_24, 40, 0, 0, 40, None),
        (1, JAN_25, 60, 0, 40, 60, 0.5),
        (1, FEB_25, 85.01, 60, 0, 145.01, None),
        (2, JAN_25, 0, 0, 0, 0, None),
        (2, FEB_25, -5.01, 0, 0, -5.01, None),
    ],
    "trailing_product_demand": [
        (1, ORDER_DATES[1], 4, 4, 1),
        (1, ORDER_DATES[2], 5, 5, 1),
        (1, ORDER_DATES[3], 3, 8, 2),
        (1, ORDER_DATES[4], 10, 13, 2),
        (2, ORDER_DATES[2], 1, 1, 1),
        (2, ORDER_DATES[3], -1, 0, 2),
    ],
    "discount_against_list_price": [
        (1, 2024, 1, 0, 40, 40, 0),
        (1, 2025, 2, 1, 120, 150, 0.2),
        (2, 2025, 1, 0, 25.01, 30, 4.99 / 30),
    ],
    "buyer_abc_classes": [(1, 160, 1, 160 / 180, "A"), (2, 20, 2, 1, "B")],
    "buyer_cohort_retention": [
        *((JAN_24, months, 1, 1, 1) for months in (0, 12, 13)),
        (FEB_25, 0, 1, 1, 1),
    ],
    "supplier_scorecard": [
        (3, 2024, "Supply", 1, 1, 1, 40, 40, 1, 1),
        (3, 2025, "Supply", 2, 2, 2, 80, 40, 1, 0.75),
    ],
    "order_load_lag": [
        (JAN_24, 1, 0, 0, 2, 2, 2),
        (JAN_25, 1, 0, 1, 22, 22, 22),
        (FEB_25, 3, 1, 0, 0, 3, 3),
    ],
    "audit_failure_streaks": [
        (1, 3, 2, minutes_after_noon(0), minutes_after_noon(5), "first"),
        (5, 5, 1, minutes_after_noon(7), None, None),
    ],
    "audit_overlapping_runs": [(3, "FAILED", 1, 0), (4, "SUCCESS", 1, 1)],
}


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, location, job):
    def to_approx(value):
        return (
            pytest.approx(float(value)) if isinstance(value, Decimal | float) else value
        )

    assert [
        tuple(map(to_approx, row))
        for row in to_sorted_tuples(jobs()[job](spark, location))
    ] == EXPECTED[job]
