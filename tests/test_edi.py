"""Tests for EDIFACT parsing. All messages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from orderloom.edi.interchange import check_control_counts, summarize_messages
from orderloom.edi.orders import (
    order_headers,
    order_lines,
    parse_edi_files,
    extract_parties,
    products,
)
from orderloom.schema import EDI_FILES
from tests.building import NOON, make_df, make_order_file
from tests.comparing import assert_results_equal, run_sql, to_sorted_tuples


def inbox(spark, *contents):
    payloads = (
        content.encode() if isinstance(content, str) else content
        for content in contents
    )
    return make_df(
        spark,
        EDI_FILES,
        [(f"{n}.edi", None, NOON, payload) for n, payload in enumerate(payloads)],
    )


def parse_order_lines(spark, text):
    lines = to_sorted_tuples(
        order_lines(parse_edi_files(inbox(spark, f"BGM+220+N'{text}")))
    )
    return [line[2:] for line in lines]


def test_parses_simple_order(spark):
    parsed_df = parse_edi_files(
        inbox(spark, make_order_file("N1", (1, "A", 5, "9.99"), (2, "B", 2, "19.99")))
    )
    assert to_sorted_tuples(order_headers(parsed_df)) == [
        ("N1", date(2026, 1, 5), "B", None, "EUR")
    ]
    assert to_sorted_tuples(order_lines(parsed_df)) == [
        (1, "N1", 1, "A", 5, Decimal("9.99")),
        (2, "N1", 2, "B", 2, Decimal("19.99")),
    ]
    assert to_sorted_tuples(products(parsed_df)) == [
        ("A", "A", "EA", 0),
        ("B", "B", "EA", 0),
    ]


def test_uses_last_header_value_and_extracts_all_parties(spark):
    text = "UNH+1'BGM+220+OLD'NAD+BY+B1'UNT+4+1'UNH+2'BGM+220+N:2+9'NAD+BY+O?'N'NAD+SU+'NAD+DP+D'"
    parsed_df = parse_edi_files(inbox(spark, text))
    assert to_sorted_tuples(order_headers(parsed_df)) == [
        ("N:2", None, "O?", "", "EUR")
    ]
    assert [code for code, *_ in to_sorted_tuples(extract_parties(parsed_df))] == [
        "",
        "B1",
        "O?",
    ]


def test_two_digit_years_pivot_at_69(spark):
    files_df = inbox(
        spark,
        *(
            make_order_file(raw_date, day=raw_date)
            for raw_date in ("680101", "690101", "000229")
        ),
    )
    order_dates = [
        header[1]
        for header in to_sorted_tuples(order_headers(parse_edi_files(files_df)))
    ]
    assert order_dates == [date(2000, 2, 29), date(2068, 1, 1), date(1969, 1, 1)]


@pytest.mark.parametrize(
    ("text", "lines"),
    [
        (
            "LIN+7++A:IN'LIN+X++B'LIN+007++C'",
            [(7, "A", 0, 0), (2, "B", 0, 0), (7, "C", 0, 0)],
        ),
        ("LIN+1'LIN+2++'lin+3++C'", [(1, "", 0, 0), (2, "", 0, 0)]),
        (
            "QTY+21:x'LIN+1++A'QTY+21:1'QTY+21:2:PCE'QTY+12:5'PRI+AAB:7'",
            [(1, "A", 2, 0)],
        ),
        ("\r\n\t LIN+1++A B ' ''\u00a0QTY+21:3\u3000'PRI+AAA:4\n", [(1, "A B", 3, 4)]),
        ("FTX+AAI+++LIN+1++A'", []),
    ],
)
def test_order_line_parsing_rules(spark, text, lines):
    assert parse_order_lines(spark, text) == lines


@pytest.mark.parametrize(
    ("text", "reason", "bad_value"),
    [
        ("", "no_order_number", None),
        ("BGM+231+N'", "no_order_number", None),
        ("BGM+220+N'BGM+220++9'", "no_order_number", None),
        ("BGM+220+N'DTM+137:20260230'DTM+137:20260101'", "bad_date", "20260230"),
        ("LIN+1'QTY+21:x'DTM+137:202601011200:203'", "bad_date", "202601011200"),
        ("BGM+220+N'LIN+1'QTY+21:x'LIN+2147483648'", "bad_line_no", "2147483648"),
        ("BGM+220+N'LIN+1'PRI+AAA:9,99'QTY+21:'QTY+21:1'", "bad_quantity", ""),
        ("BGM+220+N'LIN+1'PRI+AAA:1e14:CT'PRI+AAA:x'", "bad_price", "1e14"),
    ],
)
def test_rejects_invalid_files_with_reason(spark, text, reason, bad_value):
    parsed_df = parse_edi_files(inbox(spark, text))
    assert to_sorted_tuples(parsed_df.select("reason", "bad_value")) == [
        (reason, bad_value)
    ]
    assert order_headers(parsed_df).isEmpty()


def test_strict_mode_raises_on_invalid_values_but_skips_non_orders(spark):
    assert order_headers(
        parse_edi_files(inbox(spark, "BGM+380+N'"), strict=True)
    ).isEmpty()
    with pytest.raises(Exception, match='0.edi: bad_price "9,99"'):
        to_sorted_tuples(
            parse_edi_files(
                inbox(spark, make_order_file("N", (1, "A", 1, "9,99"))), strict=True
            )
        )


def test_parses_large_files_without_truncation(spark):
    padding = f"FTX+AAI+++a{' ' * 500_000}b '".encode()
    payload = padding + make_order_file(
        "N", *((n, "A", n, 1) for n in range(1, 30_001))
    )
    totals_df = order_lines(parse_edi_files(inbox(spark, payload))).selectExpr(
        "count(*)", "max(quantity)"
    )
    assert to_sorted_tuples(totals_df) == [(30_000, 30_000)]


def test_interchange_escapes_message_boundaries_and_control_counts(spark):
    text = (
        "UNB+x'UNH+1+ORDERS'BGM+220+A?+1??+9'NAD+BY+O?'N::92'FTX+AAI+++a?:b?0:c'FTX+AAI+++d'"
        "LIN+1'UNT+7+1'LIN+2'UNH+2'BGM+220+B'FTX+AAI'UNH+3'UNT+2+4'UNH+4'UNT+9+4'UNH+5'UNT+x+5'"
    )
    assert to_sorted_tuples(summarize_messages(inbox(spark, text)).drop("file_name"))[
        :2
    ] == [
        (1, "A+1?", "O'N", None, "a:b0", 1),
        (2, "B", None, None, None, 0),
    ]
    assert to_sorted_tuples(
        check_control_counts(inbox(spark, text)).drop("file_name")
    ) == [
        (1, 7, 7, "ok"),
        (2, 3, None, "no_trailer"),
        (3, 2, 2, "reference_mismatch"),
        (4, 2, 9, "count_mismatch"),
        (5, 2, None, "bad_count"),
    ]


def test_sample_orders_round_trip_through_edifact(spark, sample_tables):
    from_clause = "core_order JOIN core_order_line USING (order_id) JOIN core_product USING (product_id)"
    files = run_sql(
        sample_tables,
        f"""SELECT order_id || '.edi' AS file_name, encode(
                format('BGM+220+{{}}+9''', external_order_no) || string_agg(format(
                    'LIN+{{}}++{{}}:SA''QTY+21:{{}}''PRI+AAA:{{}}''',
                    line_no, sku, quantity::TEXT, coalesce(unit_price, 0)::TEXT), chr(10))
            ) AS file_bytes FROM {from_clause} GROUP BY order_id, external_order_no""",
    )
    select_list = "external_order_no, line_no, sku, quantity, coalesce(unit_price, 0) AS unit_price"
    assert_results_equal(
        order_lines(parse_edi_files(spark.createDataFrame(files))).drop(
            "line_position"
        ),
        run_sql(sample_tables, f"SELECT {select_list} FROM {from_clause}"),
    )
