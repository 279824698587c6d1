"""Test the text conversion functions against their Python equivalents."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

from orderloom.functions.sql import NET_AMOUNT, literal
from orderloom.functions.text import decode_utf8, to_date, to_decimal, to_int
from orderloom.schema import STG_ORDER_LINE
from tests.building import columns, make_df
from tests.comparing import to_sorted_tuples


def apply_conversion(spark, conversion, values):
    return dict(
        to_sorted_tuples(
            columns(spark, given=values).selectExpr("given", conversion("given"))
        )
    )


def test_decode_utf8_drops_invalid_bytes_like_python(spark):
    rng = Random(1)
    fragments = [text.encode() for text in "a'ü€𝄞�"]
    fragments += [
        bytes([byte])
        for byte in b"\x00\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xf5\xff"
    ]
    samples = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)
    ]
    expected = {raw: raw.decode("utf-8", "ignore") for raw in samples}
    assert apply_conversion(spark, decode_utf8, samples) == expected


def test_decimal_parsing(spark):
    valid_cases = {
        **{" 7 ": "7", "+.5": "0.5", "5.": "5", "-1E2": "-100", "1e+0002": "100"},
        **{
            "9.99995": "10",
            "-0.00005": "-0.0001",
            "0.000049": "0",
            "0" * 50 + "1": "1",
        },
        **{"1e-999999999999": "0", "0e999999999999": "0", "0e50": "0", "1e-9999": "0"},
        **{"99999999999999.99994": "99999999999999.9999", "1." + "3" * 60: "1.3333"},
    }
    invalid_inputs = [
        "",
        ".",
        "2,5",
        "nan",
        "inf",
        "1_000",
        "٣",
        "1e",
        "1 2",
        "\t1",
        "1\n",
    ]
    invalid_inputs += ["1d", "0x1", "1e14", "99999999999999.99995", "1e999999999999"]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_conversion(spark, to_decimal, expected) == expected


def test_integer_parsing(spark):
    expected = {" +007 ": 7, "-2147483648": -(2**31), "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["", "2147483648", "1.0", "1e1", "٣", "- 1"])
    assert apply_conversion(spark, to_int, expected) == expected


def test_date_parsing(spark):
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    expected |= dict.fromkeys(
        ["2026-02-29", "2026-1-5", "0000-01-01", "2026-01-05T00", "20260105"]
    )
    assert apply_conversion(spark, to_date, expected) == expected


def test_net_amounts_round_half_away_from_zero_and_do_not_overflow(spark):
    max_decimal = "99999999999999.9999"
    amounts = [("1", "0.125"), ("-1", "0.125"), ("3", None), (max_decimal, max_decimal)]
    lines = make_df(
        spark, STG_ORDER_LINE, [("N", n, "S", *a) for n, a in enumerate(amounts)]
    )
    net_amounts = [
        str(net) for _, net in to_sorted_tuples(lines.selectExpr("line_no", NET_AMOUNT))
    ]
    assert net_amounts == ["0.13", "-0.13", "0.00", "9999999999999999980000000000.00"]


def test_literals_preserve_quotes_and_backslashes(spark):
    text = "a'b\\'\\n\"\n"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
