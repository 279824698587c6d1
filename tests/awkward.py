"""Random synthetic test tables with far more data quality issues than production data.

Values are sampled from small domains, so ties, duplicates, conflicts, nulls and orphaned foreign
keys are common. The EDIFACT and CSV content is deliberately corrupted.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from orderloom.schema import STAGING_TABLES
from tests.building import DAY, NOON, minutes_after_noon

_CODES = [*(f"C{n}" for n in range(16)), "c1", "C2 ", "", "Ü𝄞", "￿", 'a,"b"', "x" * 51]
_SKUS = [
    *(f"S{n}" for n in range(16)),
    "s1",
    " S2",
    "",
    "two\nlines",
    "a\r\nb",
    "#\\",
    "y" * 65,
]
_NUMBERS = [*(f"N{n}" for n in range(50)), "n1", "N2 ", "𝄞", "￿", "z" * 65]
_NAMES = [
    "Acme AG",
    "ACME A.G.",
    "Acne AG",
    "Acné AG",
    "Acne AGs",
    "𝐀cme AG",
    "--",
    "B",
    "C",
]
_CITIES = ["Ulm", "Ulm", "Ulm", "ulm", "", None]
_COUNTRIES = ["DE", "DE", "de", "DEU", None]
_QUANTITIES = ["1", "2", "2.5", "0", "-1", "0.0001", "9999999999.9999"]
_PRICES = ["0.125", "0.125", "0.625", "0.025", "10", "1000", "0", "-0.005", None]
# Orders with the same buyer and date, distinguishable only by their lines.
_DUPLICATE_ORDER_IDS = range(200, 225)
_SEGMENT_PADDING = ["", "", "\n", "\r\n", "\n  ", " ", " \t", "'", " ' "]
_EDGE_CASE_NUMBERS = [
    " 7 ",
    "+.5",
    "5.",
    "1e2",
    "1E-5",
    "0.00005",
    "2,5",
    "",
    "nan",
    "1_0",
    "1e14",
    "٣",
]
_EDGE_CASE_DATES = [
    "690101",
    "680229",
    "20260131",
    "00010101",
    "00000101",
    "20260230",
    "2026011",
    "",
]
_EDGE_CASE_SEGMENTS = [
    *(
        "UNH+2+ORDERS",
        "UNT+3+2",
        "UNT+x",
        "UNT+",
        "UNS+S",
        "UNZ",
        "﻿UNB+1",
        "lin+9++S1",
    ),
    *(
        "BGM+231+X",
        "BGM+220",
        "BGM+220+",
        "BGM+220+A:B",
        "BGM",
        "NAD+BY+",
        "NAD+BY:1",
        "NAD+",
    ),
    *(
        "NAD+DP+D1",
        "NAD+BY+O?'N",
        "FTX+AAI+++a?+b?:c??:d",
        "FTX+AAI",
        "FTX+AAI+++",
        "FTX++++?x",
    ),
    *(
        "LIN+",
        "LIN+x++S1",
        "LIN+007+1+S2+3",
        "LIN+2147483647++S3",
        "LIN+2147483648",
        "LINE+1",
    ),
    *(
        "QTY+12:5",
        "QTY+21:4:PCE",
        "PRI+AAB:7",
        "DTM+2:1",
        "CUX+2:CHF:9",
        "CUX+2:EUR",
        "CUX+2:",
    ),
]


class _RowGenerator(Random):
    def moment(self) -> datetime:
        """Return a timestamp on a half-hour grid spanning midnight, sometimes a microsecond late."""
        return minutes_after_noon(30 * self.randrange(10, 90)) + timedelta(
            microseconds=self.choice([0, 0, 1])
        )

    def day(self) -> object:
        return DAY - timedelta(
            days=self.choice([0, 1, 27, 28, 31, 180, 365, self.randrange(800)])
        )

    def row(self, *domains: list) -> tuple:
        return tuple(self.choice(domain) for domain in domains)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def mostly(self, common_values: list, edge_cases: list) -> object:
        return self.choice(edge_cases if self.random() < 0.08 else common_values)

    def edi_bytes(self) -> bytes:
        segments = [
            "UNH+1+ORDERS",
            f"BGM+220+{self.choice(_NUMBERS)}{self.choice(['', '', 'a', 'b'])}+9",
            f"DTM+137:{self.mostly(['260105', '20260105'], _EDGE_CASE_DATES)}:102",
            f"NAD+BY+{self.mostly(['C1'], _CODES)}::92",
            f"NAD+SU+{self.mostly(['C2'], _CODES)}",
        ]
        for _ in range(self.randrange(5)):
            segments += [
                f"LIN+{self.randrange(1, 7)}++{self.choice(_SKUS)}:SA",
                f"QTY+21:{self.mostly(_QUANTITIES, _EDGE_CASE_NUMBERS)}",
                f"PRI+AAA:{self.mostly(_PRICES[:-1], _EDGE_CASE_NUMBERS)}:CT",
            ]
        segments.append(f"UNT+{len(segments) + 1}+{self.mostly(['1'], ['', '2'])}")
        for _ in range(self.choice([0, 1, 3])):
            segments.insert(
                self.randrange(len(segments)), self.choice(_EDGE_CASE_SEGMENTS)
            )
        padding = self.choice(_SEGMENT_PADDING)
        payload = "".join(
            f"{s}'{padding}" for s in segments if self.random() > 0.02
        ).encode()
        offset = self.randrange(len(payload))
        return self.mostly(
            [payload],
            [b"", payload[:offset], payload[:offset] + b"\xfc" + payload[offset:]],
        )

    def edi_files(self) -> list[tuple]:
        contents = self.with_repeats([self.edi_bytes() for _ in range(200)])
        contents += [content.replace(b"'\n", b"'") for content in contents[:30]]
        file_names = [
            f"{n}{self.mostly(['.edi'], ['.EDI', '.txt'])}"
            for n in range(len(contents))
        ]
        return [
            (file_name, self.choice(["a", "a", "A", "", None]), self.moment(), content)
            for file_name, content in zip(file_names, contents)
        ]

    def csv_text(self, header: list[str]) -> str:
        values_by_column = {
            "ExternalOrderNo": _NUMBERS[:-1],
            "OrderDate": ["2026-01-05", " 2024-02-29 "],
            "LineNo": ["1", "+2", " 03", "-4", "9"],
            "Quantity": ["1", "1.00005", "-.5e1"],
            "SKU": [sku for sku in _SKUS[:-1] if sku],
            **dict.fromkeys(["BuyerCode", "SupplierCode", "CustomerCode"], _CODES[:18]),
            **dict.fromkeys(
                ["CustomerName", "ProductName"], ["Acme", 'A "b", c', "d\r\ne", " "]
            ),
            **dict.fromkeys(["UnitPrice", "ListPrice"], _PRICES),
        }
        edge_cases = [
            "",
            "w" * 201,
            "2026-02-30",
            "2026-1-5",
            "2147483648",
            *_EDGE_CASE_NUMBERS,
        ]
        header = self.sample(header, len(header))
        header = self.mostly(
            [header], [header[1:], [*header, "Note"], [*header, header[0]]]
        )
        records = [header]
        for _ in range(self.choice([0, 1, 3, 5])):
            record = [
                self.choice(values_by_column.get(name, ["𝄞𝄞", "DE", ""]))
                for name in header
            ]
            corrupt_record = [self.choice(edge_cases), *record[1:]]
            records.append(
                self.mostly(
                    [record],
                    [[], record[:-1], [*record, "x"], corrupt_record, corrupt_record],
                )
            )
        buffer = io.StringIO()
        line_terminator, quoting = self.row(
            ["\n", "\r\n"], [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        )
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            records
        )
        return self.mostly(
            [buffer.getvalue()], ["", "\n", buffer.getvalue().rstrip("\r\n")]
        )

    def csv_files(self) -> list[tuple]:
        return [("notes", "readme.csv", "x")] + [
            (f"drop{n}", table.csv_name, self.csv_text(table.csv_columns))
            for n in range(20)
            for table in STAGING_TABLES
            if self.random() < 0.9
        ]

    def core_customer(self) -> list[tuple]:
        return [
            (3 * n + 1, code, self.choice([*_NAMES, code, f"Buyer {code}"]))
            + self.row(_CITIES, _COUNTRIES, [NOON])
            for n, code in enumerate([*_CODES[:12], *(f"D{n}" for n in range(40))])
        ]

    def core_product(self) -> list[tuple]:
        return [
            (
                n + 1,
                sku,
                *self.row(
                    ["Bolt", sku, f"Product {sku}"], ["EA", "KG"], _PRICES, [NOON]
                ),
            )
            for n, sku in enumerate(_SKUS[:12])
        ]

    def core_order(self) -> list[tuple]:
        party_ids = [1, 1, 1, 1, 2, 155, *range(1, 90, 3)]
        duplicate_orders = [
            (n, f"T{n}", DAY, 1, None, None, "RECEIVED", minutes_after_noon(n % 3))
            for n in _DUPLICATE_ORDER_IDS
        ]
        return duplicate_orders + [
            (2 * n + 1, order_no, self.day())
            + self.row(
                party_ids,
                [*party_ids, *[None] * 20],
                ["EUR", "CHF", None],
                ["RECEIVED"],
            )
            + (self.moment(),)
            for n, order_no in enumerate(
                [*_NUMBERS[:20], *(f"M{n}" for n in range(70))]
            )
        ]

    def core_order_line(self) -> list[tuple]:
        lines = []
        for order_id in [*range(1, 180, 2), 180, 181]:
            product_ids = self.choice(
                [[], [1], [1, 2, 3, 4], self.choices(range(1, 15), k=8)]
            )
            for line_no, product_id in enumerate(product_ids, start=1):
                quantity_and_price = (
                    (1, None)
                    if len(product_ids) == 1
                    else self.row(_QUANTITIES, _PRICES)
                )
                lines.append(
                    (len(lines) + 5, order_id, line_no, product_id, *quantity_and_price)
                )
        for order_id in _DUPLICATE_ORDER_IDS:
            for line_no in range(self.randrange(4)):
                lines.append(
                    (len(lines) + 5, order_id, line_no, 1, 1, self.choice([0, None]))
                )
        return lines

    def stg_order_header(self) -> list[tuple]:
        domains = (_NUMBERS, [DAY], _CODES, [*_CODES, None], ["EUR", "", None])
        return self.with_repeats([self.row(*domains) for _ in range(45)])

    def stg_order_line(self) -> list[tuple]:
        domains = (_NUMBERS, [0, 1, 2, 9], _SKUS, _QUANTITIES, _PRICES)
        return self.with_repeats([self.row(*domains) for _ in range(150)])

    def stg_customer(self) -> list[tuple]:
        domains = (_CODES, _NAMES[:2], _CITIES, _COUNTRIES)
        return self.with_repeats([self.row(*domains) for _ in range(25)])

    def stg_product(self) -> list[tuple]:
        domains = (_SKUS, ["Bolt", "Nut"], ["EA", "KG", "", None], _PRICES)
        return self.with_repeats([self.row(*domains) for _ in range(25)])

    def upsert_calls(self) -> list[tuple]:
        codes = [*_CODES[10:], *_SKUS[10:], "C1", "C1", "S1", "S1", None]
        domains = (
            ["customer", "product"],
            codes,
            ["Acme AG", "Acme AG", "", None],
            _CITIES[2:],
        )
        domains += (["DE", None], ["KG", "", None, None], _PRICES)
        return self.with_repeats(
            [(n, self.moment(), *self.row(*domains)) for n in range(200)]
        )

    def run_log(self) -> list[tuple]:
        rows = []
        for _ in range(120):
            start_time = self.moment()
            end_times = [
                None,
                *(
                    start_time + timedelta(minutes=m)
                    for m in (-30, 0, 30, 60, 60.001, 150)
                ),
            ]
            statuses = ["STARTED", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "failed"]
            messages = ["Load complete", "Load complete", "Product upserted", "", None]
            rows.append(
                (
                    self.randrange(70),
                    start_time,
                    *self.row(end_times, statuses, messages),
                )
            )
        return self.with_repeats(rows)


def generate_edge_case_rows(table_name: str, seed: int = 0) -> list[tuple]:
    """Generate the rows of one input table, deterministically for a given seed."""
    return getattr(_RowGenerator(f"{table_name}/{seed}"), table_name)()
