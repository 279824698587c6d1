"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tus va ol ne pri do sa é ün tha ber qui".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  \n\n",
    "IT'S we'll 'tis don't 'RE 1234 5.6",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ ﬁ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a \N{ANGSTROM SIGN}",
    "a\xa0  b\x85  c\x1c  d\N{IDEOGRAPHIC SPACE}  e\N{LINE SEPARATOR}\n\nf",
    "日本語のテキスト、空白なし。 한국어 العربية 👩‍👩‍👧 ²½",
    "x<|endoftext|>y  <|endoftext|> <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    f"nul\x00inside and the noncharacter {chr(0xFFFF)} too",
    "a" * 1001,
    "ends in a blank ",
]


def generate_text(seed: int, word_count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words with occasional line breaks, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return "".join(word + rng.choice(" " * 30 + "\n") for word in words).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a multi-batch text, null IDs, a duplicate row and a duplicate ID."""
    duplicate_row = (2001, generate_text(901, 80))
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, generate_text(900, 75_000)),
        duplicate_row,
        duplicate_row,
        (2002, generate_text(902, 70)),
        (2002, generate_text(903, 70)),
        (None, generate_text(904, 60)),
        (None, generate_text(905, 60)),
        (None, None),
    ]


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a three-partition DataFrame from a schema of ``long`` and ``string`` columns."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    arrow_schema = pa.schema(
        {
            name: arrow_types[type_name]
            for name, type_name in map(str.split, schema.split(","))
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with optional dummy columns to test name collisions."""
    df = create_dataframe(spark, rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in conflicting_columns))


def count_value_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())
