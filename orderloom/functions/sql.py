"""SQL expression helpers for ``selectExpr``, ``where`` and ``agg``.

Days and hours are computed from epoch seconds, so they are UTC regardless of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, using each keyword as the alias."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_table_ref(path: str) -> str:
    """Return a SQL table reference to a Parquet file or folder. Files are re-listed on every run."""
    return "parquet.`" + path.replace("`", "``") + "`"


def double_array(numbers: Iterable[float]) -> str:
    """Format the numbers as a SQL array of doubles without losing precision."""
    return f"array({', '.join(f'{number!r}D' for number in numbers)})"


def struct_of(columns: Iterable[str]) -> str:
    """Wrap the columns in a struct. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(columns)})"


def first_matching_case(**conditions: str) -> str:
    """Build a CASE expression returning the keyword of the first true condition, or null if none."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END"


def line_amount(price: str) -> str:
    """Multiply ``quantity`` by a price (0 if null) and round half away from zero to cents."""
    return f"CAST(round(quantity * coalesce({price}, 0), 2) AS DECIMAL(32,2))"


NET_AMOUNT = line_amount("unit_price")
ORDER_MONTH = "trunc(order_date, 'month')"


def ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def period_start(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    return (
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {seconds}) * {seconds})"
    )


def micros_between(start: str, end: str) -> str:
    """Compute the exact time from ``start`` to ``end`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Compute the time from ``start`` to ``end`` in fractional seconds."""
    return f"({micros_between(start, end)} / 1e6)"
