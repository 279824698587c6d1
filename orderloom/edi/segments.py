"""SQL expressions for parsing the text of an EDIFACT file.

The text is first normalized to the form ``'UNH+1'BGM+220+X'``, with exactly one apostrophe before
and after every segment. Segments can then be found by prefix with a substring search, so each
file is parsed within its own row and no shuffle is needed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from orderloom.functions.sql import literal
from orderloom.functions.text import decode_utf8
from orderloom.operators.layout import with_columns_no_inline

# The prefixes of the segments that make up an order.
ORDER_NUMBER = "BGM+220+"
ORDER_DATE = "DTM+137:"
BUYER = "NAD+BY+"
SUPPLIER = "NAD+SU+"
LINE = "LIN+"
QUANTITY = "QTY+21:"
PRICE = "PRI+AAA:"
ORDER_SEGMENTS = (ORDER_NUMBER, ORDER_DATE, BUYER, SUPPLIER, LINE, QUANTITY, PRICE)
# The order's currency is for reporting only: loads store every order in the default currency.
CURRENCY = "CUX+2:"

IS_EDI_FILE = "endswith(file_name, '.edi')"
FILE_TEXT = decode_utf8("file_bytes")
TERMINATOR = literal("'")

_SPACE = r"\p{IsWhite_Space}"


def with_segments(files: DataFrame, text: str = FILE_TEXT) -> DataFrame:
    """Add ``segments``: the text normalized to trimmed, non-empty segments between apostrophes.

    Most files only need the line breaks after their segments removed. A fast path detects these
    and skips the full Unicode whitespace scan.
    """
    joined = f"concat({TERMINATOR}, {text})"
    for line_end in ("'\r\n", "'\n"):
        joined = f"replace({joined}, {literal(line_end)}, {TERMINATOR})"
    normalized_pattern = literal(r"\A'(?:[A-Z][^']*(?<=[!-~])')*+\z")
    normalized = f"concat(_joined, {TERMINATOR})"
    # The lookbehind avoids rescanning a long run of inner whitespace once per character.
    for padding in (f"'[{_SPACE}']++", f"{_SPACE}(?<!{_SPACE}{{2}}){_SPACE}*+'"):
        normalized = f"regexp_replace({normalized}, {literal(padding)}, {TERMINATOR})"
    return with_columns_no_inline(
        files.selectExpr("*", f"{joined} AS _joined"),
        segments=f"IF(_joined RLIKE {normalized_pattern}, _joined, {normalized})",
    ).drop("_joined")


def segment_start_pattern(prefix: str) -> str:
    """Return a regex matching the start of a segment with this prefix."""
    return "'" + re.escape(prefix)


def values(segments: str, prefix: str, delimiters: str = "") -> str:
    """Return SQL for each matching segment's text after ``prefix``, up to any of ``delimiters``."""
    pattern = f"{segment_start_pattern(prefix)}([^'{delimiters}]*)"
    return f"regexp_extract_all({segments}, {literal(pattern)}, 1)"


def last_value(segments: str, prefix: str, delimiters: str) -> str:
    """Return SQL for the last element of ``values``, yielding null if no segment matches."""
    return f"try_element_at({values(segments, prefix, delimiters)}, -1)"


def groups(segments: str, prefix: str) -> str:
    """Return SQL for the text after each occurrence of the prefix, up to the next or the end."""
    split_expr = f"split({segments}, {literal(segment_start_pattern(prefix))})"
    return f"filter({split_expr}, (piece, place) -> place > 0)"
