"""SQL expressions for decoding bytes and parsing strings into typed values.

Spark's casts are too lenient for a data feed (``2026-1-5``, ``NaN``, non-ASCII digits), so each
conversion validates the format first. All conversions return null for invalid text.
"""

from __future__ import annotations

from orderloom.functions.sql import literal

# Well-formed UTF-8 multi-byte sequences (RFC 3629), matched as one character per byte.
_MULTI_BYTE = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)
_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_ZERO_MANTISSA = r"[+-]?(?:0++(?:\.0*+)?|\.0++)"


def decode_utf8(raw: str) -> str:
    """Decode binary as UTF-8, dropping invalid bytes. Any U+FFFD in the input is preserved."""
    pattern = literal(rf"({_MULTI_BYTE})|[\x80-\xFF]")
    sanitized = f"encode(regexp_replace(decode({raw}, 'ISO-8859-1'), {pattern}, '$1'), 'ISO-8859-1')"
    return (
        f"CAST(IF(is_valid_utf8(CAST({raw} AS STRING)), {raw}, {sanitized}) AS STRING)"
    )


def _matches_pattern(text: str, pattern: str) -> str:
    """Check that the text fully matches ``pattern``, ignoring leading and trailing spaces."""
    anchored_pattern = literal(rf"\A *+(?:{pattern}) *+\z")
    return f"{text} RLIKE {anchored_pattern}"


def to_decimal(text: str) -> str:
    """Parse digits with an optional sign, point and exponent as decimal(18,4), rounding half up.

    Exponents longer than four digits skip the cast, which would expand them digit by digit.
    Such numbers either round to zero or overflow.
    """
    is_castable = _matches_pattern(text, rf"{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?")
    rounds_to_zero = _matches_pattern(
        text, rf"{_ZERO_MANTISSA}[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[1-9][0-9]{{4,}}"
    )
    zero = "CAST(0 AS DECIMAL(18,4))"
    return (
        f"coalesce(IF({is_castable}, try_cast({text} AS DECIMAL(18,4)), NULL), "
        f"IF({rounds_to_zero}, {zero}, NULL))"
    )


def to_int(text: str) -> str:
    """Parse digits with an optional sign as a 32-bit integer."""
    return (
        f"IF({_matches_pattern(text, '[+-]?[0-9]++')}, try_cast({text} AS INT), NULL)"
    )


def to_date(text: str) -> str:
    """Parse a valid yyyy-mm-dd calendar date in year 1 or later."""
    is_valid_format = _matches_pattern(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return f"IF({is_valid_format}, try_cast({text} AS DATE), NULL)"


_CONVERSIONS = {"decimal(18,4)": to_decimal, "int": to_int, "date": to_date}


def cast_to_type(text: str, sql_type: str) -> str:
    """Cast text to one of the staging tables' column types."""
    return text if sql_type == "string" else _CONVERSIONS[sql_type](text)
