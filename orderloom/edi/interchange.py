"""Parse interchanges by the EDIFACT syntax rules: ``?`` escapes and ``UNH`` to ``UNT`` messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.edi import segments as seg
from orderloom.functions.sql import first_matching_case, literal
from orderloom.operators.layout import with_columns_no_inline, ensure_parallelism
from orderloom.schema import EDI_FILES
from orderloom.warehouse.store import open_tables

# Escaped service characters are masked with these placeholders while the text is being split.
_ESCAPE_PLACEHOLDERS = {"?": "?0", "'": "?1", "+": "?2", ":": "?3"}


def _mask_escapes(text: str) -> str:
    """Return SQL that masks escapes, so every remaining ``'``, ``+`` and ``:`` is a separator."""
    escape_pattern = literal(r"(\?[?'+:])|\?")
    text = f"regexp_replace({text}, {escape_pattern}, '$1')"
    for character, placeholder in _ESCAPE_PLACEHOLDERS.items():
        text = f"replace({text}, {literal('?' + character)}, '{placeholder}')"
    return text


def _unmask_escapes(value: str) -> str:
    for character, placeholder in reversed(_ESCAPE_PLACEHOLDERS.items()):
        value = f"replace({value}, '{placeholder}', {literal(character)})"
    return value


def split_messages(files: DataFrame) -> DataFrame:
    """Split each ``*.edi`` file into one row per message, leaving escapes masked.

    ``body`` is the text between ``UNH+`` and the trailer. ``trailer`` contains the elements after
    ``UNT+`` and is null if the message is truncated by the next ``UNH+`` or the end of the file.
    """
    texts = ensure_parallelism(files.where(seg.IS_EDI_FILE)).selectExpr(
        "file_name", f"{seg.FILE_TEXT} AS text"
    )
    masked = seg.with_segments(
        texts, f"IF(contains(text, '?'), {_mask_escapes('text')}, text)"
    )
    messages = masked.selectExpr(
        "file_name",
        f"posexplode({seg.groups('segments', 'UNH+')}) AS (before, message)",
    )
    trailer_split_expr = (
        f"split(message, {literal(seg.segment_start_pattern('UNT+'))}, 2)"
    )
    return with_columns_no_inline(messages, halves=trailer_split_expr).selectExpr(
        "file_name",
        "before + 1 AS message_no",
        f"IF(size(halves) = 2, halves[0], trim(TRAILING {seg.TERMINATOR} FROM halves[0])) AS body",
        f"split(substring_index(get(halves, 1), {seg.TERMINATOR}, 1), '[+]') AS trailer",
    )


def summarize_messages(files: DataFrame) -> DataFrame:
    """Return each message's order number, parties, first free text and line count."""

    def last_unmasked_value(prefix: str) -> str:
        return _unmask_escapes(seg.last_value("body", prefix, "+:"))

    text_element = f"get(split(get({seg.values('body', 'FTX+')}, 0), '[+]'), 3)"
    free_text = _unmask_escapes(f"substring_index({text_element}, ':', 1)")
    return split_messages(files).selectExpr(
        "file_name",
        "message_no",
        f"{last_unmasked_value(seg.ORDER_NUMBER)} AS external_order_no",
        f"{last_unmasked_value(seg.BUYER)} AS buyer_code",
        f"{last_unmasked_value(seg.SUPPLIER)} AS supplier_code",
        f"{free_text} AS free_text",
        f"regexp_count(body, {literal(seg.segment_start_pattern(seg.LINE))}) AS line_count",
    )


def check_control_counts(files: DataFrame) -> DataFrame:
    """Return each message's actual and declared segment counts and trailer validation result."""
    count_pattern = literal(r"\A[0-9]{1,9}\z")
    with_counts = split_messages(files).selectExpr(
        "*",
        f"size(split(body, {seg.TERMINATOR})) + int(trailer IS NOT NULL) AS actual_segments",
        f"IF(trailer[0] RLIKE {count_pattern}, CAST(trailer[0] AS INT), NULL) AS declared_segments",
    )
    verdict = first_matching_case(
        no_trailer="trailer IS NULL",
        bad_count="declared_segments IS NULL",
        count_mismatch="declared_segments != actual_segments",
        reference_mismatch="NOT get(trailer, 1) <=> "
        f"substring_index(substring_index(body, {seg.TERMINATOR}, 1), '+', 1)",
        ok="true",
    )
    return with_counts.selectExpr(
        "file_name",
        "message_no",
        "actual_segments",
        "declared_segments",
        f"{verdict} AS verdict",
    )


def edi_interchange_messages(spark: SparkSession, location: str) -> DataFrame:
    """List the individual messages in the inbox, to identify files with multiple orders."""
    return summarize_messages(open_tables(spark, location).read(EDI_FILES))


def edi_control_counts(spark: SparkSession, location: str) -> DataFrame:
    """Validate each message against its trailer to detect truncated or corrupt transmissions."""
    return check_control_counts(open_tables(spark, location).read(EDI_FILES))
