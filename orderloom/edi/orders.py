"""Parse EDIFACT ORDERS files into order headers, lines, parties and products.

Each file is one order. Every apostrophe terminates a segment, and if a value is repeated the last
one is used. See ``orderloom.edi.interchange`` for stricter parsing with escapes and messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.edi import segments as seg
from orderloom.functions.sql import first_matching_case, literal
from orderloom.functions.text import to_date, to_decimal
from orderloom.operators.layout import with_columns_no_inline, ensure_parallelism
from orderloom.schema import DECIMAL, DEFAULT_CURRENCY, DEFAULT_UOM, EDI_FILES
from orderloom.warehouse.quarantine import quarantine, get_quarantine_table
from orderloom.warehouse.store import Tables, open_tables, open_trial

# Two-digit years at or above the pivot map to the 1900s, lower ones to the 2000s.
_CENTURY_PIVOT_YEAR = "69"
# Fast path: values matching these patterns always parse, so nearly all files skip full validation.
_PLAIN_NUMBER = r"-?[0-9]{1,13}(?:\.[0-9]*+)?"
_PLAIN_DATE = "(?:20)?[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
_LONG_LINE_NO = seg.segment_start_pattern(seg.LINE) + "([0-9]{10,}+)(?=[+'])"


def parse_edi_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ``*.edi`` files in a DataFrame with ``file_name`` and ``file_bytes`` columns.

    See ``with_parsed_order`` for the added columns.
    """
    return with_parsed_order(ensure_parallelism(files.where(seg.IS_EDI_FILE)), strict)


def with_parsed_order(files: DataFrame, strict: bool = False) -> DataFrame:
    """Add each file's parsed order, or its rejection ``reason`` and ``bad_value``.

    The order columns are ``external_order_no``, ``order_date``, ``buyer_code``, ``supplier_code``,
    ``party_codes``, ``stated_currency`` and the array ``lines``; only those that a query uses are
    computed. With ``strict``, an invalid date or number fails the job. Also works on streams.
    """
    texts = seg.with_segments(files).selectExpr(
        "*", f"{_has_unusual_value()} AS is_unusual"
    )
    invalid_values = {
        reason: f"IF(is_unusual, {value}, NULL)"
        for reason, value in _first_invalid_values().items()
    }
    validated = with_columns_no_inline(
        texts,
        external_order_no=seg.last_value("segments", seg.ORDER_NUMBER, "+"),
        **invalid_values,
    )
    bad_value = f"coalesce({', '.join(invalid_values)})"
    reason = first_matching_case(
        **{name: f"{name} IS NOT NULL" for name in invalid_values},
        no_order_number="coalesce(external_order_no, '') = ''",
    )
    if strict:
        error = (
            f"raise_error(concat(file_name, ': ', {reason}, ' \"', {bad_value}, '\"'))"
        )
        reason = f"IF({bad_value} IS NULL, {reason}, {error})"
    codes = (seg.values("segments", role, "+:") for role in (seg.BUYER, seg.SUPPLIER))
    dates = f"transform({seg.values('segments', seg.ORDER_DATE, ':')}, digits -> {_parse_date('digits')})"
    return validated.selectExpr(
        *files.columns,
        f"{reason} AS reason",
        f"{bad_value} AS bad_value",
        "external_order_no",
        f"try_element_at({dates}, -1) AS order_date",
        f"{seg.last_value('segments', seg.BUYER, '+:')} AS buyer_code",
        f"{seg.last_value('segments', seg.SUPPLIER, '+:')} AS supplier_code",
        f"concat({', '.join(codes)}) AS party_codes",
        f"{seg.last_value('segments', seg.CURRENCY, '+:')} AS stated_currency",
        f"{_parse_lines()} AS lines",
    )


def _parse_date(digits: str) -> str:
    """Return SQL that parses a yymmdd or yyyymmdd date, yielding null if it is invalid."""
    century = f"IF({digits} >= '{_CENTURY_PIVOT_YEAR}', '19', '20')"
    year = f"IF(length({digits}) = 6, concat({century}, left({digits}, 2)), left({digits}, 4))"
    iso_date = f"concat_ws('-', {year}, substring({digits}, -4, 2), right({digits}, 2))"
    date_pattern = literal(r"\A(?:[0-9]{2}){3,4}\z")
    return f"IF({digits} RLIKE {date_pattern}, {to_date(iso_date)}, NULL)"


def _has_unusual_value() -> str:
    plain_formats = {
        seg.QUANTITY: _PLAIN_NUMBER,
        seg.PRICE: _PLAIN_NUMBER,
        seg.ORDER_DATE: _PLAIN_DATE,
    }
    patterns = [
        f"{seg.segment_start_pattern(prefix)}(?!{fmt}[':])"
        for prefix, fmt in plain_formats.items()
    ]
    return " OR ".join(
        f"segments RLIKE {literal(p)}" for p in (*patterns, _LONG_LINE_NO)
    )


def _first_invalid_values() -> dict[str, str]:
    """Map each rejection reason, in order of precedence, to SQL for its first invalid value."""
    line_start = literal("'" + seg.LINE)
    from_first_line = f"substring(segments, nullif(instr(segments, {line_start}), 0))"

    def first_invalid(candidates: str, conversion: str) -> str:
        return f"get(filter({candidates}, item -> {conversion} IS NULL), 0)"

    def first_invalid_number(prefix: str) -> str:
        return first_invalid(
            seg.values(from_first_line, prefix, ":"), to_decimal("item")
        )

    return {
        "bad_date": first_invalid(
            seg.values("segments", seg.ORDER_DATE, ":"), _parse_date("item")
        ),
        "bad_line_no": first_invalid(
            f"regexp_extract_all(segments, {literal(_LONG_LINE_NO)}, 1)",
            "try_cast(item AS INT)",
        ),
        "bad_quantity": first_invalid_number(seg.QUANTITY),
        "bad_price": first_invalid_number(seg.PRICE),
    }


def _parse_lines() -> str:
    """Return SQL that parses a file's order lines. Each spans from one ``LIN+`` to the next."""
    line_no_pattern = literal(r"\A([0-9]++)(?:[+']|\z)")
    sku_pattern = literal(r"\A[^+']*\+[^+']*\+([^+:']*)")

    def parse_amount(prefix: str) -> str:
        number = f"IF(is_unusual, {to_decimal('item')}, CAST(item AS {DECIMAL}))"
        amounts = f"transform({seg.values('line', prefix, ':')}, item -> {number})"
        return f"coalesce(try_element_at({amounts}, -1), 0)"

    return f"""transform({seg.groups("segments", seg.LINE)}, (line, before) -> struct(
        coalesce(try_cast(regexp_extract(line, {line_no_pattern}, 1) AS INT), before + 1) AS line_no,
        regexp_extract(line, {sku_pattern}, 1) AS sku,
        {parse_amount(seg.QUANTITY)} AS quantity,
        {parse_amount(seg.PRICE)} AS unit_price))"""


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed files that contain a valid order."""
    return parsed.where("reason IS NULL")


def order_headers(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return one header per accepted file, with the ``keep`` columns first."""
    return filter_accepted(parsed).selectExpr(
        *keep,
        "external_order_no",
        "order_date",
        "buyer_code",
        "supplier_code",
        f"{DEFAULT_CURRENCY} AS currency",
    )


def order_lines(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return one row per order line in the accepted files, with the ``keep`` columns first."""
    # An inner explode would make Catalyst build the array a second time, to test it for emptiness.
    exploded = filter_accepted(parsed).selectExpr(
        *keep, "external_order_no", "posexplode_outer(lines) AS (before, line)"
    )
    return exploded.where("before IS NOT NULL").selectExpr(
        *keep, "before + 1 AS line_position", "external_order_no", "line.*"
    )


def extract_parties(parsed: DataFrame) -> DataFrame:
    """Return a staging customer per distinct buyer or supplier code, using the code as its name."""
    codes = (
        filter_accepted(parsed)
        .selectExpr("explode_outer(party_codes) AS customer_code")
        .dropna()
    )
    return codes.distinct().selectExpr(
        "customer_code",
        "customer_code AS customer_name",
        "CAST(NULL AS STRING) AS city",
        "CAST(NULL AS STRING) AS country",
    )


def products(parsed: DataFrame) -> DataFrame:
    """Return a staging product per distinct non-empty SKU ordered, using the SKU as its name."""
    skus = order_lines(parsed).where("sku != ''").select("sku")
    return skus.distinct().selectExpr(
        "sku",
        "sku AS product_name",
        f"{DEFAULT_UOM} AS uom",
        f"CAST(0 AS {DECIMAL}) AS list_price",
    )


def parse_inbox(tables: Tables) -> DataFrame:
    """Parse the files in the ``edi_files`` table."""
    return parse_edi_files(tables.read(EDI_FILES))


def edi_order_headers(spark: SparkSession, location: str) -> DataFrame:
    """Return the order number, date, buyer and supplier of each accepted file in the inbox."""
    return order_headers(parse_inbox(open_tables(spark, location)), "file_name")


def edi_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the order lines of each accepted file, with their quantities and prices."""
    return order_lines(parse_inbox(open_tables(spark, location)), "file_name")


def edi_parties(spark: SparkSession, location: str) -> DataFrame:
    """Return staging customers for the buyers and suppliers referenced in the inbox."""
    return extract_parties(parse_inbox(open_tables(spark, location)))


def edi_products(spark: SparkSession, location: str) -> DataFrame:
    """Return staging products for the SKUs ordered in the inbox."""
    return products(parse_inbox(open_tables(spark, location)))


def edi_rejected_files(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Quarantine files without a valid order, and list them with the reason and invalid value."""
    warehouse = open_trial(spark, location)
    quarantine(
        warehouse, EDI_FILES, parse_edi_files(warehouse.source.read(EDI_FILES), strict)
    )
    return warehouse.read(get_quarantine_table(EDI_FILES)).select(
        "file_name", "reason", "bad_value"
    )
