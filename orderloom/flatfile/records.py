"""Parse delivered CSV files into records and validate them against the staging table schemas.

Spark's CSV reader assumes one column order for all files and cannot number a file's records. File
drops can use any column order and must be validated per file, so each file's text is held in a
single row and parsed with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.sql import first_matching_case, literal, aliased_columns
from orderloom.functions.text import cast_to_type
from orderloom.operators.layout import with_columns_no_inline, ensure_parallelism
from orderloom.schema import STAGING_TABLES, Field, Table

FILE_KEY = ["folder", "file_name"]

_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
# The first alternative is only a fast path for lines without quotes.
_RECORD = rf'(?>[^"\r\n]+)(?!")|(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+'
_RECORDS_PER_CHUNK = 5000
_CSV_NAMES = [table.csv_name for table in STAGING_TABLES]


def _field_rule_expr(field: Field) -> str:
    return f"""struct('{field.csv_name}' AS name, '{field.type}' AS type,
        {field.required} AS required, int({field.max_length or "NULL"}) AS max_length)"""


def _file_rules_expr() -> str:
    """Return SQL for the column validation rules of the staging table matching ``file_name``."""
    cases = (
        f"WHEN '{table.csv_name}' THEN array({', '.join(map(_field_rule_expr, table.fields))})"
        for table in STAGING_TABLES
    )
    return f"(CASE file_name {' '.join(cases)} END)"


def _split_fields(record: str) -> str:
    """Return SQL that splits a CSV record into unquoted fields."""
    raw_fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""IF(contains({record}, '"'),
        transform({raw_fields}, field -> IF(field LIKE '"%"', {unquoted}, field)),
        split({record}, ','))"""


def _validation_errors_expr() -> str:
    """Return SQL for the validation error, if any, of each value in a record's ``texts``."""
    types = sorted(
        {f.type for table in STAGING_TABLES for f in table.fields} - {"string"}
    )
    cast_failure_cases = " ".join(
        f"WHEN '{sql_type}' THEN {cast_to_type('text', sql_type)} IS NULL"
        for sql_type in types
    )
    error_expr = first_matching_case(
        missing="text IS NULL AND rule.required",
        too_long="length(text) > rule.max_length",
        bad_type=f"text IS NOT NULL AND CASE rule.type {cast_failure_cases} END",
    )
    return f"zip_with(texts, {_file_rules_expr()}, (text, rule) -> {error_expr})"


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Chunk each file's raw records and rebalance to spread large files across tasks."""
    records_df = with_columns_no_inline(
        files_df, records=f"regexp_extract_all(file_text, {literal(_RECORD)}, 0)"
    )
    with_header_df = with_columns_no_inline(
        records_df,
        header=_split_fields("get(records, 0)"),
        declared=f"{_file_rules_expr()}.name",
    )
    invalid_columns_expr = """filter(header, (name, place) ->
        NOT array_contains(declared, name) OR array_position(header, name) <= place)"""
    chunk_no_expr = (
        f"explode(sequence(0, int(record_count DIV {_RECORDS_PER_CHUNK}))) AS chunk_no"
    )
    chunk_expr = f"slice(records, {_RECORDS_PER_CHUNK} * chunk_no + 1, {_RECORDS_PER_CHUNK}) AS chunk"
    with_metadata_df = with_columns_no_inline(
        with_header_df,
        record_count="greatest(size(records) - 1, 0)",
        bad_name=f"get({invalid_columns_expr}, 0)",
        places="transform(declared, name -> int(array_position(header, name)) - 1)",
    )
    metadata_columns = [*FILE_KEY, "record_count", "bad_name", "places"]
    chunks_df = with_metadata_df.selectExpr("*", chunk_no_expr).selectExpr(
        *metadata_columns, "chunk_no", chunk_expr
    )
    return chunks_df.hint("rebalance", *FILE_KEY, "chunk_no")


def split_records(files_df: DataFrame) -> DataFrame:
    """Parse the four expected CSV files in ``files_df`` into one row per record.

    ``record_no`` numbers data records from 1. ``texts`` holds a record's fields in the staging
    table's column order, with empty fields as null. ``faults`` holds each field's validation error
    and is null for a valid record. Each file also gets a header row (record 0) with the file's
    ``record_count`` and the first unknown or duplicate column name as ``header_fault``.
    """
    records_df = (
        _split_into_chunks(
            ensure_parallelism(files_df.where(col("file_name").isin(_CSV_NAMES)))
        )
        .selectExpr("*", "posexplode_outer(chunk) AS (before, record)")
        .selectExpr(
            "*",
            f"{_RECORDS_PER_CHUNK}L * chunk_no + coalesce(before, 0) AS record_no",
            f"{_split_fields('record')} AS fields",
        )
    )
    max_fields = max(len(table.fields) for table in STAGING_TABLES)
    field_exprs = (
        f"nullif(get(fields, get(places, {index})), '')" for index in range(max_fields)
    )
    texts_expr = f"slice(array({', '.join(field_exprs)}), 1, size(places)) AS texts"
    return with_columns_no_inline(
        records_df.selectExpr("*", texts_expr), faults=_validation_errors_expr()
    ).selectExpr(
        *FILE_KEY,
        "record_no",
        "IF(record_no = 0, record_count, NULL) AS record_count",
        "IF(record_no = 0, bad_name, NULL) AS header_fault",
        "texts",
        "IF(record_no > 0 AND array_max(faults) IS NOT NULL, faults, NULL) AS faults",
    )


def get_invalid_values(records_df: DataFrame) -> DataFrame:
    """Return one row per invalid value in the parsed records, with the record's ``texts``."""
    values_df = records_df.selectExpr("*", "posexplode(faults) AS (place, fault)")
    return values_df.where("fault IS NOT NULL").selectExpr(
        *FILE_KEY,
        "record_no",
        f"{_file_rules_expr()}[place].name AS column_name",
        "fault",
        "texts[place] AS bad_value",
        "texts",
    )


def get_file_statuses(records_df: DataFrame) -> DataFrame:
    """Return each file's ``record_count``, ``load_status`` and first rejection ``reason``, if any."""
    first_error_expr = "get(array_compact(faults), 0) AS fault"
    error_column_expr = (
        f"get({_file_rules_expr()}, int(array_position(faults, fault)) - 1).name"
    )
    reason_expr = f"""coalesce(
        concat('unknown or repeated column "', header_fault, '"'),
        concat('record ', record_no, ', ', {error_column_expr}, ': ', fault)) AS reason"""
    file_summary_df = (
        records_df.where("record_no = 0 OR faults IS NOT NULL")
        .selectExpr(
            *FILE_KEY, "record_no", "record_count", first_error_expr, reason_expr
        )
        .groupBy(*FILE_KEY)
        .agg(
            *aliased_columns(
                record_count="sum(record_count)",
                reason="min(IF(reason IS NULL, NULL, struct(record_no, reason))).reason",
            )
        )
    )
    status_expr = first_matching_case(
        empty="record_count = 0", refused="reason IS NOT NULL", loaded="true"
    )
    return file_summary_df.selectExpr(
        *FILE_KEY,
        f"{status_expr} AS load_status",
        "record_count",
        "IF(record_count > 0, reason, NULL) AS reason",
    )


def to_staging_rows(
    records_df: DataFrame, statuses_df: DataFrame, table: Table
) -> DataFrame:
    """Return a staging table's records cast to its schema, excluding rejected files."""
    table_records_df = records_df.where(
        f"file_name = '{table.csv_name}' AND record_no > 0"
    )
    valid_df = table_records_df.join(
        statuses_df.where("load_status = 'refused'"), FILE_KEY, "left_anti"
    )
    return valid_df.selectExpr(
        *(
            f"{cast_to_type(f'texts[{index}]', field.type)} AS {field.name}"
            for index, field in enumerate(table.fields)
        )
    )


def build_load_report(files_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Report the load status of each of the four expected files in every drop folder."""
    file_names = ", ".join(map(literal, _CSV_NAMES))
    folders_df = files_df.select("folder").distinct()
    expected_df = folders_df.selectExpr(
        "folder", f"explode(array({file_names})) AS file_name"
    )
    return expected_df.join(statuses_df, FILE_KEY, "left").selectExpr(
        "folder",
        "file_name AS csv_name",
        "coalesce(load_status, 'missing') AS load_status",
        "coalesce(record_count, 0) AS record_count",
        "IF(load_status = 'loaded', record_count, 0) AS rows_loaded",
        "reason",
    )
