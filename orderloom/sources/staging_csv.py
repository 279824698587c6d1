"""Write and read the four staging CSV datasets in this library's own format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import Table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to NUL, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so limit the size of each part file.
_RECORDS_PER_PART = 2_000_000


def write_staging_csv(rows: DataFrame, table: Table, folder: str) -> None:
    """Write a staging table as CSV under ``folder``. Null and '' both become an empty field."""
    fields = [
        f"nullif(CAST({f.name} AS STRING), '') AS {f.csv_name}" for f in table.fields
    ]
    writer = rows.selectExpr(*fields).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_PART
    )
    writer.csv(f"{folder}/{table.csv_name}")


def read_staging_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read the output of ``write_staging_csv``, failing on any header or type mismatch.

    For files from other systems, use ``orderloom.flatfile``, which resolves columns by name.
    """
    schema = ", ".join(f"{field.csv_name} {field.type}" for field in table.fields)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(f"{folder}/{table.csv_name}").toDF(*table.columns)
