"""Readers for exported tables, each stored as a Parquet file or folder ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import Table
from orderloom.session import build_file_stream_reader


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema, filling missing ones with defaults."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_columns else field.default} AS {field.type})"
            f" AS {field.name}"
            for field in table.fields
        )
    )


def read_parquet(
    spark: SparkSession, path: str, table: Table, as_stream: bool = False
) -> DataFrame:
    """Read a Parquet file or folder with the table's declared schema and add computed columns."""
    export_table = table.as_exported()
    if as_stream:
        # The streaming file source requires a folder unless the path is a glob pattern.
        parent, separator, name = path.rstrip("/").rpartition("/")
        df = build_file_stream_reader(spark, export_table.ddl).parquet(
            f"{parent}{separator}{{{name}}}"
        )
    else:
        df = spark.read.schema(export_table.ddl).parquet(path)
    return df if export_table == table else conform_to_schema(df, table)


class Export:
    """Read-only access to a folder of exported tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def folder_of(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, self.folder_of(table), table)

    def stream(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, self.folder_of(table), table, as_stream=True)
