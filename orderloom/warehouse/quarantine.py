"""Store rejected files and rows as received, with the rejection reason, until they are fixed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from orderloom.functions.sql import first_matching_case, struct_of
from orderloom.operators.layout import coalesce_if_tiny
from orderloom.schema import NOW, Field, Table
from orderloom.sources.export import conform_to_schema
from orderloom.warehouse.store import Warehouse

_METADATA_FIELDS = (
    Field("file_name", "string"),
    Field("reason", "string", required=True),
    Field("bad_value", "string"),
    Field("quarantined_at", "timestamp", default=NOW),
)
_DIGEST_SQL_BY_TYPE = {"timestamp": "unix_micros({})", "binary": "sha2({}, 256)"}


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table definition for ``table``, keyed by ``entry_digest``."""
    table_with_metadata = table.extended(
        *(field for field in _METADATA_FIELDS if field.name not in table.columns)
    )
    entry_struct = struct_of(
        _DIGEST_SQL_BY_TYPE.get(field.type, "{}").format(field.name)
        + f" AS {field.name}"
        for field in table_with_metadata.fields
        if field.name != "quarantined_at"
    )
    digest_field = Field(
        "entry_digest", "string", default=f"sha2(to_json({entry_struct}), 256)"
    )
    return replace(
        table_with_metadata.extended(digest_field),
        name=f"refused_{table.name}",
        layer="quarantine",
    )


def build_quarantine_entries(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``, conformed to the quarantine schema."""
    target = get_quarantine_table(table)
    target_without_digest = replace(target, fields=target.fields[:-1])
    return conform_to_schema(
        conform_to_schema(rows.where("reason IS NOT NULL"), target_without_digest),
        target,
    )


def quarantine(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append the rows that have a rejection ``reason`` to the quarantine table for ``table``.

    Entries that are already quarantined are skipped, so reruns are idempotent. This check reads
    only their digests.
    """
    target = get_quarantine_table(table)
    with warehouse.turn(target):
        existing_digests = warehouse.read(target).select("entry_digest")
        incoming = build_quarantine_entries(table, coalesce_if_tiny(rows)).distinct()
        warehouse.append(
            target, incoming.join(existing_digests, "entry_digest", "left_anti")
        )


def quarantine_summary(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the quarantined entries by table and rejection reason."""
    reasons = (
        warehouse.read(get_quarantine_table(table)).selectExpr(
            f"'{table.name}' AS table_name", "reason"
        )
        for table in tables
    )
    return reduce(DataFrame.union, reasons).groupBy("table_name", "reason").count()


def with_schema_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Add a ``reason`` column with each typed row's first schema violation, or null if it is valid.

    Reasons name the rule and the column, as in ``missing_buyer_code`` or ``too_long_sku``.
    """
    violations = {
        f"missing_{f.name}": f"{f.name} IS NULL" for f in table.fields if f.required
    }
    for field in table.fields:
        if field.max_length:
            violations[f"too_long_{field.name}"] = (
                f"length({field.name}) > {field.max_length}"
            )
    return rows.selectExpr("*", f"{first_matching_case(**violations)} AS reason")
