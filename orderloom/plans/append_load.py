"""Append-only loads that copy every staged column, without placeholders or merges."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import first_matching_case, aliased_columns
from orderloom.operators.keys import mark_as_inserted
from orderloom.operators.layout import bloom_filter_if_large
from orderloom.operators.versions import deduplicate_by_key
from orderloom.plans.facts import insert_lines, insert_orders, with_party_ids
from orderloom.plans.inserts import insert_classified
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CORE_TABLES,
    CUSTOMERS,
    ORDER_NO,
    PRODUCTS,
    STAGING_TABLES,
    STG_CUSTOMER,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STG_PRODUCT,
    Dimension,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.warehouse.history import get_orders_in_batch
from orderloom.warehouse.star import denormalize_sales
from orderloom.warehouse.store import Warehouse, open_trial

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendResult:
    """Row counts and constraint violations for an append to one table."""

    target: Table
    candidates: int
    null_rows: int
    repeated_rows: int
    existing_rows: int
    rows_before: int

    @property
    def violations(self) -> list[str]:
        """The constraint violations that blocked the append; empty if it succeeded."""
        unique_rule = f"UNIQUE ({', '.join(self.target.natural_key)})"
        checks = [
            ("NOT NULL", self.null_rows, "lack a required value"),
            (unique_rule, self.repeated_rows, "share their key with another"),
            (unique_rule, self.existing_rows, "have a key that is stored already"),
        ]
        return [
            f"{rule}: {count} rows {reason}" for rule, count, reason in checks if count
        ]

    @property
    def rows_appended(self) -> int:
        return 0 if self.violations else self.candidates


def _get_required_columns(rows: DataFrame, target: Table) -> list[str]:
    return [
        field.name
        for field in target.fields
        if field.required and field.name in rows.columns
    ]


def append_all_or_nothing(
    warehouse: Warehouse, target: Table, rows: DataFrame
) -> AppendResult:
    """Append the rows with new ids, unless any row violates a NOT NULL or UNIQUE constraint."""
    with warehouse.turn(target):
        result = _validate_append(warehouse, target, rows)
        if result.violations:
            logger.warning(
                "Nothing appended to %s: %s", target.name, "; ".join(result.violations)
            )
        elif result.candidates:
            warehouse.append(
                target, warehouse.assign_ids(target, mark_as_inserted(rows)).rows
            )
        return result


def _validate_append(
    warehouse: Warehouse, target: Table, rows: DataFrame
) -> AppendResult:
    key = list(target.natural_key)
    has_null = " OR ".join(
        f"{column} IS NULL" for column in _get_required_columns(rows, target)
    )
    key_counts = rows.groupBy(key).agg(
        *aliased_columns(copies="count(*)", nulls=f"count_if({has_null})")
    )
    existing = warehouse.read(target)
    existing_keys = bloom_filter_if_large(existing.select(key), rows, key[0])
    existing_keys = existing_keys.distinct().selectExpr("*", "true AS is_taken")
    totals = key_counts.join(existing_keys, key, "left").selectExpr(
        "sum(copies)",
        "sum(nulls)",
        "sum(copies) FILTER (WHERE copies > 1)",
        "sum(copies) FILTER (WHERE is_taken)",
    )
    counts, rows_before = run_concurrently(
        warehouse.spark, totals.first, existing.count
    )
    return AppendResult(target, *(count or 0 for count in counts), rows_before)


def append_staged_batch(warehouse: Warehouse) -> list[AppendResult]:
    """Append each staging table to its core table. A rejected append does not stop later steps."""
    read = warehouse.read
    with warehouse.turn():
        results = run_concurrently(
            warehouse.spark,
            lambda: append_all_or_nothing(warehouse, CORE_CUSTOMER, read(STG_CUSTOMER)),
            lambda: append_all_or_nothing(warehouse, CORE_PRODUCT, read(STG_PRODUCT)),
        )
        headers = with_party_ids(read(STG_ORDER_HEADER), read(CORE_CUSTOMER))
        results.append(append_all_or_nothing(warehouse, CORE_ORDER, headers))
        staged = read(STG_ORDER_LINE)
        products = read(CORE_PRODUCT).select("sku", "product_id")
        orders = get_orders_in_batch(
            read(CORE_ORDER).select(ORDER_NO, "order_id"), staged
        )
        lines = staged.join(orders, ORDER_NO).join(products, "sku")
        return [*results, append_all_or_nothing(warehouse, CORE_ORDER_LINE, lines)]


def append_valid_rows(warehouse: Warehouse) -> None:
    """Append valid staged rows and quarantine the rest.

    Intended for an initial load: it is the only load that copies staged locations, units and list
    prices into the dimensions. Currencies are loaded as staged, with no default applied.
    """
    with warehouse.turn():
        run_concurrently(
            warehouse.spark,
            lambda: _append_master_data(warehouse, CUSTOMERS),
            lambda: _append_master_data(warehouse, PRODUCTS),
        )
        insert_orders(warehouse, default_currency=False)
        insert_lines(warehouse)


def _append_master_data(warehouse: Warehouse, dimension: Dimension) -> None:
    table = dimension.table
    staged = warehouse.read(dimension.staging)
    outcome = first_matching_case(
        conflict="is_conflict",
        already_loaded=f"{table.id_column} IS NOT NULL",
        **{
            f"missing_{column}": f"{column} IS NULL"
            for column in _get_required_columns(staged, table)
        },
        inserted="true",
    )
    with warehouse.turn(table):
        existing_keys = warehouse.read(table).select(dimension.code, table.id_column)
        rows = deduplicate_by_key(staged, [dimension.code]).join(
            existing_keys, dimension.code, "left"
        )
        classified = rows.selectExpr("*", f"{outcome} AS outcome")
        insert_classified(warehouse, table, classified, dimension.staging, staged)


def plain_append_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the all-or-nothing append in a trial warehouse and report the result for each table."""
    results = append_staged_batch(
        open_trial(spark, location, *STAGING_TABLES, *CORE_TABLES)
    )
    values_sql = ", ".join(
        f"('{r.target.name}', {r.candidates}L, {r.null_rows}L, {r.repeated_rows}L, "
        f"{r.existing_rows}L, {r.rows_appended}L, {r.rows_before + r.rows_appended}L)"
        for r in results
    )
    return spark.sql(
        f"VALUES {values_sql} AS report(target_table, candidates, null_rows, repeated_rows, "
        "existing_rows, rows_appended, rows_after)"
    )


def initial_append_load(spark: SparkSession, location: str) -> DataFrame:
    """Load an empty trial warehouse from staging and return its denormalized order lines."""
    warehouse = open_trial(spark, location, *STAGING_TABLES)
    append_valid_rows(warehouse)
    return denormalize_sales(warehouse).select(
        ORDER_NO,
        "line_no",
        "order_date",
        "currency",
        "buyer_code",
        "buyer_city",
        "buyer_country",
        "supplier_code",
        "sku",
        "uom",
        "list_price",
        "quantity",
        "unit_price",
        "net_amount",
    )
