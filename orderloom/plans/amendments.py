"""Amend loaded orders and lines with staged changes that a regular load skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.functions.sql import first_matching_case, aliased_columns, struct_of
from orderloom.operators.versions import deduplicate_by_key
from orderloom.plans.facts import with_party_ids
from orderloom.quality.load_preview import find_staged_changes
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CORE_TABLES,
    DEFAULT_CURRENCY,
    NOW,
    ORDER_NO,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STORED_LINE,
    STORED_ORDER,
    Field,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize_table
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.quarantine import quarantine
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.store import Warehouse, open_trial

AMENDMENT_LOG = Table(
    "amendment_log",
    "log",
    (
        Field(ORDER_NO, "string"),
        Field("line_no", "int"),
        Field("field_name", "string"),
        Field("old_value", "string"),
        Field("new_value", "string"),
        Field("amended_at", "timestamp", default=NOW),
    ),
)

# Maps each staged code column to the surrogate key column that is stored for it.
_ID_COLUMNS = {
    "buyer_code": "buyer_id",
    "supplier_code": "supplier_id",
    "sku": "product_id",
}
_IS_APPLIED = "outcome = 'applied'"


def amend(warehouse: Warehouse) -> DataFrame:
    """Update loaded rows with changed staged values, preserving ids and adding or deleting no rows.

    Returns the ``outcome`` for each order number and ``line_no``, which is null for a header.
    Amendments with conflicting staged rows or unknown codes are quarantined. Changes are recorded
    in ``AMENDMENT_LOG`` before the update, so old values cannot be lost.
    """
    with logged_run(warehouse, "Amendments applied"):
        headers = warehouse.read(STG_ORDER_HEADER)
        lines = warehouse.read(STG_ORDER_LINE)
        orders = get_orders_in_batch(warehouse.read(STORED_ORDER), headers, lines)
        changes = materialize_table(find_staged_changes(warehouse, orders))
        loaded_lines = get_lines_for_orders(
            orders.select(ORDER_NO, "order_id"), warehouse.read(STORED_LINE)
        )
        header_outcomes, line_outcomes = run_concurrently(
            warehouse.spark,
            lambda: _amend_headers(warehouse, changes.where("line_no IS NULL"), orders),
            lambda: _amend_lines(
                warehouse, changes.where("line_no IS NOT NULL"), loaded_lines
            ),
        )
        return line_outcomes.unionByName(header_outcomes, allowMissingColumns=True)


def _get_requested_amendments(
    warehouse: Warehouse, staging: Table, changes: DataFrame
) -> DataFrame:
    """Return one staged row per changed key, with the names of its changed ``fields``."""
    key = list(staging.natural_key)
    changed_fields = changes.groupBy(key).agg(
        *aliased_columns(fields="collect_set(field_name)")
    )
    staged = warehouse.read(staging).join(changes, key, "left_semi")
    return deduplicate_by_key(staged, key).join(changed_fields, key)


def _amend_headers(
    warehouse: Warehouse, changes: DataFrame, loaded: DataFrame
) -> DataFrame:
    amendments = _get_requested_amendments(warehouse, STG_ORDER_HEADER, changes)
    amendments = with_party_ids(amendments, warehouse.read(CORE_CUSTOMER)).withColumns(
        {
            "currency": expr(f"coalesce(currency, {DEFAULT_CURRENCY})"),
            "resolves": expr(
                "buyer_known AND (supplier_code IS NULL OR supplier_known)"
            ),
        }
    )
    return _apply_amendments(
        warehouse, STG_ORDER_HEADER, STORED_ORDER, amendments, changes, loaded
    )


def _amend_lines(
    warehouse: Warehouse, changes: DataFrame, loaded: DataFrame
) -> DataFrame:
    products = warehouse.read(CORE_PRODUCT).selectExpr(
        "sku", "product_id", "true AS resolves"
    )
    amendments = _get_requested_amendments(warehouse, STG_ORDER_LINE, changes).join(
        products, "sku", "left"
    )
    # Drop net_amount so that it is recomputed on write.
    loaded = loaded.drop("net_amount")
    return _apply_amendments(
        warehouse, STG_ORDER_LINE, STORED_LINE, amendments, changes, loaded
    )


def _apply_amendments(
    warehouse: Warehouse,
    staging: Table,
    target: Table,
    amendments: DataFrame,
    changes: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    key = list(staging.natural_key)
    outcome = first_matching_case(
        conflict="is_conflict", applied="resolves", unknown_code="true"
    )
    classified = materialize_table(amendments.selectExpr("*", f"{outcome} AS outcome"))
    column_mapping = {
        name: _ID_COLUMNS.get(name, name) for name in staging.columns if name not in key
    }
    new_values = f"{struct_of(column_mapping.values())} AS new"
    applied = classified.where(_IS_APPLIED).selectExpr(*key, "fields", new_values)
    rejected = classified.where(f"NOT {_IS_APPLIED}").selectExpr(
        *key, "outcome AS reason"
    )
    log_entries = changes.join(applied, key, "left_semi").withColumnsRenamed(
        {"loaded_value": "old_value", "staged_value": "new_value"}
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(AMENDMENT_LOG, log_entries),
        lambda: quarantine(
            warehouse, staging, warehouse.read(staging).join(rejected, key)
        ),
    )
    update_exprs = {
        column: expr(f"IF(array_contains(fields, '{field}'), new.{column}, {column})")
        for field, column in column_mapping.items()
    }
    if not applied.isEmpty():
        warehouse.update(target, loaded.join(applied, key).withColumns(update_exprs))
    return classified.select(*key, "outcome")


def apply_order_amendments(spark: SparkSession, location: str) -> DataFrame:
    """Apply staged amendments in a trial warehouse and return the outcomes and resulting values."""
    warehouse = open_trial(
        spark, location, STG_ORDER_HEADER, STG_ORDER_LINE, *CORE_TABLES
    )
    old_amounts = warehouse.read(CORE_ORDER_LINE).selectExpr(
        "order_line_id", "net_amount AS old_amount"
    )
    outcomes = amend(warehouse)
    orders = get_orders_in_batch(warehouse.read(CORE_ORDER), outcomes)
    lines = get_lines_for_orders(
        orders.select("order_id"), warehouse.read(CORE_ORDER_LINE)
    )
    return (
        outcomes.join(orders, ORDER_NO)
        .join(lines.join(old_amounts, "order_line_id"), ["order_id", "line_no"], "left")
        .selectExpr(
            ORDER_NO,
            "line_no",
            "outcome",
            "order_date",
            "buyer_id",
            "supplier_id",
            "currency",
            "product_id",
            "quantity",
            "unit_price",
            "CAST(net_amount - old_amount AS DECIMAL(38,2)) AS net_change",
        )
    )
