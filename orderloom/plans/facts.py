"""Insert new staged orders and lines into the warehouse. Existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.functions.sql import first_matching_case
from orderloom.operators.keys import INSERTED, Outcomes, number_inserts
from orderloom.operators.layout import with_columns_no_inline, bloom_filter_if_large
from orderloom.operators.versions import deduplicate_by_key
from orderloom.plans.inserts import insert_classified
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    DEFAULT_CURRENCY,
    ORDER_NO,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
)
from orderloom.sources.export import conform_to_schema
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.store import Warehouse, open_tables, open_trial


def with_party_ids(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up ``buyer_id`` and ``supplier_id``, and flag whether each code matched a customer."""
    for role in ("buyer", "supplier"):
        lookup = customers.selectExpr(
            f"customer_code AS {role}_code",
            f"customer_id AS {role}_id",
            f"true AS {role}_known",
        )
        headers = headers.join(lookup, f"{role}_code", "left")
    return headers


def classify_headers(
    staged: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per staged order number, with its party IDs and load ``outcome``.

    ``extra_keys`` lists additional columns to include in the deduplication key.
    """
    headers = deduplicate_by_key(
        staged.select(*extra_keys, *STG_ORDER_HEADER.columns), [*extra_keys, ORDER_NO]
    )
    loaded_orders = bloom_filter_if_large(
        orders.select(ORDER_NO, "order_id"), staged, ORDER_NO
    )
    outcome = first_matching_case(
        conflict="is_conflict",
        already_loaded="order_id IS NOT NULL",
        unknown_buyer="buyer_known IS NULL",
        inserted="true",
    )
    resolved = with_party_ids(headers.join(loaded_orders, ORDER_NO, "left"), customers)
    derived_columns = ("order_id", "buyer_id", "supplier_id", "row_count")
    return resolved.selectExpr(
        *extra_keys,
        *STG_ORDER_HEADER.columns,
        *derived_columns,
        f"{outcome} AS outcome",
    )


def classify_lines(
    staged: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    loaded_lines: DataFrame,
    extra_keys: Sequence[str] = (),
    ids_of_loaded: bool = True,
) -> DataFrame:
    """Return one row per staged order and line number, with its IDs and load ``outcome``.

    All columns of ``orders`` are passed through, so it should contain little besides the order
    number and ID. If ``ids_of_loaded`` is false, already loaded lines skip the two lookup shuffles
    and get nulls for the looked-up order columns and ``product_id``.
    """
    key_columns = [*extra_keys, *STG_ORDER_LINE.natural_key]
    lines = deduplicate_by_key(
        staged.select(*extra_keys, *STG_ORDER_LINE.columns), key_columns
    )
    orders = get_orders_in_batch(orders, staged)
    loaded_keys = (
        get_lines_for_orders(orders, loaded_lines)
        .select(ORDER_NO, "line_no")
        .distinct()
    )
    outcome = first_matching_case(
        conflict="is_conflict",
        already_loaded="is_taken",
        unknown_order="order_known IS NULL",
        unknown_sku="sku_known IS NULL",
        inserted="true",
    )
    order_lookup = orders.selectExpr("*", "true AS order_known")
    product_lookup = products.selectExpr("sku", "product_id", "true AS sku_known")

    def with_ids(df: DataFrame) -> DataFrame:
        return df.join(order_lookup, ORDER_NO, "left").join(
            product_lookup, "sku", "left"
        )

    lines = lines.join(
        loaded_keys.selectExpr("*", "true AS is_taken"), [ORDER_NO, "line_no"], "left"
    )
    if ids_of_loaded:
        lines = with_ids(lines)
    else:
        # Prevent filter pushdown into the join so that both branches reuse the same shuffle.
        lines = with_columns_no_inline(lines, is_new="is_taken IS NULL")
        new_lines = with_ids(lines.where("is_new"))
        matched_lines = lines.where("NOT is_new")
        lines = new_lines.unionByName(matched_lines, allowMissingColumns=True).drop(
            "is_new"
        )
    classified = lines.selectExpr("*", f"{outcome} AS outcome")
    return classified.drop("is_conflict", "is_taken", "order_known", "sku_known")


def insert_orders(warehouse: Warehouse, default_currency: bool = True) -> Outcomes:
    """Append new staged orders; quarantine conflicts and unknown buyers."""
    staged = warehouse.read(STG_ORDER_HEADER)
    headers = classify_headers(
        staged, warehouse.read(CORE_CUSTOMER), warehouse.read(CORE_ORDER)
    )
    if default_currency:
        headers = headers.withColumn(
            "currency", expr(f"coalesce(currency, {DEFAULT_CURRENCY})")
        )
    return insert_classified(warehouse, CORE_ORDER, headers, STG_ORDER_HEADER, staged)


def insert_lines(warehouse: Warehouse) -> Outcomes:
    """Append new staged lines; quarantine conflicts and lines with an unknown order or SKU."""
    staged = warehouse.read(STG_ORDER_LINE)
    lines = classify_lines(
        staged,
        warehouse.read(CORE_ORDER).select(ORDER_NO, "order_id"),
        warehouse.read(CORE_PRODUCT),
        warehouse.read(CORE_ORDER_LINE),
        ids_of_loaded=False,
    )
    return insert_classified(warehouse, CORE_ORDER_LINE, lines, STG_ORDER_LINE, staged)


def load_new_orders(spark: SparkSession, location: str) -> DataFrame:
    """Insert the staged headers using only existing customers; return the new orders."""
    warehouse = open_trial(spark, location, STG_ORDER_HEADER, CORE_CUSTOMER, CORE_ORDER)
    return conform_to_schema(insert_orders(warehouse).inserted, CORE_ORDER).select(
        ORDER_NO,
        "order_id",
        "order_date",
        "buyer_id",
        "supplier_id",
        "currency",
        "status",
    )


def load_late_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Insert late-arriving staged lines for existing orders; return the new lines."""
    tables = (STG_ORDER_LINE, CORE_ORDER, CORE_PRODUCT, CORE_ORDER_LINE)
    inserted = insert_lines(open_trial(spark, location, *tables)).inserted
    return conform_to_schema(inserted, CORE_ORDER_LINE).select(
        "order_id",
        "line_no",
        "order_line_id",
        "product_id",
        "quantity",
        "unit_price",
        "net_amount",
    )


def assign_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged order number with its existing ID or the next available one.

    New IDs are assigned in order-number sort order, so they do not depend on partitioning.
    """
    tables = open_tables(spark, location)
    staged = tables.read(STG_ORDER_HEADER).select(ORDER_NO)
    orders = tables.read(CORE_ORDER)
    loaded_orders = bloom_filter_if_large(
        orders.select(ORDER_NO, "order_id"), staged, ORDER_NO
    )
    outcome = first_matching_case(
        already_loaded="order_id IS NOT NULL", inserted="true"
    )
    order_numbers = staged.distinct().join(loaded_orders, ORDER_NO, "left")
    outcomes = number_inserts(
        order_numbers.selectExpr("*", f"{outcome} AS outcome").repartitionByRange(
            ORDER_NO
        ),
        "order_id",
        highest_id=lambda: orders.selectExpr("coalesce(max(order_id), 0)").first()[0],
        order_by=[ORDER_NO],
    )
    return outcomes.rows.selectExpr(
        ORDER_NO, "order_id", f"outcome = '{INSERTED}' AS is_new"
    )
