"""Dry-run reports of what loading the staged batch would insert, drop, ignore or overwrite."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import NET_AMOUNT, aliased_columns
from orderloom.operators.keys import INSERTED
from orderloom.operators.layout import distinct_rows, sieve
from orderloom.operators.versions import deduplicate_by_key
from orderloom.plans.facts import classify_headers, classify_lines
from orderloom.plans.placeholders import has_placeholder_name, build_placeholders
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CUSTOMERS,
    DEFAULT_CURRENCY,
    ORDER_NO,
    PRODUCTS,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    Dimension,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize, materialize_table
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.star import alias_for_role
from orderloom.warehouse.store import Tables, open_tables


def load_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return control totals for all staged headers and lines, grouped by load outcome."""
    tables = open_tables(spark, location)
    staged_headers = tables.read(STG_ORDER_HEADER)
    staged_lines = tables.read(STG_ORDER_LINE)
    customers, products = run_concurrently(
        spark,
        lambda: _get_post_merge_codes(tables, CUSTOMERS),
        lambda: _get_post_merge_codes(tables, PRODUCTS),
    )
    orders = tables.read(CORE_ORDER).select(ORDER_NO, "order_id")
    headers = classify_headers(staged_headers, customers, orders)
    headers = materialize(headers.select(ORDER_NO, "order_id", "outcome"))
    post_load_orders = orders.union(
        headers.where(f"outcome = '{INSERTED}'").drop("outcome")
    )
    lines = classify_lines(
        staged_lines, post_load_orders, products, tables.read(CORE_ORDER_LINE)
    )
    measures = {
        "quantity": "sum(quantity * copies)",
        "net_amount": f"sum({NET_AMOUNT} * copies)",
    }
    return _totals_by_outcome(
        STG_ORDER_LINE, staged_lines, lines, **measures
    ).unionByName(
        _totals_by_outcome(STG_ORDER_HEADER, staged_headers, headers),
        allowMissingColumns=True,
    )


def _get_post_merge_codes(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return the codes the dimension would contain after the merge. New codes have a null id."""
    code = dimension.code
    existing = tables.read(dimension.table).select(code, dimension.table.id_column)
    staged = deduplicate_by_key(
        tables.read(dimension.staging).select(code, dimension.name), [code]
    )
    non_conflicting = staged.where("NOT is_conflict").select(code)
    incoming = non_conflicting.union(build_placeholders(tables, dimension).select(code))
    return materialize_table(existing.join(incoming, code, "full"))


def _totals_by_outcome(
    table: Table, staged: DataFrame, classified: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate staged rows by their key's outcome. Extra copies of a row count as ``repeat``."""
    key_columns = list(table.natural_key)
    return (
        staged.groupBy(table.columns)
        .count()
        .join(classified.select(*key_columns, "outcome"), key_columns)
        .selectExpr("*", "stack(2, outcome, 1L, 'repeat', count - 1) AS (fate, copies)")
        .where("copies > 0")
        .groupBy(*aliased_columns(table_name=f"'{table.name}'", outcome="fate"))
        .agg(*aliased_columns(row_count="sum(copies)", **measures))
    )


def load_lost_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find staged rows that a load without placeholders would drop or leave without a supplier."""
    tables = open_tables(spark, location)
    headers = tables.read(STG_ORDER_HEADER)
    lines = tables.read(STG_ORDER_LINE)

    def get_known_codes(dimension: Dimension) -> DataFrame:
        existing, staged = (
            tables.read(table) for table in (dimension.table, dimension.staging)
        )
        codes = existing.select(dimension.code).union(
            staged.select(dimension.code).distinct()
        )
        return codes.toDF("missing_key")

    def find_unmatched(
        df: DataFrame, column: str, known_keys: DataFrame, problem: str
    ) -> DataFrame:
        keyed = df.selectExpr(
            ORDER_NO, "line_no", f"'{problem}' AS problem", f"{column} AS missing_key"
        )
        return keyed.where("missing_key IS NOT NULL").join(
            known_keys, "missing_key", "left_anti"
        )

    customers = get_known_codes(CUSTOMERS)
    loaded = get_orders_in_batch(
        tables.read(CORE_ORDER).select(ORDER_NO), headers, lines
    )
    new_headers = headers.join(loaded, ORDER_NO, "left_anti").selectExpr(
        "*", "int(NULL) AS line_no"
    )
    loadable = headers.join(customers.toDF("buyer_code"), "buyer_code", "left_semi")
    orders = loaded.union(loadable.select(ORDER_NO).distinct()).toDF("missing_key")
    unmatched_dfs = [
        find_unmatched(new_headers, "buyer_code", customers, "unknown_buyer"),
        find_unmatched(new_headers, "supplier_code", customers, "unknown_supplier"),
        find_unmatched(lines, ORDER_NO, orders, "unknown_order"),
        find_unmatched(lines, "sku", get_known_codes(PRODUCTS), "unknown_sku"),
    ]
    return (
        reduce(DataFrame.union, unmatched_dfs)
        .groupBy(ORDER_NO, "line_no", "problem", "missing_key")
        .agg(*aliased_columns(staged_rows="count(*)"))
    )


def ignored_order_changes(spark: SparkSession, location: str) -> DataFrame:
    """Find staged changes to already loaded orders, which the insert-only load ignores."""
    tables = open_tables(spark, location)
    headers = tables.read(STG_ORDER_HEADER)
    lines = tables.read(STG_ORDER_LINE)
    return find_staged_changes(
        tables, get_orders_in_batch(tables.read(CORE_ORDER), headers, lines)
    )


def find_staged_changes(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return field-level differences between staging and the given loaded orders and their lines."""
    headers = tables.read(STG_ORDER_HEADER)
    lines = tables.read(STG_ORDER_LINE)
    customers = tables.read(CORE_CUSTOMER)
    loaded_headers = orders
    for role in ("buyer", "supplier"):
        loaded_headers = loaded_headers.join(
            alias_for_role(customers, role), f"{role}_id", "left"
        )
    loaded_lines = get_lines_for_orders(orders, tables.read(CORE_ORDER_LINE)).join(
        tables.read(CORE_PRODUCT), "product_id", "left"
    )
    header_fields = {
        name: name for name in ("order_date", "buyer_code", "supplier_code")
    }
    header_fields["currency"] = f"coalesce(currency, {DEFAULT_CURRENCY})"
    line_fields = {name: name for name in ("sku", "quantity", "unit_price")}
    return _diff_fields(STG_ORDER_LINE, lines, loaded_lines, line_fields).unionByName(
        _diff_fields(STG_ORDER_HEADER, headers, loaded_headers, header_fields),
        allowMissingColumns=True,
    )


def _diff_fields(
    table: Table, staged: DataFrame, loaded: DataFrame, fields: dict[str, str]
) -> DataFrame:
    key_columns = list(table.natural_key)
    string_casts = ", ".join(
        f"string({expr}) AS {name}" for name, expr in fields.items()
    )
    joined = staged.selectExpr(*key_columns, f"struct({string_casts}) AS staged").join(
        loaded.selectExpr(*key_columns, f"struct({string_casts}) AS loaded"),
        key_columns,
    )
    stack_args = ", ".join(f"'{name}', staged.{name}, loaded.{name}" for name in fields)
    unpivoted = joined.where("staged != loaded").selectExpr(
        *key_columns,
        f"stack({len(fields)}, {stack_args}) AS (field_name, staged_value, loaded_value)",
    )
    return distinct_rows(unpivoted.where("NOT staged_value <=> loaded_value"))


def placeholder_name_overwrites(spark: SparkSession, location: str) -> DataFrame:
    """Find real names the load would overwrite with placeholders because staging lacks the code."""
    tables = open_tables(spark, location)
    reports = []
    for dimension in (CUSTOMERS, PRODUCTS):
        code, name = dimension.code, dimension.name
        non_placeholders = tables.read(dimension.table).where(
            f"NOT {has_placeholder_name(dimension)}"
        )
        incoming = build_placeholders(tables, dimension).withColumnRenamed(
            name, "placeholder_name"
        )
        reports.append(
            non_placeholders.join(incoming, code).selectExpr(
                f"'{dimension.entity}' AS entity",
                f"{dimension.table.id_column} AS entity_id",
                f"{code} AS entity_code",
                f"{name} AS current_name",
                "placeholder_name",
            )
        )
    return reduce(DataFrame.union, reports)


def miskeyed_staging_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find staged codes, SKUs and order numbers that match a loaded key only after normalization.

    Normalization uppercases and trims the key. The load compares keys exactly, so it would create
    duplicates for these. Each row includes the smallest matching loaded key and the number of
    occurrences (``mentions``) in the staged headers and lines.
    """
    tables = open_tables(spark, location)

    def extract_keys(table: Table, *entity_columns: tuple[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{entity}', {column}" for entity, column in entity_columns
        )
        unpivoted = tables.read(table).selectExpr(
            f"stack({len(entity_columns)}, {stack_args}) AS (entity, key)"
        )
        return unpivoted.selectExpr("*", "upper(trim(key)) AS folded")

    order_key = ("order", ORDER_NO)
    product_key = ("product", "sku")
    staged = materialize(
        extract_keys(
            STG_ORDER_HEADER,
            order_key,
            ("customer", "buyer_code"),
            ("customer", "supplier_code"),
        )
        .union(extract_keys(STG_ORDER_LINE, order_key, product_key))
        .groupBy("entity", "key", "folded")
        .agg(*aliased_columns(mentions="count(*)"))
    )
    loaded = extract_keys(CORE_ORDER, order_key).union(
        extract_keys(CORE_PRODUCT, product_key)
    )
    loaded = loaded.union(extract_keys(CORE_CUSTOMER, ("customer", "customer_code")))
    candidates = materialize_table(sieve(loaded, staged, "folded"))
    suggested_keys = candidates.groupBy("entity", "folded").agg(
        *aliased_columns(loaded_key="min(key)")
    )
    return (
        staged.join(candidates, ["entity", "key"], "left_anti")
        .join(suggested_keys, ["entity", "folded"])
        .selectExpr("entity", "key AS staged_key", "loaded_key", "mentions")
    )
