"""Stage placeholder master data so that no order is rejected for a missing customer or product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.operators.layout import coalesce_if_tiny
from orderloom.schema import (
    CUSTOMERS,
    PRODUCTS,
    STG_CUSTOMER,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STG_PRODUCT,
    Dimension,
    Field,
)
from orderloom.warehouse.store import Tables, Warehouse, open_trial

# A placeholder name is one of these prefixes followed by the code.
_NAME_PREFIXES = {"customer": ("Buyer ", "Supplier "), "product": ("Product ",)}

_ORIGIN = Field("origin", "string")


def has_placeholder_name(dimension: Dimension) -> str:
    """Return a SQL predicate for rows whose name is just their code, with or without a prefix."""
    prefixes = ("", *_NAME_PREFIXES[dimension.entity])
    name_exprs = (f"concat('{prefix}', {dimension.code})" for prefix in prefixes)
    return f"{dimension.name} IN ({', '.join(name_exprs)})"


def _find_unstaged_codes(
    references: DataFrame, staged: DataFrame, code_column: str
) -> DataFrame:
    """Return the referenced codes missing from ``staged``, using a single shuffle.

    ``references`` has two columns: the code and a ``buys`` flag that is true for buyers.
    """
    roles = (
        references.toDF(code_column, "buys")
        .union(staged.selectExpr(code_column, "NULL"))
        .dropna(subset=code_column)
    )
    flags = aliased_columns(buys="any(buys)", is_staged="any(buys IS NULL)")
    return (
        coalesce_if_tiny(roles).groupBy(code_column).agg(*flags).where("NOT is_staged")
    )


def build_customer_placeholders(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a placeholder for each code in ``headers`` that is missing from ``customers``.

    A code used as both buyer and supplier is treated as a buyer.
    """
    buyer_prefix, supplier_prefix = _NAME_PREFIXES["customer"]
    references = headers.selectExpr("stack(2, buyer_code, true, supplier_code, false)")
    return _find_unstaged_codes(references, customers, "customer_code").selectExpr(
        "customer_code",
        f"concat(IF(buys, '{buyer_prefix}', '{supplier_prefix}'), customer_code) AS customer_name",
        "IF(buys, 'buyer', 'supplier') AS origin",
    )


def build_product_placeholders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a placeholder for each SKU in ``lines`` that is missing from ``products``."""
    (prefix,) = _NAME_PREFIXES["product"]
    missing_skus = _find_unstaged_codes(
        lines.selectExpr("sku", "false"), products, "sku"
    )
    return missing_skus.selectExpr(
        "sku", f"concat('{prefix}', sku) AS product_name", "'line' AS origin"
    )


def build_placeholders(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return the code, name and ``origin`` of rows missing from a dimension's staging table."""
    if dimension == CUSTOMERS:
        return build_customer_placeholders(
            tables.read(STG_ORDER_HEADER), tables.read(STG_CUSTOMER)
        )
    return build_product_placeholders(
        tables.read(STG_ORDER_LINE), tables.read(STG_PRODUCT)
    )


def stage_placeholders(warehouse: Warehouse, dimension: Dimension) -> None:
    """Append the placeholders to the dimension's staging table."""
    warehouse.append(
        dimension.staging.extended(_ORIGIN), build_placeholders(warehouse, dimension)
    )


def stage_missing_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged customers, plus placeholders for codes found only in order headers."""
    return _stage_placeholders_and_read(
        open_trial(spark, location, STG_ORDER_HEADER, STG_CUSTOMER), CUSTOMERS
    )


def stage_missing_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged products, plus placeholders for SKUs found only in order lines."""
    return _stage_placeholders_and_read(
        open_trial(spark, location, STG_ORDER_LINE, STG_PRODUCT), PRODUCTS
    )


def _stage_placeholders_and_read(
    warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    stage_placeholders(warehouse, dimension)
    return warehouse.read(dimension.staging.extended(_ORIGIN)).fillna(
        {"origin": "staged"}
    )
