"""Star schema joins shared by loads and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from orderloom.functions.sql import ORDER_MONTH, aliased_columns
from orderloom.operators.layout import is_small
from orderloom.schema import CORE_CUSTOMER, CORE_ORDER, CORE_ORDER_LINE, CORE_PRODUCT
from orderloom.warehouse.store import Tables

# Explode an order into one row per distinct party ID (buyer and supplier).
EXPLODE_PARTY_IDS = "explode(array_distinct(array(buyer_id, supplier_id)))"


def dated_orders(tables: Tables) -> DataFrame:
    """Return orders with ``order_month`` (first day of the month) and ``order_year`` added."""
    return tables.read(CORE_ORDER).selectExpr(
        "*", f"{ORDER_MONTH} AS order_month", "year(order_date) AS order_year"
    )


def latest_order_date(tables: Tables) -> Column:
    """Return the latest order date as a scalar subquery. Reports use it instead of today's date."""
    return tables.read(CORE_ORDER).selectExpr("max(order_date)").scalar()


def days_before_latest_order(tables: Tables, days: int) -> str:
    """Return the date ``days`` days before the latest order date as a constant SQL expression."""
    latest_epoch_day = (
        tables.read(CORE_ORDER).selectExpr("unix_date(max(order_date))").first()[0]
    )
    return f"date_from_unix_date({(latest_epoch_day or 0) - days})"


def sales_lines(tables: Tables) -> DataFrame:
    """Inner join order lines to their orders, dropping orphaned lines."""
    return tables.read(CORE_ORDER_LINE).join(dated_orders(tables), "order_id")


def order_values(tables: Tables, keep_empty: bool = False) -> DataFrame:
    """Return orders with ``line_count`` and ``net_amount``, aggregated before the join.

    Orders without lines are dropped, or kept with null totals if ``keep_empty`` is set.
    """
    totals_df = (
        tables.read(CORE_ORDER_LINE)
        .groupBy("order_id")
        .agg(*aliased_columns(line_count="count(*)", net_amount="sum(net_amount)"))
    )
    return dated_orders(tables).join(
        totals_df, "order_id", "left" if keep_empty else "inner"
    )


def alias_for_role(customers_df: DataFrame, role: str) -> DataFrame:
    """Alias the customer dimension's columns for the ``buyer`` or ``supplier`` role."""
    return customers_df.selectExpr(
        f"customer_id AS {role}_id",
        f"customer_code AS {role}_code",
        f"customer_name AS {role}_name",
        f"city AS {role}_city",
        f"country AS {role}_country",
    )


def denormalize_sales(
    tables: Tables,
    lines_df: DataFrame | None = None,
    orders_df: DataFrame | None = None,
) -> DataFrame:
    """Join lines to their order, buyer, supplier and product. Defaults to all lines and orders.

    A null or orphaned customer or product ID yields nulls and never drops the line. Products are
    either broadcast or joined first, to avoid shuffling lines widened with order columns.
    """
    customers_df = tables.read(CORE_CUSTOMER)
    orders_df = (
        (dated_orders(tables) if orders_df is None else orders_df)
        .join(alias_for_role(customers_df, "buyer"), "buyer_id", "left")
        .join(alias_for_role(customers_df, "supplier"), "supplier_id", "left")
    )
    products_df = tables.read(CORE_PRODUCT).drop("created_at", "updated_at")
    lines_df = tables.read(CORE_ORDER_LINE) if lines_df is None else lines_df
    if is_small(products_df):
        return lines_df.join(orders_df, "order_id").join(
            broadcast(products_df), "product_id", "left"
        )
    return lines_df.join(products_df, "product_id", "left").join(orders_df, "order_id")
