"""Sales by order, geography and supplier. Amounts are summed without currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns, ratio, utc_day
from orderloom.operators.ordered import middle_values
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    DEFAULT_CURRENCY,
)
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import (
    dated_orders,
    alias_for_role,
    order_values,
    sales_lines,
)
from orderloom.warehouse.store import open_tables


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's line count and net total, including orders without lines."""
    tables = open_tables(spark, location)
    measures = {
        "line_count": "count(*)",
        "product_count": "count(DISTINCT product_id)",
        "unpriced_lines": "count_if(coalesce(unit_price, 0) = 0)",
        "net_amount": "sum(net_amount)",
    }
    totals = (
        tables.read(CORE_ORDER_LINE)
        .groupBy("order_id")
        .agg(*aliased_columns(**measures))
    )
    return (
        tables.read(CORE_ORDER)
        .join(totals, "order_id", "left")
        .selectExpr(
            "order_id",
            "external_order_no",
            "order_date",
            "buyer_id",
            *(f"coalesce({name}, 0) AS {name}" for name in measures),
        )
    )


def sales_rollup_by_geography(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by year, buyer country and buyer city, with subtotals and a grand total."""
    tables = open_tables(spark, location)
    buyer_totals = (
        order_values(tables)
        .groupBy("buyer_id", "order_year")
        .agg(
            *aliased_columns(
                lines="sum(line_count)", orders="count(*)", net="sum(net_amount)"
            )
        )
    )
    buyer_locations = tables.read(CORE_CUSTOMER).selectExpr(
        "customer_id AS buyer_id", "country", "city"
    )
    rollup_columns = ["order_year", "country", "city"]
    measures = {
        "line_count": "sum(lines)",
        "order_count": "sum(orders)",
        "buyer_count": "count(DISTINCT buyer_id)",
        "net_amount": "sum(net)",
    }
    grain_expr = "array('city', 'country', 'year', 'total')[bit_count(grouping_id())]"
    return (
        buyer_totals.join(buyer_locations, "buyer_id", "left")
        .rollup(rollup_columns)
        .agg(*aliased_columns(grain=grain_expr, **measures))
        .select("grain", *rollup_columns, *measures)
    )


def country_trade_flows(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate order value by currency, buyer country and supplier country."""
    tables = open_tables(spark, location)
    customers = tables.read(CORE_CUSTOMER)
    flows = (
        order_values(tables)
        .join(alias_for_role(customers, "buyer"), "buyer_id", "left")
        .join(alias_for_role(customers, "supplier"), "supplier_id", "left")
        .groupBy(
            *aliased_columns(currency=f"coalesce(currency, {DEFAULT_CURRENCY})"),
            "buyer_country",
            "supplier_country",
        )
        .agg(*aliased_columns(order_count="count(*)", net_amount="sum(net_amount)"))
    )
    country_total_expr = "sum(net_amount) OVER (PARTITION BY currency, buyer_country)"
    return flows.selectExpr(
        "*", f"{ratio('net_amount', country_total_expr)} AS net_share"
    )


def supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Summarize orders, buyers, products, median order value and top buyer by supplier and year."""
    tables = open_tables(spark, location)
    group_keys = ["supplier_id", "order_year"]
    orders = order_values(tables).where("supplier_id IS NOT NULL")
    orders = materialize(orders.select(*group_keys, "buyer_id", "net_amount"))
    buyer_totals = orders.groupBy(*group_keys, "buyer_id").agg(
        *aliased_columns(orders="count(*)", net="sum(net_amount)")
    )
    supplier_totals = buyer_totals.groupBy(group_keys).agg(
        *aliased_columns(
            order_count="sum(orders)",
            buyer_count="count(*)",
            net_amount="sum(net)",
            top="min(struct(-net, buyer_id, net))",
        )
    )
    product_count = aliased_columns(product_count="count(DISTINCT product_id)")
    return (
        supplier_totals.join(
            sales_lines(tables).groupBy(group_keys).agg(*product_count), group_keys
        )
        .join(middle_values(orders, group_keys, "net_amount"), group_keys)
        .join(
            alias_for_role(tables.read(CORE_CUSTOMER), "supplier"),
            "supplier_id",
            "left",
        )
        .selectExpr(
            *group_keys,
            "supplier_name",
            "order_count",
            "buyer_count",
            "product_count",
            "net_amount",
            "double(lower + upper) / 2 AS median_order_net",
            "top.buyer_id AS top_buyer_id",
            f"IF(net_amount > 0, {ratio('top.net', 'net_amount')}, NULL) AS top_buyer_share",
        )
    )


def order_load_lag(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the lag in days from order date to warehouse load, per order month.

    Percentiles are exact, computed from a histogram with one row per lag value.
    """
    load_date = utc_day("created_at")
    histogram = (
        dated_orders(open_tables(spark, location))
        .groupBy(
            "order_month",
            *aliased_columns(lag_days=f"datediff({load_date}, order_date)"),
        )
        .agg(
            *aliased_columns(
                orders="count(*)", late=f"count_if({load_date} > last_day(order_date))"
            )
        )
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(orders) OVER (PARTITION BY order_month ORDER BY lag_days) AS reached",
        "sum(orders) OVER (PARTITION BY order_month) AS total",
    )
    return cumulative_counts.groupBy("order_month").agg(
        *aliased_columns(
            order_count="sum(orders)",
            early_orders="sum(IF(lag_days < 0, orders, 0))",
            after_month_end="sum(late)",
            median_lag_days="min(lag_days) FILTER (WHERE 100 * reached >= 50 * total)",
            p95_lag_days="min(lag_days) FILTER (WHERE 100 * reached >= 95 * total)",
            max_lag_days="max(lag_days)",
        )
    )
