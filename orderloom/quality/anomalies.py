"""Anomaly detection on valid loaded data: duplicates, price outliers and unused master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import literal, aliased_columns, ratio
from orderloom.operators.graph import connected_components
from orderloom.operators.layout import sieve
from orderloom.operators.ordered import middle_values
from orderloom.operators.similarity import find_one_edit_edges
from orderloom.plans.placeholders import has_placeholder_name
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CUSTOMERS,
    ORDER_NO,
    PRODUCTS,
    Dimension,
)
from orderloom.sources.scratch import materialize, materialize_table
from orderloom.warehouse.star import (
    EXPLODE_PARTY_IDS,
    latest_order_date,
    order_values,
    sales_lines,
)
from orderloom.warehouse.store import open_tables


def duplicate_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find orders duplicated under a different number, with the same parties, date and lines.

    For orders with matching parties and date, lines are compared by two independent sums of 64-bit
    hashes. Sums are order-independent, account for repeated lines and support partial aggregation,
    so an order's lines never have to be collected in one place.
    """
    tables = open_tables(spark, location)
    header_expr = "struct(buyer_id, supplier_id, order_date) AS head"
    headers = tables.read(CORE_ORDER).selectExpr(
        "order_id", ORDER_NO, "created_at", header_expr
    )
    duplicate_headers = headers.groupBy("head").count().where("count > 1")
    candidates = materialize_table(sieve(headers, duplicate_headers, "head"))
    hash_inputs = "product_id, quantity, unit_price, unit_price IS NULL"
    checksums = aliased_columns(
        line_count="count(*)",
        first_sum=f"sum(CAST(xxhash64(1, {hash_inputs}) AS DECIMAL(28,0)))",
        second_sum=f"sum(CAST(xxhash64(2, {hash_inputs}) AS DECIMAL(28,0)))",
    )
    lines = sieve(tables.read(CORE_ORDER_LINE), candidates, "order_id")
    fingerprint_expr = "struct(head, line_count, first_sum, second_sum) AS entry"
    orders = materialize(
        candidates.join(
            lines.groupBy("order_id").agg(*checksums), "order_id"
        ).selectExpr("order_id", ORDER_NO, "created_at", "line_count", fingerprint_expr)
    )
    earliest_id = "min(struct(created_at, order_id)).order_id"
    groups = orders.groupBy("entry").agg(
        *aliased_columns(original_order_id=earliest_id, group_size="count(*)")
    )
    return (
        orders.join(materialize_table(groups.where("group_size > 1")), "entry")
        .where("order_id != original_order_id")
        .select("order_id", ORDER_NO, "original_order_id", "group_size", "line_count")
    )


def unit_price_outliers(
    spark: SparkSession, location: str, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's median price."""
    priced_lines = (
        open_tables(spark, location).read(CORE_ORDER_LINE).where("unit_price > 0")
    )
    median_prices = materialize_table(
        middle_values(priced_lines, ["product_id"], "unit_price")
        .where(f"value_count >= {min_lines}")
        .selectExpr("product_id", "(lower + upper) * 0.5 AS median")
    )
    return (
        priced_lines.join(median_prices, "product_id")
        .where(f"unit_price > {factor} * median OR {factor} * unit_price < median")
        .selectExpr(
            "order_line_id",
            "product_id",
            "unit_price",
            "double(median) AS median_price",
            f"{ratio('unit_price', 'median')} AS price_ratio",
        )
    )


def dormant_master_data(
    spark: SparkSession, location: str, idle_days: int = 365
) -> DataFrame:
    """Find customers and products with no orders in the last ``idle_days`` days, or none at all."""
    tables = open_tables(spark, location)
    orders = tables.read(CORE_ORDER)
    customer_refs = orders.selectExpr("order_date", f"{EXPLODE_PARTY_IDS} AS entity_id")
    order_products = tables.read(CORE_ORDER_LINE).selectExpr(
        "order_id", "product_id AS entity_id"
    )
    product_refs = order_products.distinct().join(orders, "order_id")
    entity_dfs = []
    for dimension, refs in ((CUSTOMERS, customer_refs), (PRODUCTS, product_refs)):
        usage = refs.groupBy("entity_id").agg(
            *aliased_columns(last_used="max(order_date)", order_count="count(*)")
        )
        entities = _select_entity_columns(tables.read(dimension.table), dimension)
        entity_dfs.append(entities.join(usage, "entity_id", "left"))
    return (
        DataFrame.union(*entity_dfs)
        .withColumn("today", latest_order_date(tables))
        .where(f"last_used IS NULL OR datediff(today, last_used) >= {idle_days}")
        .select("entity", "entity_id", "entity_code", "last_used", "order_count")
        .fillna(0, ["order_count"])
    )


def placeholder_master_data(spark: SparkSession, location: str) -> DataFrame:
    """Return customers and products that still have placeholder names, with their sales totals."""
    tables = open_tables(spark, location)
    customer_sales = order_values(tables).selectExpr(
        "line_count", "net_amount", f"{EXPLODE_PARTY_IDS} AS entity_id"
    )
    product_sales = sales_lines(tables).selectExpr(
        "1L AS line_count", "net_amount", "product_id AS entity_id"
    )
    agg_exprs = aliased_columns(
        line_count="sum(line_count)", net_amount="sum(net_amount)"
    )
    entity_dfs = []
    for dimension, sales in ((CUSTOMERS, customer_sales), (PRODUCTS, product_sales)):
        placeholders = tables.read(dimension.table).where(
            has_placeholder_name(dimension)
        )
        totals = sales.groupBy("entity_id").agg(*agg_exprs)
        entity_dfs.append(
            _select_entity_columns(placeholders, dimension).join(
                totals, "entity_id", "left"
            )
        )
    report = DataFrame.union(*entity_dfs).fillna(0, ["line_count", "net_amount"])
    return report.select(
        "entity", "entity_id", "entity_code", "line_count", "net_amount"
    )


def _select_entity_columns(df: DataFrame, dimension: Dimension) -> DataFrame:
    return df.selectExpr(
        f"'{dimension.entity}' AS entity",
        f"{dimension.table.id_column} AS entity_id",
        f"{dimension.code} AS entity_code",
    )


def duplicate_customer_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster likely duplicate customers: same city and country, and names within edit distance 1.

    Case, spaces and punctuation in names are ignored. Placeholder names are excluded.
    """
    return cluster_duplicate_customers(open_tables(spark, location).read(CORE_CUSTOMER))


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return near-duplicate customers, each with its cluster's smallest id and size."""
    not_alphanumeric = literal(r"[^\p{L}\p{Nd}]")
    customers = (
        customers.where("city IS NOT NULL AND country IS NOT NULL")
        .where("NOT endswith(customer_name, customer_code)")
        .selectExpr(
            "customer_id AS node",
            "customer_code",
            "to_json(array(city, lower(country))) AS block",
            f"regexp_replace(lower(customer_name), {not_alphanumeric}, '') AS text",
        )
        .where("text != ''")
    )
    clusters = connected_components(find_one_edit_edges(customers))
    return customers.join(clusters, "node").selectExpr(
        "node AS customer_id",
        "customer_code",
        "component AS cluster_id",
        "size AS cluster_size",
    )
