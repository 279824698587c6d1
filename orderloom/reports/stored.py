"""Materialized reports, partitioned by order month and refreshed incrementally."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import NET_AMOUNT, aliased_columns
from orderloom.plans.batch_load import load_staged_batch
from orderloom.schema import (
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CORE_TABLES,
    STAGING_TABLES,
    Field,
    Table,
)
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.scratch import materialize, create_scratch_folder
from orderloom.warehouse.history import prune_lines_by_order_range
from orderloom.warehouse.star import dated_orders, denormalize_sales
from orderloom.warehouse.store import Tables, Warehouse, open_tables, open_trial

MONTHLY_SALES = Table(
    "monthly_sales",
    "reports",
    (
        Field("order_month", "date"),
        Field("sku", "string"),
        Field("line_count", "bigint"),
        Field("order_count", "bigint"),
        Field("quantity", "decimal(38,4)"),
        Field("net_amount", "decimal(38,2)"),
    ),
)

_EXTRACT_COLUMNS = (
    "order_line_id",
    "order_month",
    "order_date",
    "external_order_no",
    "line_no",
    "currency",
    "buyer_code",
    "buyer_name",
    "buyer_country",
    "supplier_code",
    "supplier_name",
    "sku",
    "product_name",
    "uom",
    "quantity",
    "unit_price",
    "net_amount",
)


def _read_facts_for_months(
    tables: Tables, months: Collection[date] | None
) -> tuple[DataFrame, DataFrame]:
    """Read the orders for ``months`` (all months if None) and their candidate lines.

    Both scans use simple range predicates, on date and on order id, to skip other months' files.
    """
    orders = dated_orders(tables)
    lines = tables.read(CORE_ORDER_LINE)
    if months is None:
        return orders, lines
    next_months = {(month + timedelta(days=31)).replace(day=1) for month in months}
    date_ranges = zip(
        sorted(set(months) - next_months), sorted(next_months - set(months))
    )
    predicates = (
        f"order_date >= DATE'{start}' AND order_date < DATE'{end}'"
        for start, end in date_ranges
    )
    orders = orders.where(" OR ".join(predicates) or "false")
    return orders, prune_lines_by_order_range(orders, lines)


def sales_extract(tables: Tables, months: Collection[date] | None = None) -> DataFrame:
    """Denormalize the star schema for ``months`` (month start dates), or all months if None."""
    orders, lines = _read_facts_for_months(tables, months)
    return denormalize_sales(tables, lines, orders).select(*_EXTRACT_COLUMNS)


def export_sales(
    tables: Tables, folder: str, months: Collection[date] | None = None
) -> DataFrame:
    """Write the denormalized sales table, partitioned by order month, and read it back.

    ``months`` (month start dates) limits the export to those months. Only the partitions of
    exported months are overwritten.
    """
    extract = sales_extract(tables, months)
    with FileSystem(tables.spark, folder).revising(folder) as staging_path:
        rebalanced = extract.drop("net_amount").hint("rebalance", "order_month")
        with_net_amount = rebalanced.select(
            "*", *aliased_columns(net_amount=NET_AMOUNT)
        )
        with_net_amount.write.partitionBy("order_month").parquet(staging_path)
    return (
        tables.spark.read.schema(extract.schema)
        .parquet(folder)
        .select(*_EXTRACT_COLUMNS)
    )


def sales_extract_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Export all sales for reporting tools that import their data, and return the extract."""
    return export_sales(
        open_tables(spark, location), create_scratch_folder(spark, "sales_extract")
    )


def monthly_sales(tables: Tables, months: Collection[date] | None = None) -> DataFrame:
    """Aggregate monthly product sales for ``months`` (month start dates), or all months if None."""
    sum_exprs = {"quantity": "sum(quantity)", "net_amount": "sum(net_amount)"}
    orders, lines = _read_facts_for_months(tables, months)
    return (
        lines.groupBy("order_id", "product_id")
        .agg(*aliased_columns(line_count="count(*)", **sum_exprs))
        .join(orders, "order_id")
        .groupBy("order_month", "product_id")
        .agg(
            *aliased_columns(
                line_count="sum(line_count)", order_count="count(*)", **sum_exprs
            )
        )
        .join(tables.read(CORE_PRODUCT), "product_id")
        .select(MONTHLY_SALES.columns)
    )


def refresh_monthly_sales(
    warehouse: Warehouse, months: Collection[date] | None = None
) -> None:
    """Recompute only the ``MONTHLY_SALES`` partitions for ``months``, or all partitions if None.

    Partitions are overwritten rather than appended to, so the refresh is idempotent.
    """
    summary = monthly_sales(warehouse, months).selectExpr(
        "*", "string(order_month) AS part"
    )
    with warehouse.turn(MONTHLY_SALES):
        partitions = (
            warehouse.parts(MONTHLY_SALES) if months is None else list(map(str, months))
        )
        warehouse.replace_parts(MONTHLY_SALES, summary, emptied=partitions)


def monthly_sales_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Store the monthly summary, load the staged batch, and refresh the affected months.

    Returns the refreshed summary with an ``added_lines`` count for each row.
    """
    warehouse = open_trial(spark, location, *STAGING_TABLES, *CORE_TABLES)
    refresh_monthly_sales(warehouse)
    inserted_lines = load_staged_batch(warehouse).lines.inserted.select(
        "order_id", "sku"
    )
    added_counts = materialize(
        inserted_lines.join(dated_orders(warehouse), "order_id")
        .groupBy("order_month", "sku")
        .agg(*aliased_columns(added_lines="count(*)"))
    )
    affected_months = [
        row.order_month
        for row in added_counts.select("order_month").distinct().collect()
    ]
    refresh_monthly_sales(warehouse, affected_months)
    summary = warehouse.read(MONTHLY_SALES).join(
        added_counts, ["order_month", "sku"], "left"
    )
    return summary.fillna(0, ["added_lines"])
