"""Maintenance jobs that rewrite loaded tables: foreign key repair, customer merges and compaction.

Each job writes the child table before its parent, so an interrupted job leaves no new dangling
foreign keys and can be completed by rerunning it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from orderloom.functions.sql import first_matching_case, aliased_columns
from orderloom.quality.anomalies import cluster_duplicate_customers
from orderloom.quality.constraints import find_dangling_rows
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CORE_TABLES,
    NOW,
    STORED_LINE,
    STORED_ORDER,
    Field,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize_table
from orderloom.warehouse.quarantine import quarantine
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.star import alias_for_role
from orderloom.warehouse.store import Warehouse, open_trial

RETIRED_CUSTOMERS = Table(
    "retired_customers",
    "log",
    (
        Field("customer_id", "bigint"),
        Field("customer_code", "string"),
        Field("survivor_id", "bigint"),
        Field("survivor_code", "string"),
        Field("retired_at", "timestamp", default=NOW),
    ),
)

_ROLES = ("buyer", "supplier")


def _with_foreign_key_flags(
    df: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Add a ``<role>_known`` flag per foreign key: true if it resolves, otherwise null."""
    for fk in table.foreign_keys:
        lookup_exprs = (
            f"{fk.target.id_column} AS {fk.column}",
            f"true AS {fk.role}_known",
        )
        df = df.join(
            warehouse.read(fk.target).selectExpr(*lookup_exprs), fk.column, "left"
        )
    return df


def _find_dangling_orders(warehouse: Warehouse) -> DataFrame:
    reason = first_matching_case(
        unknown_buyer="buyer_known IS NULL",
        unknown_supplier="supplier_id IS NOT NULL AND supplier_known IS NULL",
    )
    classified = _with_foreign_key_flags(
        warehouse.read(CORE_ORDER), warehouse, CORE_ORDER
    ).selectExpr(
        *CORE_ORDER.columns,
        f"{reason} AS reason",
        "IF(buyer_known, supplier_id, buyer_id) AS missing_id",
        "CAST(NULL AS DECIMAL(32,2)) AS sales_removed",
    )
    return materialize_table(classified.where("reason IS NOT NULL"))


def _find_dangling_lines(warehouse: Warehouse, removed_orders: DataFrame) -> DataFrame:
    reason = first_matching_case(
        unknown_order="order_known IS NULL",
        order_removed="is_removed",
        unknown_product="product_known IS NULL",
    )
    classified = (
        _with_foreign_key_flags(
            warehouse.read(CORE_ORDER_LINE), warehouse, CORE_ORDER_LINE
        )
        .join(
            removed_orders.selectExpr("order_id", "true AS is_removed"),
            "order_id",
            "left",
        )
        .selectExpr(
            *CORE_ORDER_LINE.columns,
            f"{reason} AS reason",
            f"IF({reason} = 'unknown_product', product_id, order_id) AS missing_id",
            "IF(order_known, net_amount, NULL) AS sales_removed",
        )
    )
    return materialize_table(classified.where("reason IS NOT NULL"))


def repair_references(warehouse: Warehouse) -> DataFrame:
    """Restore referential integrity using the load's rules: quarantine rows or null the supplier.

    Returns each affected row with its ``reason``, ``missing_id`` and ``sales_removed``.
    """
    with logged_run(warehouse, "References repaired"):
        dangling_orders = _find_dangling_orders(warehouse)
        removed_orders = dangling_orders.where("reason = 'unknown_buyer'")
        dangling_lines = _find_dangling_lines(warehouse, removed_orders)
        run_concurrently(
            warehouse.spark,
            lambda: quarantine(warehouse, CORE_ORDER, removed_orders),
            lambda: quarantine(warehouse, CORE_ORDER_LINE, dangling_lines),
        )
        if not dangling_lines.isEmpty():
            valid_lines = warehouse.read(STORED_LINE).join(
                dangling_lines, "order_line_id", "left_anti"
            )
            warehouse.replace(STORED_LINE, valid_lines)
        if not dangling_orders.isEmpty():
            reasons = dangling_orders.select("order_id", "reason")
            warehouse.replace(
                STORED_ORDER,
                warehouse.read(STORED_ORDER)
                .join(reasons, "order_id", "left")
                .where("NOT reason <=> 'unknown_buyer'")
                .withColumn(
                    "supplier_id", expr("IF(reason IS NULL, supplier_id, NULL)")
                ),
            )
        _verify_references(warehouse)
    reports = (
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            "reason",
            "missing_id",
            "sales_removed",
        )
        for table, df in (
            (CORE_ORDER, dangling_orders),
            (CORE_ORDER_LINE, dangling_lines),
        )
    )
    return DataFrame.union(*reports)


def _verify_references(warehouse: Warehouse) -> None:
    dangling_dfs = (
        find_dangling_rows(warehouse, table, fk).selectExpr(f"'{fk.column}'")
        for table in CORE_TABLES
        for fk in table.foreign_keys
    )
    if violations := reduce(DataFrame.union, dangling_dfs).distinct().collect():
        raise RuntimeError(
            f"Still dangling: {', '.join(column for (column,) in violations)}"
        )


def repair_dangling_references(spark: SparkSession, location: str) -> DataFrame:
    """Repair foreign keys in a trial warehouse and return the updated or quarantined rows."""
    return repair_references(open_trial(spark, location, *CORE_TABLES))


def merge_duplicate_customers(warehouse: Warehouse) -> DataFrame:
    """Merge each duplicate cluster into its lowest-id customer and reassign the orders to it.

    The other customers are removed from the dimension and recorded in ``RETIRED_CUSTOMERS``.
    Returns every cluster member with its survivor.
    """
    with logged_run(warehouse, "Customers consolidated"), warehouse.turn(CORE_CUSTOMER):
        customers = warehouse.read(CORE_CUSTOMER)
        members = materialize_table(
            cluster_duplicate_customers(customers)
            .withColumnRenamed("cluster_id", "survivor_id")
            .join(alias_for_role(customers, "survivor"), "survivor_id")
            .select("customer_id", "customer_code", "survivor_id", "survivor_code")
        )
        retired = members.where("customer_id != survivor_id")
        if retired.isEmpty():
            return members
        already_retired = warehouse.read(RETIRED_CUSTOMERS)
        warehouse.append(
            RETIRED_CUSTOMERS, retired.join(already_retired, "customer_id", "left_anti")
        )

        orders = warehouse.read(STORED_ORDER)
        for role in _ROLES:
            id_mapping = retired.selectExpr(
                f"customer_id AS {role}_id", f"survivor_id AS {role}_heir"
            )
            orders = orders.join(id_mapping, f"{role}_id", "left")
        reassigned = orders.where(
            "buyer_heir IS NOT NULL OR supplier_heir IS NOT NULL"
        ).withColumns(
            {f"{role}_id": coalesce(f"{role}_heir", f"{role}_id") for role in _ROLES}
        )
        warehouse.update(STORED_ORDER, reassigned)
        warehouse.replace(
            CORE_CUSTOMER, customers.join(retired, "customer_id", "left_anti")
        )
        return members


def _count_orders_per_customer(orders: DataFrame, suffix: str) -> DataFrame:
    unpivot_expr = "stack(2, buyer_id, true, supplier_id, false) AS (customer_id, buys)"
    counts = {
        f"bought_{suffix}": "count_if(buys)",
        f"supplied_{suffix}": "count_if(NOT buys)",
    }
    return (
        orders.selectExpr(unpivot_expr)
        .groupBy("customer_id")
        .agg(*aliased_columns(**counts))
    )


def consolidate_customers(spark: SparkSession, location: str) -> DataFrame:
    """Merge duplicate customers in a trial warehouse and report order counts before and after."""
    warehouse = open_trial(spark, location, CORE_CUSTOMER, CORE_ORDER)
    before = _count_orders_per_customer(warehouse.read(CORE_ORDER), "before")
    members = merge_duplicate_customers(warehouse)
    after = _count_orders_per_customer(warehouse.read(CORE_ORDER), "after")
    report = members.join(before, "customer_id", "left").join(
        after, "customer_id", "left"
    )
    return report.fillna(0, [*before.columns[1:], *after.columns[1:]])


def compact(warehouse: Warehouse) -> None:
    """Rewrite each core table as a single part with its updates applied.

    Orders are clustered by date and lines by order, so that scans for a month skip most files.
    """
    layouts = (
        (CORE_CUSTOMER, "customer_code"),
        (CORE_PRODUCT, "sku"),
        (STORED_ORDER, "order_date", "order_id"),
        (STORED_LINE, "order_id", "line_no"),
    )
    with logged_run(warehouse, "Tables compacted"):
        for table, *sort_columns in layouts:
            with warehouse.turn(table):
                df = warehouse.read(table).repartitionByRange(*sort_columns)
                warehouse.replace(table, df.sortWithinPartitions(*sort_columns))
