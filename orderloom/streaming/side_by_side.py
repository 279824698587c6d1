"""Run the order load and the master-data upserts concurrently on one warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CUSTOMERS,
    EDI_FILES,
    PRODUCTS,
    UPSERT_CALLS,
)
from orderloom.streaming.master_data import APPLIED_CALLS, start_master_upserts
from orderloom.streaming.orders import start_edi_load
from orderloom.streaming.runner import await_queries
from orderloom.warehouse.star import EXPLODE_PARTY_IDS, order_values
from orderloom.warehouse.store import Warehouse, open_trial


def master_data_in_use(warehouse: Warehouse) -> DataFrame:
    """Return customers and products that were upserted or have order lines, with sales totals."""
    customer_sales = order_values(warehouse).selectExpr(
        f"{EXPLODE_PARTY_IDS} AS entity_id", "line_count", "net_amount"
    )
    product_sales = warehouse.read(CORE_ORDER_LINE).selectExpr(
        "product_id AS entity_id", "1L AS line_count", "net_amount"
    )
    aggregations = aliased_columns(
        line_count="sum(line_count)", net_amount="sum(net_amount)"
    )
    entity_dfs = []
    for dimension, sales in ((CUSTOMERS, customer_sales), (PRODUCTS, product_sales)):
        rows = warehouse.read(dimension.table).selectExpr(
            f"'{dimension.entity}' AS entity",
            f"{dimension.code} AS entity_code",
            f"{dimension.table.id_column} AS entity_id",
            f"{dimension.name} AS entity_name",
            *dimension.attributes,
        )
        entity_dfs.append(
            rows.join(
                sales.groupBy("entity_id").agg(*aggregations), "entity_id", "left"
            )
        )
    key_columns = ["entity", "entity_code"]
    upserted_keys = (
        warehouse.read(APPLIED_CALLS)
        .selectExpr(*key_columns, "true AS is_called")
        .distinct()
    )
    return (
        DataFrame.unionByName(*entity_dfs, allowMissingColumns=True)
        .join(upserted_keys, key_columns, "left")
        .where("is_called OR line_count > 0")
        .selectExpr(
            *key_columns,
            "entity_id",
            "entity_name",
            *CUSTOMERS.attributes,
            *PRODUCTS.attributes,
            "coalesce(line_count, 0) AS line_count",
            "coalesce(net_amount, 0) AS net_amount",
        )
    )


def concurrent_load_and_upserts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the inbox and the upsert calls into one trial warehouse concurrently.

    Only writes to the same table are serialized, so both streams make progress and no updates are
    lost. Their interleaving affects only the ids assigned to new customers and products.
    """
    warehouse = open_trial(spark, location, CORE_CUSTOMER, CORE_PRODUCT)
    files = warehouse.source.stream(EDI_FILES)
    calls = warehouse.source.stream(UPSERT_CALLS)
    await_queries(
        [start_edi_load(warehouse, files), start_master_upserts(warehouse, calls)]
    )
    return master_data_in_use(warehouse)
