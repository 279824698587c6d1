"""Deploy the tables and reporting views to the Spark catalog for use by BI tools."""

from __future__ import annotations

import hashlib
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import NET_AMOUNT, literal, parquet_table_ref
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    WAREHOUSE_TABLES,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.export import Export
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.scratch import create_scratch_folder
from orderloom.warehouse.store import (
    Tables,
    Warehouse,
    empty_table_sql,
    open_tables,
    open_trial,
)

VIEWS = {
    "v_dim_customer": """
        SELECT customer_id, customer_code, customer_name, city, country
        FROM {core}.core_customer""",
    "v_dim_product": """
        SELECT product_id, sku, product_name, uom, list_price
        FROM {core}.core_product""",
    "v_fact_sales": """
        SELECT order_id, order_date, buyer_id, supplier_id, order_line_id, line_no, product_id,
               quantity, unit_price, {net_amount} AS net_amount
        FROM {core}.core_order_line JOIN {core}.core_order USING (order_id)""",
}


def deploy(warehouse: Warehouse) -> None:
    """Create any missing namespaces and tables, and recreate the views.

    Existing data is never modified, so this is safe before every run and in every new session.
    """
    spark = warehouse.spark
    for layer in dict.fromkeys(table.layer for table in WAREHOUSE_TABLES):
        namespace = warehouse.namespace(layer)
        _create_namespace(spark, namespace, f"{warehouse.location}/{layer}")
        if not warehouse.owns_namespace(layer):
            raise ValueError(
                f"Namespace {namespace} belongs to a warehouse at another location"
            )
    for table in WAREHOUSE_TABLES:
        warehouse.register(table)
    for view in VIEWS:
        _create_view(spark, warehouse.namespace("core"), view, net_amount="net_amount")


def open_deployed(spark: SparkSession, warehouse_location: str) -> Warehouse:
    """Open the warehouse at the given location and deploy its tables and views."""
    warehouse = Warehouse(spark, warehouse_location)
    deploy(warehouse)
    return warehouse


def seed_unwritten_tables(warehouse: Warehouse, source: Tables) -> None:
    """Seed each table that has never been written with its source data, without validation."""

    def seed_table(table: Table) -> None:
        with warehouse.turn(table):
            if not warehouse.is_written(table):
                warehouse.append(table, source.read(table))

    with warehouse.turn():
        run_concurrently(
            warehouse.spark, *(partial(seed_table, table) for table in WAREHOUSE_TABLES)
        )


def list_catalog_objects(warehouse: Warehouse) -> DataFrame:
    """List each deployed table and view with its column and row counts, read via the catalog."""
    objects = [(table.name, table.layer, "table") for table in WAREHOUSE_TABLES]
    objects += [(view, "core", "view") for view in VIEWS]
    summaries = []
    for name, layer, kind in objects:
        df = warehouse.spark.table(f"{warehouse.namespace(layer)}.{name}")
        summaries.append(
            df.selectExpr(
                f"'{name}' AS object_name",
                f"'{layer}' AS layer",
                f"'{kind}' AS object_kind",
                f"{len(df.columns)} AS column_count",
                "count(*) AS row_count",
            )
        )
    return reduce(DataFrame.union, summaries)


def warehouse_setup(spark: SparkSession, location: str) -> DataFrame:
    """Deploy and seed a trial warehouse from existing data twice, then list its catalog objects."""
    warehouse = open_trial(spark, location)
    for _ in range(2):
        deploy(warehouse)
        seed_unwritten_tables(warehouse, warehouse.source)
    return list_catalog_objects(warehouse)


def fact_sales_view(spark: SparkSession, location: str) -> DataFrame:
    """Publish ``v_fact_sales``: order lines with their order date, parties and net amount."""
    return _publish_view(
        open_tables(spark, location), "v_fact_sales", CORE_ORDER, CORE_ORDER_LINE
    )


def dim_customer_view(spark: SparkSession, location: str) -> DataFrame:
    """Publish ``v_dim_customer``: the customers without their audit columns."""
    return _publish_view(open_tables(spark, location), "v_dim_customer", CORE_CUSTOMER)


def dim_product_view(spark: SparkSession, location: str) -> DataFrame:
    """Publish ``v_dim_product``: the products without their audit columns."""
    return _publish_view(open_tables(spark, location), "v_dim_product", CORE_PRODUCT)


def _publish_view(source: Tables, view: str, *tables: Table) -> DataFrame:
    if isinstance(source, Warehouse):
        deploy(source)
        return source.spark.table(f"{source.namespace('core')}.{view}")
    namespace = _register_external_tables(source, tables)
    _create_view(source.spark, namespace, view, net_amount=NET_AMOUNT)
    return source.spark.table(f"{namespace}.{view}")


def _register_external_tables(export: Export, tables: tuple[Table, ...]) -> str:
    """Register views over the exported files in a dedicated namespace, and return its name."""
    spark = export.spark
    namespace = f"export_{hashlib.sha256(export.location.encode()).hexdigest()[:12]}"
    if not spark.catalog.databaseExists(namespace):
        _create_namespace(spark, namespace, create_scratch_folder(spark, "namespace"))
    for table in tables:
        exported_table, path = table.as_exported(), export.folder_of(table)
        select_list = ", ".join(
            f"CAST({f.name} AS {f.type}) AS {f.name}" for f in exported_table.fields
        )
        has_files = FileSystem(spark, path).has_entries(path)
        query = (
            f"SELECT {select_list} FROM {parquet_table_ref(path)}"
            if has_files
            else empty_table_sql(exported_table)
        )
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{table.name} AS {query}")
    return namespace


def _create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {literal(folder)}")


def _create_view(
    spark: SparkSession, namespace: str, view: str, net_amount: str
) -> None:
    query = VIEWS[view].format(core=namespace, net_amount=net_amount)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {query}")
