"""Daily sales per supplier from separate streams of orders and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.sql import ORDER_MONTH, aliased_columns
from orderloom.operators.layout import choose_partition_count
from orderloom.schema import CORE_ORDER, CORE_ORDER_LINE, Field, Table
from orderloom.streaming.runner import start_stream, union_totals_and_rows
from orderloom.warehouse.store import Warehouse, open_trial

DAILY_SUPPLIER_SALES = Table(
    "daily_supplier_sales",
    "reports",
    (
        Field("order_date", "date"),
        Field("supplier_id", "bigint"),
        Field("order_count", "bigint"),
        Field("line_count", "bigint"),
        Field("net_amount", "decimal(38,2)"),
    ),
)


def start_daily_supplier_sales(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``DAILY_SUPPLIER_SALES`` up to date by adding each batch's deltas to the daily totals.

    A stream-stream join would keep every line in state forever. Aggregating the union instead keeps
    one small row per order, whether the order or its lines arrive first. A batch reads no earlier
    orders or lines, only the daily totals in the affected month partitions.
    """
    headers = orders.selectExpr("order_id", "order_date", "supplier_id", "1L AS heads")
    line_amounts = lines.selectExpr("order_id", "1L AS line_count", "net_amount")
    events = headers.unionByName(line_amounts, allowMissingColumns=True)
    order_totals = events.groupBy("order_id").agg(
        *aliased_columns(order_date="max(order_date)", supplier_id="max(supplier_id)"),
        *(
            F.sum(column).alias(column)
            for column in ("heads", "line_count", "net_amount")
        ),
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        if warehouse.finish_write(DAILY_SUPPLIER_SALES, batch_label):
            return
        partition_expr = f"string({ORDER_MONTH}) AS part"
        affected_partitions = batch.where(
            "is_total AND heads > 0 AND line_count > 0"
        ).selectExpr(partition_expr)
        months = [row.part for row in affected_partitions.distinct().collect()]
        existing = warehouse.read_with_parts(DAILY_SUPPLIER_SALES).where(
            col("part").isin(months)
        )
        daily_totals = (
            existing.unionByName(
                _compute_sales_deltas(batch).selectExpr("*", partition_expr)
            )
            .groupBy("part", "order_date", "supplier_id")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in DAILY_SUPPLIER_SALES.columns[2:]
                )
            )
        )
        warehouse.replace_parts(DAILY_SUPPLIER_SALES, daily_totals, batch_label)

    updates = union_totals_and_rows(order_totals, events)
    return start_stream(warehouse, "daily_supplier_sales", updates, write_batch, every)


def _compute_sales_deltas(batch: DataFrame) -> DataFrame:
    """Compute each order's sales delta: all lines for a new order, otherwise only its new lines."""

    def running_total_expr(column: str) -> str:
        return f"sum(IF(is_total, coalesce({column}, 0), 0))"

    def batch_total_expr(column: str) -> str:
        return f"sum(IF(is_total, 0, coalesce({column}, 0)))"

    def delta_expr(column: str) -> str:
        return f"IF({running_total_expr('heads')} = {batch_total_expr('heads')}, {running_total_expr(column)}, {batch_total_expr(column)})"

    # Each order has few rows, so map-side aggregation would hold a whole input split in memory.
    repartitioned = batch.repartition(
        choose_partition_count(batch, batch.count()), "order_id"
    )
    order_deltas = repartitioned.groupBy("order_id").agg(
        *aliased_columns(
            order_date="max(order_date)",
            supplier_id="max(supplier_id)",
            order_count=f"bigint({delta_expr('line_count')} = {running_total_expr('line_count')})",
            line_count=delta_expr("line_count"),
            net_amount=delta_expr("net_amount"),
        )
    )
    return order_deltas.where("order_date IS NOT NULL AND line_count > 0").drop(
        "order_id"
    )


def stream_daily_supplier_sales(spark: SparkSession, location: str) -> DataFrame:
    """Stream the orders and their lines into a table of sales per day and supplier."""
    warehouse = open_trial(spark, location)
    orders = warehouse.source.stream(CORE_ORDER)
    lines = warehouse.source.stream(CORE_ORDER_LINE)
    start_daily_supplier_sales(warehouse, orders, lines).awaitTermination()
    return warehouse.read(DAILY_SUPPLIER_SALES)
