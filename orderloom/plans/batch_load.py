"""Incrementally load a staged batch: dimensions first, then orders, then lines.

Each step reads only persisted tables and skips rows that are already loaded, so an interrupted
load can be resumed by rerunning it.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.operators.keys import Outcomes
from orderloom.plans.dimensions import merge_names
from orderloom.plans.facts import insert_lines, insert_orders
from orderloom.plans.placeholders import stage_placeholders
from orderloom.schema import (
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_TABLES,
    CUSTOMERS,
    ORDER_NO,
    PRODUCTS,
    STAGING_TABLES,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    Dimension,
)
from orderloom.session import run_concurrently
from orderloom.sources.export import conform_to_schema
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.star import denormalize_sales
from orderloom.warehouse.store import Tables, Warehouse, open_trial

logger = logging.getLogger(__name__)


class LoadStopped(Exception):
    """Raised when a load stops on request before writing the order lines."""


@dataclass(frozen=True)
class LoadResult:
    """The outcome of each staged key, by load step."""

    customers: Outcomes
    products: Outcomes
    orders: Outcomes
    lines: Outcomes

    @property
    def inserted_lines(self) -> DataFrame:
        """The lines inserted by this load, in the ``core_order_line`` schema."""
        return conform_to_schema(self.lines.inserted, CORE_ORDER_LINE)

    def summary(self) -> dict[str, object]:
        """Return the counts as a plain dict for printing or monitoring."""
        steps = ("customers", "products", "orders", "lines")
        staged_counts = {
            "staged_headers": self.orders.offered,
            "staged_lines": self.lines.offered,
        }
        return staged_counts | {
            step: dict(getattr(self, step).counts) for step in steps
        }


def apply_staged_batch(
    warehouse: Warehouse, stop_after_orders: bool = False
) -> LoadResult:
    """Load the staged batch into the core tables. The caller must log the run."""

    def load_dimension(dimension: Dimension) -> Outcomes:
        stage_placeholders(warehouse, dimension)
        return merge_names(warehouse, dimension)

    # Orders depend only on customers, so the product merge runs concurrently with both.
    (customers, orders), products = run_concurrently(
        warehouse.spark,
        lambda: (load_dimension(CUSTOMERS), insert_orders(warehouse)),
        lambda: load_dimension(PRODUCTS),
    )
    if stop_after_orders:
        raise LoadStopped("Stopped on request after the orders were written")
    lines = insert_lines(warehouse)
    result = LoadResult(customers, products, orders, lines)
    logger.info("Loaded into %s: %s", warehouse.location, result.summary())
    return result


def load_staged_batch(
    warehouse: Warehouse, stop_after_orders: bool = False
) -> LoadResult:
    """Load the staged batch into the core tables as one logged run.

    ``stop_after_orders`` defers the lines, by far the largest step, to the next run. The current
    run then raises ``LoadStopped`` and is logged as failed.
    """
    with logged_run(warehouse):
        return apply_staged_batch(warehouse, stop_after_orders)


def get_inserted_sales(warehouse: Warehouse, result: LoadResult) -> DataFrame:
    """Return the lines inserted by a load, with codes and names in place of surrogate keys."""
    return denormalize_sales(warehouse, result.inserted_lines).select(
        ORDER_NO,
        "line_no",
        "order_date",
        "currency",
        "buyer_code",
        "buyer_name",
        "supplier_code",
        "sku",
        "product_name",
        "quantity",
        "unit_price",
        "net_amount",
    )


def staged_batch_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the staged batch in a trial warehouse and return the inserted lines."""
    warehouse = open_trial(spark, location, *STAGING_TABLES, *CORE_TABLES)
    return get_inserted_sales(warehouse, load_staged_batch(warehouse))


def load_resume_after_stop(spark: SparkSession, location: str) -> DataFrame:
    """Simulate failure recovery: stop a load after the orders, resume it, and then rerun it.

    Returns each order referenced by the batch, with line counts before and after the three runs.
    """
    warehouse = open_trial(spark, location, *STAGING_TABLES, *CORE_TABLES)
    with suppress(LoadStopped):
        load_staged_batch(warehouse, stop_after_orders=True)
    for _ in range(2):
        load_staged_batch(warehouse)

    staged = warehouse.read(STG_ORDER_HEADER), warehouse.read(STG_ORDER_LINE)

    def compute_order_totals(tables: Tables, **measures: str) -> DataFrame:
        orders = get_orders_in_batch(
            tables.read(CORE_ORDER).select(ORDER_NO, "order_id"), *staged
        )
        lines = get_lines_for_orders(orders, tables.read(CORE_ORDER_LINE))
        return orders.join(
            lines.groupBy(ORDER_NO).agg(*aliased_columns(**measures)), ORDER_NO, "left"
        )

    before, after = run_concurrently(
        spark,
        lambda: compute_order_totals(warehouse.source, lines_before="count(*)"),
        lambda: compute_order_totals(
            warehouse, lines_after="count(*)", net_amount="sum(net_amount)"
        ),
    )
    comparison = after.drop("order_id").join(before, ORDER_NO, "left")
    return comparison.selectExpr(
        ORDER_NO,
        "order_id IS NULL AS is_new",
        "coalesce(lines_before, 0) AS lines_before",
        "coalesce(lines_after, 0) AS lines_after",
        "coalesce(net_amount, 0) AS net_amount",
    )
