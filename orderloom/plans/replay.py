"""Retry quarantined lines once their order or product has been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.keys import INSERTED, Outcomes
from orderloom.plans.dimensions import merge_names
from orderloom.plans.facts import classify_lines, insert_lines, insert_orders
from orderloom.schema import (
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CORE_TABLES,
    CUSTOMERS,
    ORDER_NO,
    PRODUCTS,
    STAGING_TABLES,
    STG_ORDER_LINE,
)
from orderloom.session import run_concurrently
from orderloom.warehouse.catalog import open_deployed
from orderloom.warehouse.history import get_lines_for_orders, get_orders_in_batch
from orderloom.warehouse.quarantine import (
    build_quarantine_entries,
    get_quarantine_table,
)
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.store import Warehouse, open_trial

QUARANTINED_LINES = get_quarantine_table(STG_ORDER_LINE)

_KEY = list(STG_ORDER_LINE.natural_key)
_IS_RETRYABLE = "reason IN ('unknown_order', 'unknown_sku')"


def replay_lines(warehouse: Warehouse) -> Outcomes:
    """Load quarantined lines whose references now resolve; keep the rest with their current reason.

    Lines are removed from quarantine only after they are written, and lines whose key is already
    loaded are simply removed. An interrupted replay therefore loses no data, and no line is loaded
    twice.
    """
    with logged_run(warehouse, "Replay complete"), warehouse.turn(QUARANTINED_LINES):
        quarantined = warehouse.read(QUARANTINED_LINES)
        retryable = quarantined.where(_IS_RETRYABLE)
        classified = classify_lines(
            retryable,
            warehouse.read(CORE_ORDER).select(ORDER_NO, "order_id"),
            warehouse.read(CORE_PRODUCT),
            warehouse.read(CORE_ORDER_LINE),
        )
        outcomes = warehouse.assign_ids(
            CORE_ORDER_LINE, classified, CORE_ORDER_LINE.natural_key
        )
        if outcomes.counts[INSERTED]:
            warehouse.append(CORE_ORDER_LINE, outcomes.inserted)
        if outcomes.counts:
            rejected = outcomes.rows.where(
                f"outcome NOT IN ('{INSERTED}', 'already_loaded')"
            )
            unresolved = retryable.drop("reason").join(
                rejected.selectExpr(*_KEY, "outcome AS reason"), _KEY
            )
            unresolved_entries = build_quarantine_entries(
                STG_ORDER_LINE, unresolved
            ).dropDuplicates(["entry_digest"])
            warehouse.replace(
                QUARANTINED_LINES,
                quarantined.where(f"NOT {_IS_RETRYABLE}").union(unresolved_entries),
            )
        return outcomes


def replay_quarantine(spark: SparkSession, warehouse_location: str) -> Outcomes:
    """Replay the quarantined lines of the warehouse at ``warehouse_location``."""
    return replay_lines(open_deployed(spark, warehouse_location))


def quarantine_replay(spark: SparkSession, location: str) -> DataFrame:
    """Load staged lines before their orders and products in a trial warehouse, then replay them.

    Returns each line that was quarantined, with its ``first_reason`` and final outcome.
    """
    warehouse = open_trial(spark, location, *STAGING_TABLES, *CORE_TABLES)
    insert_lines(warehouse)
    initial_quarantine = warehouse.read(QUARANTINED_LINES).withColumnRenamed(
        "reason", "first_reason"
    )
    run_concurrently(
        spark,
        lambda: (merge_names(warehouse, CUSTOMERS), insert_orders(warehouse)),
        lambda: merge_names(warehouse, PRODUCTS),
    )
    replay_lines(warehouse)

    unresolved = warehouse.read(QUARANTINED_LINES).select(*_KEY, "reason").distinct()
    orders = get_orders_in_batch(
        warehouse.read(CORE_ORDER).select(ORDER_NO, "order_id"), initial_quarantine
    )
    loaded_lines = get_lines_for_orders(orders, warehouse.read(CORE_ORDER_LINE))
    resolved = loaded_lines.join(unresolved, _KEY, "left_anti")
    return (
        initial_quarantine.join(unresolved, _KEY, "left")
        .join(resolved.select(*_KEY, "order_line_id", "net_amount"), _KEY, "left")
        .selectExpr(
            *STG_ORDER_LINE.columns,
            "first_reason",
            "coalesce(reason, 'loaded') AS outcome",
            "order_line_id",
            "net_amount",
        )
    )
