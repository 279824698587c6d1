"""Backfill EDI files in a single pass, with the same result as one load per day."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.edi.orders import filter_accepted
from orderloom.functions.sql import NET_AMOUNT, aliased_columns, utc_day
from orderloom.operators.keys import INSERTED
from orderloom.plans.dimensions import insert_missing_members
from orderloom.plans.edi_load import (
    parse_and_materialize,
    quarantine_invalid,
    build_staging_rows,
)
from orderloom.plans.facts import classify_headers, classify_lines
from orderloom.plans.inserts import insert_classified
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CORE_TABLES,
    CUSTOMERS,
    EDI_FILES,
    ORDER_NO,
    PRODUCTS,
    STG_CUSTOMER,
    STG_ORDER_HEADER,
    STG_ORDER_LINE,
    STG_PRODUCT,
    Field,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.warehouse.runs import log_milestones, logged_run
from orderloom.warehouse.store import Warehouse, open_trial

# Store run_day with backfilled orders. Otherwise, a repeated or resumed backfill would treat them
# as pre-existing orders and accept lines that arrived before them.
_DATED_ORDER = CORE_ORDER.extended(Field("run_day", "date"))
_PER_DAY = ["run_day"]


def backfill(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load the files as if each UTC day of ``received_at`` had been loaded sequentially.

    Conflicts are detected only within a day; across days, the earliest version is kept. A line is
    inserted if its order was loaded on or before the line's day, and quarantined otherwise. Logs
    each day as a run and returns the daily totals.
    """
    with logged_run(warehouse):
        parsed = parse_and_materialize(
            files.selectExpr("*", f"{utc_day('received_at')} AS run_day")
        )
        staging_rows = build_staging_rows(parsed, *_PER_DAY)
        run_concurrently(
            warehouse.spark,
            lambda: insert_missing_members(
                warehouse, CUSTOMERS, filter_accepted(staging_rows[STG_CUSTOMER])
            ),
            lambda: insert_missing_members(
                warehouse, PRODUCTS, filter_accepted(staging_rows[STG_PRODUCT])
            ),
            lambda: quarantine_invalid(warehouse, parsed, staging_rows),
        )
        orders = _insert_orders(
            warehouse, filter_accepted(staging_rows[STG_ORDER_HEADER])
        )
        lines = _insert_lines(warehouse, filter_accepted(staging_rows[STG_ORDER_LINE]))
        daily_totals = materialize(_compute_daily_totals(parsed, orders, lines))
        message = """format_string('Backfilled %s: %d orders, %d lines, %d files rejected',
            string(run_day), orders_inserted, lines_inserted, rejected_files)"""
        milestones = daily_totals.select(
            *aliased_columns(status="'SUCCESS'", message=message)
        )
        log_milestones(warehouse, milestones)
        return daily_totals


def _keep_earliest_insert(classified: DataFrame, staging_table: Table) -> DataFrame:
    """Keep the earliest insert per key and mark later ones as ``already_loaded``.

    Each key has at most one insertable version per day.
    """
    window_spec = f"PARTITION BY {', '.join(staging_table.natural_key)}"
    first_day = f"min(IF(outcome = '{INSERTED}', run_day, NULL)) OVER ({window_spec})"
    is_later_insert = f"outcome = '{INSERTED}' AND run_day > {first_day}"
    return classified.withColumn(
        "outcome", expr(f"IF({is_later_insert}, 'already_loaded', outcome)")
    )


def _insert_orders(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    customers = warehouse.read(CORE_CUSTOMER)
    orders = warehouse.read(CORE_ORDER)
    headers = classify_headers(staged, customers, orders, _PER_DAY)
    headers = _keep_earliest_insert(headers, STG_ORDER_HEADER)
    return insert_classified(
        warehouse, _DATED_ORDER, headers, STG_ORDER_HEADER, staged, _PER_DAY
    ).inserted


def _insert_lines(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    orders = warehouse.read(_DATED_ORDER).selectExpr(
        ORDER_NO, "order_id", "run_day AS order_day"
    )
    products = warehouse.read(CORE_PRODUCT)
    loaded_lines = warehouse.read(CORE_ORDER_LINE)
    arrived_before_order = f"outcome = '{INSERTED}' AND run_day < order_day"
    lines = classify_lines(staged, orders, products, loaded_lines, _PER_DAY).withColumn(
        "outcome", expr(f"IF({arrived_before_order}, 'unknown_order', outcome)")
    )
    lines = _keep_earliest_insert(lines, STG_ORDER_LINE)
    return insert_classified(
        warehouse, CORE_ORDER_LINE, lines, STG_ORDER_LINE, staged, _PER_DAY
    ).inserted


def _compute_daily_totals(
    parsed: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    events = [
        parsed.selectExpr("run_day", "'file' AS kind", "reason"),
        orders.selectExpr("run_day", "'order' AS kind"),
        lines.selectExpr(
            "run_day",
            "'line' AS kind",
            "NOT order_day <=> run_day AS is_late",
            f"{NET_AMOUNT} AS net_amount",
        ),
    ]
    all_events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), events
    )
    return all_events.groupBy("run_day").agg(
        *aliased_columns(
            file_count="count_if(kind = 'file')",
            rejected_files="count(reason)",
            orders_inserted="count_if(kind = 'order')",
            lines_inserted="count_if(kind = 'line')",
            late_lines="count_if(is_late)",
            net_amount="coalesce(sum(net_amount), 0)",
        )
    )


def edi_backfill_runs(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the inbox on top of the core tables in a trial warehouse; return daily totals."""
    warehouse = open_trial(spark, location, *CORE_TABLES)
    return backfill(warehouse, warehouse.source.read(EDI_FILES))
