"""Load EDIFACT and CSV orders into a star schema, check it, and report on it."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderloom.flatfile.checks import CSV_RECORDS
from orderloom.jobs import jobs
from orderloom.plans.amendments import amend
from orderloom.plans.append_load import append_valid_rows, append_staged_batch
from orderloom.plans.backfill import backfill
from orderloom.plans.batch_load import load_staged_batch
from orderloom.plans.csv_load import STAGING_REPORT, load_csv_folder, stage_csv_files
from orderloom.plans.edi_load import load_edi_folder, parse_edi_folder
from orderloom.plans.replay import replay_quarantine
from orderloom.plans.upkeep import compact, merge_duplicate_customers, repair_references
from orderloom.plans.upserts import apply_calls, upsert_customer, upsert_product
from orderloom.quality.constraints import check_constraints
from orderloom.quality.inbox_ledger import check_inbox_folder
from orderloom.reports.stored import export_sales, refresh_monthly_sales
from orderloom.schema import (
    CORE_ORDER,
    CORE_ORDER_LINE,
    CUSTOMERS,
    EDI_FILES,
    PRODUCTS,
    RUN_LOG,
    STAGING_TABLES,
    UPSERT_CALLS,
)
from orderloom.session import build_session
from orderloom.sources.inbox import read_csv_folder, read_edi_folder
from orderloom.sources.scratch import materialize
from orderloom.streaming.alerts import start_run_alerts
from orderloom.streaming.inbox import (
    start_hourly_intake,
    start_resend_filter,
    start_sender_sessions,
)
from orderloom.streaming.master_data import start_master_upserts
from orderloom.streaming.orders import watch_edi_folder
from orderloom.streaming.runner import await_queries
from orderloom.streaming.sales import start_daily_supplier_sales
from orderloom.warehouse.catalog import (
    list_catalog_objects,
    open_deployed,
    seed_unwritten_tables,
)
from orderloom.warehouse.quarantine import quarantine_summary
from orderloom.warehouse.store import Warehouse, open_tables

_MAX_DISPLAY_ROWS = 50

# Each stream with the tables that it follows.
_STREAMS = {
    "master-upserts": (start_master_upserts, UPSERT_CALLS),
    "hourly-intake": (start_hourly_intake, EDI_FILES),
    "resend-filter": (start_resend_filter, EDI_FILES),
    "sender-sessions": (start_sender_sessions, EDI_FILES),
    "daily-supplier-sales": (start_daily_supplier_sales, CORE_ORDER, CORE_ORDER_LINE),
    "run-alerts": (start_run_alerts, RUN_LOG),
}


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_staged_files(warehouse: Warehouse) -> None:
    files = warehouse.read(STAGING_REPORT)
    _show(files.groupBy("csv_name").sum("rows_loaded"))
    _show(files.where("load_status = 'refused'").select("folder", "csv_name", "reason"))


def _run(spark: SparkSession, inbox: str, warehouse: str, strict: bool) -> None:
    """Load a folder of EDIFACT files and publish the sales views."""
    print(json.dumps(load_edi_folder(spark, inbox, warehouse, strict).summary()))


def _setup(spark: SparkSession, warehouse: str, take_over_from: str | None) -> None:
    """Create the missing tables and the views."""
    deployed = open_deployed(spark, warehouse)
    if take_over_from:
        seed_unwritten_tables(deployed, open_tables(spark, take_over_from))
    _show(list_catalog_objects(deployed))


def _parse(spark: SparkSession, inbox: str, output: str, strict: bool) -> None:
    """Turn a folder of EDIFACT files into the four staging CSV data sets."""
    print(json.dumps(parse_edi_folder(spark, inbox, output, strict)))


def _load_csv(spark: SparkSession, drops: str, warehouse: str) -> None:
    """Stage the CSV drops in and below a folder, and load them."""
    result = load_csv_folder(spark, drops, warehouse)
    _show_staged_files(Warehouse(spark, warehouse))
    print(json.dumps(result.summary()))


def _stage(spark: SparkSession, drops: str, warehouse: str) -> None:
    """Replace the staging tables' content by the CSV drops in and below a folder."""
    deployed = open_deployed(spark, warehouse)
    stage_csv_files(deployed, read_csv_folder(spark, drops))
    _show_staged_files(deployed)


def _load(spark: SparkSession, warehouse: str) -> None:
    """Load what the staging tables hold. This also resumes a load that stopped."""
    print(json.dumps(load_staged_batch(open_deployed(spark, warehouse)).summary()))


def _append(spark: SparkSession, warehouse: str) -> int:
    """Append each staging table whole or not at all. Exits with 1 if any is refused."""
    results = append_staged_batch(open_deployed(spark, warehouse))
    for result in results:
        print(
            result.target.name,
            f"{result.rows_appended} appended",
            *result.violations,
            sep="; ",
        )
    return int(any(result.violations for result in results))


def _first_fill(spark: SparkSession, warehouse: str) -> None:
    """Append the staged rows that fit, with all their columns, and quarantine the others."""
    append_valid_rows(open_deployed(spark, warehouse))


def _backfill(spark: SparkSession, inbox: str, warehouse: str) -> None:
    """Load a backlog of EDIFACT files as if each day's had been loaded on that day."""
    days = backfill(open_deployed(spark, warehouse), read_edi_folder(spark, inbox))
    _show(days.orderBy("run_day"))


def _watch(spark: SparkSession, inbox: str, warehouse: str, every: str | None) -> None:
    """Load the EDIFACT files that are new since the last call, once or at an interval."""
    watch_edi_folder(open_deployed(spark, warehouse), inbox, every)


def _stream(
    spark: SparkSession, name: str, source: str, warehouse: str, every: str | None
) -> None:
    """Keep a table current from the growing tables of an export or a warehouse."""
    start, *tables = _STREAMS[name]
    inputs = map(open_tables(spark, source).stream, tables)
    await_queries(start(open_deployed(spark, warehouse), *inputs, every))


def _upsert_customer(
    spark: SparkSession, warehouse: str, **customer: str | None
) -> None:
    """Create or overwrite one customer."""
    upsert_customer(open_deployed(spark, warehouse), **customer)


def _upsert_product(
    spark: SparkSession, warehouse: str, **product: str | Decimal | None
) -> None:
    """Create or overwrite one product."""
    upsert_product(open_deployed(spark, warehouse), **product)


def _apply_calls(spark: SparkSession, calls: str, warehouse: str) -> None:
    """Apply a Parquet table of upsert calls to both dimensions."""
    deployed = open_deployed(spark, warehouse)
    for dimension in (CUSTOMERS, PRODUCTS):
        apply_calls(
            deployed, dimension, spark.read.schema(UPSERT_CALLS.ddl).parquet(calls)
        )


def _replay(spark: SparkSession, warehouse: str) -> None:
    """Load the quarantined lines whose order and product have arrived since."""
    print(json.dumps(replay_quarantine(spark, warehouse).counts))


def _amend(spark: SparkSession, warehouse: str) -> None:
    """Correct loaded orders and lines with the differing values that are staged."""
    _show(amend(open_deployed(spark, warehouse)).groupBy("outcome").count())


def _repair(spark: SparkSession, warehouse: str) -> None:
    """Quarantine the orders and lines whose ids point to nothing, and clear unknown suppliers."""
    repairs = repair_references(open_deployed(spark, warehouse))
    _show(
        repairs.groupBy("table_name", "reason").agg(
            {"*": "count", "sales_removed": "sum"}
        )
    )


def _consolidate(spark: SparkSession, warehouse: str) -> None:
    """Merge the customers that are one firm, and move their orders to the one that stays."""
    _show(merge_duplicate_customers(open_deployed(spark, warehouse)))


def _compact(spark: SparkSession, warehouse: str) -> None:
    """Write the core tables anew, so that readers need not list many parts or apply updates."""
    compact(open_deployed(spark, warehouse))


def _ledger(spark: SparkSession, inbox: str, warehouse: str) -> int:
    """Account for every file of a folder. Exits with 1 if an order or a line is missing."""
    ledger = check_inbox_folder(spark, inbox, warehouse)
    _show(ledger.groupBy("outcome").agg({"*": "count", "missing_amount": "sum"}))
    return int(
        not ledger.where("outcome IN ('order_missing', 'lines_missing')").isEmpty()
    )


def _check(spark: SparkSession, warehouse: str) -> int:
    """Check the declared constraints and sum up the quarantine. Exits with 1 on a violation."""
    deployed = open_deployed(spark, warehouse)
    checks = materialize(check_constraints(deployed))
    _show(checks)
    refusable = (
        EDI_FILES,
        CSV_RECORDS,
        UPSERT_CALLS,
        *STAGING_TABLES,
        CORE_ORDER,
        CORE_ORDER_LINE,
    )
    _show(quarantine_summary(deployed, refusable))
    return int(not checks.where("violations > 0").isEmpty())


def _export(
    spark: SparkSession, warehouse: str, output: str, months: list[date] | None
) -> None:
    """Write the star as one wide table with a subfolder per month."""
    export_sales(open_tables(spark, warehouse), output, months)


def _refresh(spark: SparkSession, warehouse: str, months: list[date] | None) -> None:
    """Recompute the stored summary of sales per month and product."""
    refresh_monthly_sales(open_deployed(spark, warehouse), months)


def _report(spark: SparkSession, name: str, location: str, output: str | None) -> None:
    """Run a report, or a trial of a load, on a warehouse or on a folder of exported tables."""
    result = jobs()[name](spark, location)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[..., int | None], *positionals: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.strip("_").replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for positional in positionals:
            added.add_argument(positional)
        return added

    for parsing in (
        command(_run, "inbox", "warehouse"),
        command(_parse, "inbox", "output"),
    ):
        parsing.add_argument(
            "--strict", action="store_true", help="fail on an unreadable value"
        )
    command(_setup, "warehouse").add_argument("--take-over-from", metavar="LOCATION")
    command(_load_csv, "drops", "warehouse")
    command(_stage, "drops", "warehouse")
    command(_load, "warehouse")
    command(_append, "warehouse")
    command(_first_fill, "warehouse")
    command(_backfill, "inbox", "warehouse")

    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("source")
    stream.add_argument("warehouse")
    for streaming in (command(_watch, "inbox", "warehouse"), stream):
        streaming.add_argument(
            "--every", help="keep running, at an interval such as '1 minute'"
        )

    customer = command(_upsert_customer, "warehouse", "code", "name")
    customer.add_argument("--city")
    customer.add_argument("--country")
    product = command(_upsert_product, "warehouse", "sku", "name")
    product.add_argument("--uom", default="EA")
    product.add_argument("--keep-uom", dest="uom", action="store_const", const=None)
    product.add_argument("--list-price", type=Decimal)
    command(_apply_calls, "calls", "warehouse")

    for upkeep in (_replay, _amend, _repair, _consolidate, _compact, _check):
        command(upkeep, "warehouse")
    command(_ledger, "inbox", "warehouse")
    for monthly in (
        command(_export, "warehouse", "output"),
        command(_refresh, "warehouse"),
    ):
        monthly.add_argument("--months", nargs="+", type=_month, metavar="YYYY-MM")
    report = command(_report)
    report.add_argument("name", choices=jobs(), metavar="name")
    report.add_argument("location")
    report.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    report.epilog = "\n".join(
        f"{name:30}{job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs().items())
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(_build_parser().parse_args(arguments))
    action = options.pop("action")
    return action(SparkSession.getActiveSession() or build_session(), **options) or 0
