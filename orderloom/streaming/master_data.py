"""Update the dimensions from a stream of upsert calls that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.sql import aliased_columns
from orderloom.plans.upserts import (
    CALL_REJECTION_REASON,
    apply_changes,
    log_calls,
    compute_net_changes,
)
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_PRODUCT,
    CUSTOMERS,
    PRODUCTS,
    UPSERT_CALLS,
    Field,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.streaming.runner import (
    start_stream,
    union_totals_and_rows,
    await_queries,
)
from orderloom.warehouse.quarantine import quarantine
from orderloom.warehouse.store import Tables, Warehouse, open_trial

APPLIED_CALLS = Table(
    "applied_calls",
    "log",
    (
        Field("entity", "string"),
        Field("entity_code", "string"),
        Field("called_at", "timestamp"),
        Field("call_id", "bigint"),
    ),
)


def start_master_upserts(
    warehouse: Warehouse, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log every call as a run, merge the valid calls and quarantine the invalid ones.

    Spark keeps the net change per entity code as state and emits it on each call for that code, so
    an out-of-order call merges the same values again and replaying a batch is safe.
    """
    calls = calls.where(f"entity IN ('{CUSTOMERS.entity}', '{PRODUCTS.entity}')")

    def merge_batch(batch: DataFrame, _batch_label: str) -> None:
        changes = batch.where("is_total")
        incoming_calls = batch.where("NOT is_total")
        calls_with_reason = incoming_calls.selectExpr(
            "*", f"{CALL_REJECTION_REASON} AS reason"
        )
        with log_calls(warehouse, incoming_calls):
            run_concurrently(
                warehouse.spark,
                lambda: apply_changes(warehouse, CUSTOMERS, changes),
                lambda: apply_changes(warehouse, PRODUCTS, changes),
                lambda: quarantine(warehouse, UPSERT_CALLS, calls_with_reason),
            )
            warehouse.append(APPLIED_CALLS, changes)

    updates = union_totals_and_rows(compute_net_changes(calls), calls)
    return start_stream(warehouse, "master_upserts", updates, merge_batch, every)


def get_upserted_master_data(warehouse: Warehouse, baseline: Tables) -> DataFrame:
    """Return the upserted dimension rows with their last call id and an ``is_new`` flag."""
    last_calls = (
        warehouse.read(APPLIED_CALLS)
        .groupBy("entity", "entity_code")
        .agg(*aliased_columns(last_call_id="max(struct(called_at, call_id)).call_id"))
    )
    entity_dfs = []
    for dimension in (CUSTOMERS, PRODUCTS):
        id_column = dimension.table.id_column
        existing_ids = baseline.read(dimension.table).selectExpr(
            id_column, "false AS is_new"
        )
        rows = warehouse.read(dimension.table).join(existing_ids, id_column, "left")
        entity_dfs.append(
            rows.selectExpr(
                f"'{dimension.entity}' AS entity",
                f"{dimension.code} AS entity_code",
                f"{dimension.name} AS entity_name",
                *dimension.attributes,
                "coalesce(is_new, true) AS is_new",
            )
        )
    master_data = DataFrame.unionByName(*entity_dfs, allowMissingColumns=True)
    return master_data.join(last_calls, ["entity", "entity_code"]).select(
        *(column for column in master_data.columns if column != "is_new"),
        "last_call_id",
        "is_new",
    )


def stream_master_upserts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the upsert calls into a trial warehouse and return the upserted dimension rows."""
    warehouse = open_trial(spark, location, CORE_CUSTOMER, CORE_PRODUCT)
    await_queries(
        start_master_upserts(warehouse, warehouse.source.stream(UPSERT_CALLS))
    )
    return get_upserted_master_data(warehouse, warehouse.source)
