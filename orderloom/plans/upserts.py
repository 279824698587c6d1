"""Upsert calls: requests to insert or update one customer or product, applied in bulk."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import first_matching_case, aliased_columns
from orderloom.operators.keys import Outcomes
from orderloom.plans.dimensions import build_merge_report, merge_changes
from orderloom.schema import CUSTOMERS, PRODUCTS, UPSERT_CALLS, Dimension
from orderloom.session import single_row
from orderloom.sources.export import conform_to_schema
from orderloom.warehouse.runs import UPSERT_COMPLETE, logged_together
from orderloom.warehouse.store import Warehouse, open_trial

CALL_REJECTION_REASON = first_matching_case(
    missing_entity_code="entity_code IS NULL", missing_entity_name="entity_name IS NULL"
)


def compute_net_changes(calls: DataFrame) -> DataFrame:
    """Reduce valid calls to one net change per entity and code.

    The latest call by ``called_at`` and ``call_id`` wins, except that ``uom`` takes the latest
    non-null value. The aggregation is independent of arrival order and supports streaming.
    """
    valid_calls = calls.where(f"{CALL_REJECTION_REASON} IS NULL")
    latest = valid_calls.groupBy("entity", "entity_code").agg(
        *aliased_columns(
            last_call="max(struct(called_at, call_id, entity_name, city, country, list_price))",
            uom="max(IF(uom IS NULL, NULL, struct(called_at, call_id, uom))).uom",
            calls_applied="count(*)",
        )
    )
    return latest.select("entity", "entity_code", "last_call.*", "uom", "calls_applied")


def apply_changes(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> Outcomes:
    """Filter the output of ``compute_net_changes`` to one dimension and merge it."""
    dimension_changes = changes.where(f"entity = '{dimension.entity}'").selectExpr(
        f"entity_code AS {dimension.code}",
        f"entity_name AS {dimension.name}",
        *dimension.attributes,
        "calls_applied",
    )
    return merge_changes(warehouse, dimension, dimension_changes)


def log_calls(warehouse: Warehouse, calls: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that logs each distinct call as a separate run on entry and exit."""
    when_clauses = " ".join(
        f"WHEN '{entity}' THEN '{text}'" for entity, text in UPSERT_COMPLETE.items()
    )
    rejection_message = (
        f"concat('Call ', call_id, ' refused: ', {CALL_REJECTION_REASON})"
    )
    result_columns = aliased_columns(
        status=f"IF({CALL_REJECTION_REASON} IS NULL, 'SUCCESS', 'FAILED')",
        message=f"coalesce({rejection_message}, CASE entity {when_clauses} END)",
    )
    return logged_together(
        warehouse, calls.select(UPSERT_CALLS.columns).distinct().select(result_columns)
    )


def apply_calls(
    warehouse: Warehouse, dimension: Dimension, calls: DataFrame
) -> Outcomes:
    """Apply one dimension's upsert calls and log each as a separate run.

    Redelivered calls are deduplicated. A call with no code or name fails without affecting others.
    """
    dimension_calls = calls.where(f"entity = '{dimension.entity}'")
    with log_calls(warehouse, dimension_calls):
        return apply_changes(
            warehouse, dimension, compute_net_changes(dimension_calls.distinct())
        )


def upsert_customer(
    warehouse: Warehouse,
    code: str,
    name: str,
    city: str | None = None,
    country: str | None = None,
) -> None:
    """Insert or overwrite one customer."""
    _upsert_one(warehouse, CUSTOMERS, code, name, city=city, country=country)


def upsert_product(
    warehouse: Warehouse,
    sku: str,
    name: str,
    uom: str | None = "EA",
    list_price: Decimal | None = None,
) -> None:
    """Insert or overwrite one product. An explicit ``uom=None`` preserves the existing unit."""
    _upsert_one(warehouse, PRODUCTS, sku, name, uom=uom, list_price=list_price)


def _upsert_one(
    warehouse: Warehouse,
    dimension: Dimension,
    code: str,
    name: str,
    **attributes: object,
) -> None:
    values = {
        "entity": dimension.entity,
        "entity_code": code,
        "entity_name": name,
    } | attributes
    call = single_row(warehouse.spark, call_id=0, called_at=datetime.now(UTC), **values)
    if not apply_calls(
        warehouse, dimension, conform_to_schema(call, UPSERT_CALLS)
    ).counts:
        raise ValueError(f"A {dimension.entity} needs a code and a name")


def upsert_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers after all upsert calls, which overwrite name, city and country."""
    return _run_trial_upserts(spark, location, CUSTOMERS)


def upsert_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the products after all upsert calls. A null price overwrites; a null unit does not."""
    return _run_trial_upserts(spark, location, PRODUCTS)


def _run_trial_upserts(
    spark: SparkSession, location: str, dimension: Dimension
) -> DataFrame:
    warehouse = open_trial(spark, location, dimension.table)
    outcomes = apply_calls(warehouse, dimension, warehouse.source.read(UPSERT_CALLS))
    return build_merge_report(warehouse, dimension, outcomes, "calls_applied")
