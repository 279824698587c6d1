"""Upsert changes into the customer and product dimensions, keeping surrogate keys stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import first_matching_case
from orderloom.operators.keys import INSERTED, Outcomes, mark_as_inserted
from orderloom.operators.versions import deduplicate_by_key
from orderloom.plans.inserts import quarantine_rejected
from orderloom.schema import CUSTOMERS, NOW, PRODUCTS, Dimension, Field, Table
from orderloom.warehouse.store import Warehouse, open_trial

_IS_CHANGED = f"outcome IN ('updated', '{INSERTED}')"
_REWRITE_THRESHOLD = 0.1
_MAX_UPDATES = 100


def plan_merge(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> Outcomes:
    """Join ``changes`` (one row per code) to the dimension and compute the merged rows.

    Columns present in ``changes`` are overwritten, including with null unless the column is
    required. Other columns keep their value, or take their default in a new row. A change with
    ``is_conflict`` set has no effect.
    """
    table = dimension.table
    change_columns = changes.columns
    current = warehouse.read(table).selectExpr(dimension.code, "struct(*) AS old")

    def build_merge_expr(field: Field) -> str:
        if field.name == "updated_at":
            return f"IF(old IS NULL, NULL, {NOW})"
        fallback = f"IF(old IS NULL, {field.default}, old.{field.name})"
        if field.name not in change_columns:
            return fallback
        return f"coalesce({field.name}, {fallback})" if field.required else field.name

    outcome = first_matching_case(
        conflict="is_conflict" if "is_conflict" in change_columns else "false",
        updated="old IS NOT NULL",
        inserted="true",
    )
    merged = changes.join(current, dimension.code, "left").selectExpr(
        *(f"{build_merge_expr(field)} AS {field.name}" for field in table.fields),
        *(column for column in change_columns if column not in table.columns),
        f"{outcome} AS outcome",
    )
    return warehouse.assign_ids(table, merged, table.natural_key)


def merge_changes(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> Outcomes:
    """Plan and write a merge while holding the dimension's table lock.

    Only changed rows are written, unless the merge updates many rows or many updates have
    accumulated. The table is then rewritten so that readers need not apply the updates on read.
    """
    table = dimension.table
    with warehouse.turn(table):
        outcomes = plan_merge(warehouse, dimension, changes)
        changed = outcomes.rows.where(_IS_CHANGED).select(table.columns)
        if outcomes.counts["updated"] and _needs_rewrite(warehouse, table, outcomes):
            unchanged = warehouse.read(table).join(changed, dimension.code, "left_anti")
            warehouse.replace(table, unchanged.unionByName(changed))
        elif outcomes.counts["updated"]:
            warehouse.update(table, changed)
        elif outcomes.counts[INSERTED]:
            warehouse.append(table, changed)
        return outcomes


def _needs_rewrite(warehouse: Warehouse, table: Table, outcomes: Outcomes) -> bool:
    """Return whether the updated rows or accumulated updates warrant a full table rewrite.

    IDs have few gaps, so the highest ID approximates the row count.
    """
    exceeds_threshold = outcomes.counts[
        "updated"
    ] > _REWRITE_THRESHOLD * warehouse.highest_id(table)
    return exceeds_threshold or warehouse.update_count(table) >= _MAX_UPDATES


def merge_names(warehouse: Warehouse, dimension: Dimension) -> Outcomes:
    """Merge the staged codes and names; quarantine codes staged with conflicting names."""
    staged = warehouse.read(dimension.staging)
    names = deduplicate_by_key(
        staged.select(dimension.code, dimension.name), [dimension.code]
    )
    outcomes = merge_changes(warehouse, dimension, names)
    quarantine_rejected(warehouse, outcomes, dimension.staging, staged)
    return outcomes


def insert_missing_members(
    warehouse: Warehouse, dimension: Dimension, candidates: DataFrame
) -> None:
    """Insert the code and name of each candidate (one per code) missing from the dimension."""
    table = dimension.table
    names = mark_as_inserted(candidates.select(dimension.code, dimension.name))
    with warehouse.turn(table):
        missing = names.join(warehouse.read(table), dimension.code, "left_anti")
        outcomes = warehouse.assign_ids(table, missing)
        if outcomes.counts[INSERTED]:
            warehouse.append(table, outcomes.rows)


def build_merge_report(
    warehouse: Warehouse,
    dimension: Dimension,
    outcomes: Outcomes,
    *counter_columns: str,
) -> DataFrame:
    """Return the stored dimension with each row's ``change_kind`` and the given merge counters."""
    changed = outcomes.rows.where(_IS_CHANGED).select(
        dimension.code, "outcome", *counter_columns
    )
    joined = warehouse.read(dimension.table).join(changed, dimension.code, "left")
    return joined.selectExpr(
        dimension.code,
        dimension.table.id_column,
        dimension.name,
        *dimension.attributes,
        "coalesce(outcome, 'kept') AS change_kind",
        *(f"coalesce({column}, 0) AS {column}" for column in counter_columns),
    )


def merge_customer_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers after the order load's merge, which sets names but not locations."""
    return _run_name_merge(spark, location, CUSTOMERS)


def merge_product_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the products after the order load's merge, which sets names, not units or prices."""
    return _run_name_merge(spark, location, PRODUCTS)


def _run_name_merge(
    spark: SparkSession, location: str, dimension: Dimension
) -> DataFrame:
    warehouse = open_trial(spark, location, dimension.staging, dimension.table)
    return build_merge_report(warehouse, dimension, merge_names(warehouse, dimension))
