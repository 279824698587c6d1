"""Shared final step of insert-only loads: assign IDs, append new rows, quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from orderloom.operators.keys import INSERTED, Outcomes
from orderloom.operators.layout import coalesce_if_tiny
from orderloom.schema import Table
from orderloom.session import run_concurrently
from orderloom.warehouse.quarantine import quarantine
from orderloom.warehouse.store import Warehouse

# Staged rows whose key has any other outcome are quarantined.
_ACCEPTED_OUTCOMES = (INSERTED, "updated", "already_loaded")
# Broadcast up to this many rejected keys to avoid shuffling the staged rows.
_MAX_BROADCAST_KEYS = 500_000


def insert_classified(
    warehouse: Warehouse,
    target_table: Table,
    classified: DataFrame,
    staging_table: Table,
    staged: DataFrame,
    extra_keys: Sequence[str] = (),
) -> Outcomes:
    """Insert new rows and quarantine rejected ones, based on the ``outcome`` in ``classified``.

    ``extra_keys`` lists key columns in addition to the staging table's natural key.
    """
    outcomes = warehouse.assign_ids(target_table, classified, target_table.natural_key)

    def append_new_rows() -> None:
        if outcomes.counts[INSERTED]:
            warehouse.append(target_table, outcomes.inserted)

    run_concurrently(
        warehouse.spark,
        append_new_rows,
        lambda: quarantine_rejected(
            warehouse, outcomes, staging_table, staged, extra_keys
        ),
    )
    return outcomes


def quarantine_rejected(
    warehouse: Warehouse,
    outcomes: Outcomes,
    staging_table: Table,
    staged: DataFrame,
    extra_keys: Sequence[str] = (),
) -> None:
    """Quarantine the staged rows of all rejected keys, with the key's outcome as the reason."""
    reasons = [
        outcome for outcome in outcomes.counts if outcome not in _ACCEPTED_OUTCOMES
    ]
    if reasons:
        join_keys = [*extra_keys, *staging_table.natural_key]
        rejected = outcomes.rows.where(col("outcome").isin(reasons))
        rejected = rejected.selectExpr(*join_keys, "outcome AS reason")
        if sum(outcomes.counts[reason] for reason in reasons) <= _MAX_BROADCAST_KEYS:
            staged = coalesce_if_tiny(staged)
            rejected = broadcast(rejected)
        quarantine(
            warehouse, staging_table, staged.drop("reason").join(rejected, join_keys)
        )
