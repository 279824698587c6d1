"""Gapless surrogate key generation without moving all rows to a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from orderloom.operators.layout import coalesce_if_tiny
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize_table

INSERTED = "inserted"

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition id above.
_PARTITION_ID_SQL = "CAST(shiftright(_position, 33) AS INT)"
_ROW_IN_PARTITION_SQL = f"(_position & {2**33 - 1})"


class Outcomes(NamedTuple):
    """Materialized rows with an ``outcome`` column, and the row count per outcome.

    ``offered`` is the input row count: the sum of ``row_count`` if present, else the number of rows.
    """

    rows: DataFrame
    counts: Counter[str]
    offered: int

    @property
    def inserted(self) -> DataFrame:
        return self.rows.where(f"outcome = '{INSERTED}'")


def number_inserts(
    rows: DataFrame,
    id_column: str,
    highest_id: Callable[[], int],
    order_by: Sequence[str] = (),
) -> Outcomes:
    """Assign consecutive ids after ``highest_id()`` to rows whose ``outcome`` is ``inserted``.

    Other rows keep their existing id, if any. Ids increase by partition, then by ``order_by``.
    Positions are materialized before counting so that task retries cannot change them, and only
    counts per partition and outcome are collected to the driver.
    """
    is_insert = f"outcome = '{INSERTED}'"
    # Spark sorts much faster when the leading sort key has high cardinality.
    sort_keys = [
        expr(f"IF({is_insert}, {column}, NULL)").asc_nulls_last() for column in order_by
    ]
    inserts_first = rows.sortWithinPartitions(*sort_keys, expr(f"NOT {is_insert}"))
    positioned = inserts_first.withColumn("_position", monotonically_increasing_id())
    materialize_rows = partial(materialize_table, positioned)
    materialized, max_id = run_concurrently(
        rows.sparkSession, materialize_rows, highest_id
    )

    outcome_counts = Counter()
    insert_counts = Counter()
    input_count = 0
    row_count_expr = "row_count" if "row_count" in rows.columns else "1 AS row_count"
    outcomes = coalesce_if_tiny(
        materialized.selectExpr(
            f"{_PARTITION_ID_SQL} AS partition", "outcome", row_count_expr
        )
    )
    partition_stats = outcomes.groupBy("partition", "outcome").agg(
        count("*"), F.sum("row_count")
    )
    for partition, outcome, size, row_count in partition_stats.collect():
        outcome_counts[outcome] += size
        input_count += row_count
        if outcome == INSERTED:
            insert_counts[partition] = size
    sizes = (
        insert_counts[partition] for partition in range(max(insert_counts, default=0))
    )
    start_ids = ", ".join(
        f"{start_id}L" for start_id in accumulate(sizes, initial=max_id + 1)
    )

    new_id = f"get(array({start_ids}), {_PARTITION_ID_SQL}) + {_ROW_IN_PARTITION_SQL}"
    existing_id = id_column if id_column in rows.columns else "NULL"
    with_ids = materialized.withColumn(
        id_column, expr(f"IF({is_insert}, {new_id}, {existing_id})")
    )
    return Outcomes(with_ids.drop("_position"), outcome_counts, input_count)


def mark_as_inserted(rows: DataFrame) -> DataFrame:
    """Add an ``outcome`` column set to ``inserted``."""
    return rows.selectExpr("*", f"'{INSERTED}' AS outcome")
