"""Deduplication by key, using partial aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.functions.sql import aliased_columns, struct_of
from orderloom.operators.layout import coalesce_if_tiny


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key with its ``row_count``, setting ``is_conflict`` if its rows differ.

    Comparison is null-safe. For a conflicting key, the smallest version is returned.
    """
    version = struct_of(column for column in rows.columns if column not in key)
    aggregates = aliased_columns(
        smallest=f"min({version})", largest=f"max({version})", row_count="count(*)"
    )
    bounds = coalesce_if_tiny(rows).groupBy(*key).agg(*aggregates)
    return bounds.selectExpr(
        *key, "smallest.*", "smallest != largest AS is_conflict", "row_count"
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on the remaining columns."""
    tiebreakers = [column for column in rows.columns if column not in (*key, *order_by)]
    earliest = aliased_columns(earliest=f"min({struct_of([*order_by, *tiebreakers])})")
    return rows.groupBy(*key).agg(*earliest).select(*key, "earliest.*")
