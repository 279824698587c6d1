"""Look up the existing orders and lines for a batch without shuffling the full history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from orderloom.operators.layout import (
    build_id_range_predicate,
    is_small,
    sieve,
    bloom_filter_if_large,
    coalesce_if_tiny,
)
from orderloom.schema import ORDER_NO
from orderloom.sources.scratch import materialize_table


def get_orders_in_batch(orders: DataFrame, *batch_dfs: DataFrame) -> DataFrame:
    """Return the existing orders whose numbers appear in the batch, materialized for reuse."""
    order_numbers = reduce(DataFrame.union, (df.select(ORDER_NO) for df in batch_dfs))
    order_numbers = coalesce_if_tiny(order_numbers).distinct()
    candidates = bloom_filter_if_large(orders, order_numbers, ORDER_NO)
    # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle all orders.
    return materialize_table(
        candidates.join(order_numbers, ORDER_NO).select(orders.columns)
    )


def prune_lines_by_order_range(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Prefilter lines to those of the given orders, allowing a few false positives.

    Lines are stored sorted by order id, and ids increase with each load, so filtering on a few id
    ranges lets the scan skip most files using their min/max statistics.
    """
    return sieve(
        lines.where(build_id_range_predicate(orders, "order_id")), orders, "order_id"
    )


def get_lines_for_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the existing lines of the given orders, joined with the order columns."""
    return (
        lines if is_small(lines) else prune_lines_by_order_range(orders, lines)
    ).join(orders, "order_id")
