"""Point-in-interval lookups using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.sql import aliased_columns
from orderloom.operators.layout import sieve
from orderloom.sources.scratch import materialize


def find_covering_interval(timestamps: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each covered ``moment`` with the maximum ``payload`` of the intervals containing it.

    ``intervals`` has ``payload`` and the inclusive timestamp bounds ``first`` and ``last``. Each
    interval is split into aligned blocks of 1, 2, 4, ... microseconds (dyadic decomposition), at
    most two per size, and each block keeps its maximum payload. A timestamp falls in one block of
    each size, so the cost per lookup is independent of how many intervals overlap.
    """
    ranges = intervals.where("first <= last").selectExpr(
        "payload", "unix_micros(first) AS low", "unix_micros(last) + 1 AS high"
    )
    levels = ranges.selectExpr(
        "*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level"
    )
    full_blocks = levels.selectExpr(
        "payload",
        "level",
        "-shiftright(-low, level) AS low",
        "shiftright(high, level) AS high",
    ).where("low < high")
    # Keep only the boundary blocks that are not covered by a block at the next level.
    boundary_expr = (
        "array(IF((low & 1) = 1, low, NULL), IF((high & 1) = 1, high - 1, NULL))"
    )
    blocks = materialize(
        full_blocks.selectExpr("payload", "level", f"explode({boundary_expr}) AS place")
        .where("place IS NOT NULL")
        .groupBy(*aliased_columns(block="struct(level, place)"))
        .agg(*aliased_columns(payload="max(payload)"))
    )
    max_level = blocks.selectExpr("coalesce(max(block.level), 0)").first()[0]
    block_expr = (
        "struct(level, shiftright(unix_micros(moment), level) AS place) AS block"
    )
    probes = (
        timestamps.select("moment")
        .distinct()
        .selectExpr("moment", f"explode(sequence(0, {max_level})) AS level")
        .selectExpr("moment", block_expr)
    )
    matches = sieve(probes, blocks, "block").join(blocks, "block")
    return matches.groupBy("moment").agg(*aliased_columns(payload="max(payload)"))
