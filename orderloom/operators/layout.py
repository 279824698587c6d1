"""Performance helpers for partitioning, join pre-filtering and query plan control."""

from __future__ import annotations

from itertools import batched, chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from orderloom.functions.sql import aliased_columns, struct_of

TINY_BYTES = 2**20
SMALL_BYTES = 32 * 2**20
ROWS_PER_TASK = 2**20

_MAX_RANGES = 8
# The Bloom filter size, in 64-bit words, scales with shuffle partitions rather than data volume.
_BLOOM_WORDS_PER_PARTITION = 2**14
_MAX_BLOOM_WORDS = 2**22


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count of the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame, row_count: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(rows), ceil(row_count / ROWS_PER_TASK))


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a batch scan if it has too few splits to use the available cores."""
    if scan.isStreaming:
        return scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def with_columns_no_inline(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns whose expressions are not inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which repeats
    them for each reference. It never pushes a filter below the generator that defines its columns.
    """
    fields = struct_of(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array({fields}))")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows in a separate shuffle, for use after a potentially skewed join.

    A plain ``distinct`` reuses the join's partitioning, so Spark cannot split skewed partitions.
    """
    return (
        rows.selectExpr(f"{struct_of(rows.columns)} AS _row")
        .distinct()
        .select("_row.*")
    )


def sieve(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Pre-filter ``history`` with a Bloom filter of the keys in ``batch``, keeping all matches.

    An incremental load joins a batch to a much larger table. Filtering that table during the scan
    keeps most non-matching rows out of the join's shuffle. The bitmap size is capped, so a very
    large batch only raises the false positive rate. The key must have the same type on both sides.
    """
    return _probe_bloom_filter(history, batch, key).where("_hit != 0").drop("_hit")


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which is very large if unknown."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough that shuffling is cheaper than pre-filtering."""
    return _estimate_size_bytes(rows) <= SMALL_BYTES


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce inputs of up to 1 MiB to one partition, so grouping needs no shuffle or extra job."""
    return rows.coalesce(1) if _estimate_size_bytes(rows) <= TINY_BYTES else rows


def bloom_filter_if_large(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply ``sieve`` only if ``history`` is large enough to justify the two extra jobs."""
    return history if is_small(history) else sieve(history, batch, key)


def build_id_range_predicate(rows: DataFrame, column: str) -> str:
    """Build a file-skipping predicate of a few ranges that cover all ids in a column.

    Ids are collected in logarithmic buckets about 1% of their value wide, at most 4,033 in total.
    The ranges exclude the widest gaps, so a few outliers do not force a scan of all ids in between.
    """
    bucket = expr(f"floor(64 * log2(greatest({column}, 1)))")
    buckets = (
        rows.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    if not buckets:
        return "false"
    lows, highs = zip(*sorted((low, high) for _, low, high in buckets))
    gaps = sorted(zip(highs, lows[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = [lows[0], *chain.from_iterable(sorted(gaps)), highs[-1]]
    return " OR ".join(
        f"{column} BETWEEN {low}L AND {high}L" for low, high in batched(bounds, 2)
    )


def sieved_out(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``sieve`` drops, whose keys are guaranteed not to be in ``batch``."""
    return (
        _probe_bloom_filter(rows, batch, key)
        .where("coalesce(_hit, 0) = 0")
        .drop("_hit")
    )


def _probe_bloom_filter(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    word_count = _BLOOM_WORDS_PER_PARTITION * get_shuffle_partitions(rows)
    word_expr = f"pmod(xxhash64({key}), {min(word_count, _MAX_BLOOM_WORDS)}) AS _word"
    bit_mask = f"shiftleft(1L, pmod(hash({key}), 64))"
    bitmap = batch.groupBy(expr(word_expr)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    probed = rows.selectExpr("*", word_expr).join(broadcast(bitmap), "_word", "left")
    return probed.selectExpr(*rows.columns, f"_bits & {bit_mask} AS _hit")
