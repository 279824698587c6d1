"""Approximate reports that use fixed-size sketches to avoid shuffling every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.schema import CORE_ORDER, CORE_ORDER_LINE, STG_ORDER_LINE, Field, Table
from orderloom.warehouse.star import order_values, sales_lines
from orderloom.warehouse.store import Warehouse, open_tables, open_trial

BUYER_SKETCHES = Table(
    "buyer_sketches",
    "reports",
    (
        Field("order_month", "date"),
        Field("line_count", "bigint"),
        Field("buyers", "binary"),
        Field("buyer_products", "binary"),
    ),
)

# 2 ** 14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The rank error of a quantile is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2000
# At this size the frequent-items sketch overestimates a count by at most 3.5 / 65536 of all rows.
_SKUS_TRACKED = 49_000
_MERGE_GROUPS = 64


def store_buyer_sketches(warehouse: Warehouse) -> None:
    """Store monthly HyperLogLog sketches of buyers and of buyer-product pairs."""
    sketch_aggs = aliased_columns(
        line_count="count(*)",
        buyers=f"hll_sketch_agg(buyer_id, {_REGISTER_BITS})",
        buyer_products=f"hll_sketch_agg(xxhash64(buyer_id, product_id), {_REGISTER_BITS})",
    )
    warehouse.replace(
        BUYER_SKETCHES, sales_lines(warehouse).groupBy("order_month").agg(*sketch_aggs)
    )


def active_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct-count estimates per month, per year and overall."""
    sketches_with_year = sketches.selectExpr(
        "*", "trunc(order_month, 'year') AS year_start"
    )
    estimates = sketches_with_year.rollup("year_start", "order_month").agg(
        *aliased_columns(
            grain="array('month', 'year', 'total')[bit_count(grouping_id())]",
            line_count="sum(line_count)",
            buyers="hll_sketch_estimate(hll_union_agg(buyers))",
            buyer_products="hll_sketch_estimate(hll_union_agg(buyer_products))",
        )
    )
    return estimates.selectExpr(
        "grain",
        "coalesce(order_month, year_start) AS period_start",
        "line_count",
        "buyers",
        "buyer_products",
    )


def approx_active_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers and buyer-product pairs per month, year and overall from sketches."""
    warehouse = open_trial(spark, location, CORE_ORDER, CORE_ORDER_LINE)
    store_buyer_sketches(warehouse)
    return active_buyers(warehouse.read(BUYER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order values, with a rank error of at most 0.05%."""
    quantiles_expr = (
        f"percentile_approx(net_amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        order_values(open_tables(spark, location))
        .groupBy("order_month")
        .agg(*aliased_columns(order_count="count(*)", found=quantiles_expr))
        .selectExpr(
            "order_month",
            "order_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_heavy_skus(spark: SparkSession, location: str) -> DataFrame:
    """Find the SKUs that appear on at least 0.1% of staged lines, in a single pass.

    Counts are never underestimated, and are overestimated by less than 0.006% of all lines. Partial
    sketches are merged in two stages, so that no single task receives them all.
    """
    lines = open_tables(spark, location).read(STG_ORDER_LINE)
    partial_sketches = (
        lines.selectExpr(
            "sku", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(sku, {_SKUS_TRACKED})",
                lines="count(*)",
            )
        )
    )
    merged_sketch = partial_sketches.groupBy(*aliased_columns(everything="true")).agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {_SKUS_TRACKED})",
            total_lines="sum(lines)",
        )
    )
    top_skus = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {_SKUS_TRACKED})) AS (sku, line_estimate)",
        "total_lines",
    )
    return top_skus.where("1000 * line_estimate >= total_lines")
