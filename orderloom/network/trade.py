"""Graph analytics on the trade network, where each order links a buyer to a supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.operators.graph import (
    connected_components,
    compute_in_degrees,
    shortest_distances,
    page_rank,
)
from orderloom.schema import CORE_CUSTOMER, CORE_ORDER
from orderloom.sources.scratch import materialize
from orderloom.warehouse.store import Tables, open_tables


def build_trade_edges(tables: Tables) -> DataFrame:
    """Build buyer-to-supplier edges between distinct known customers, weighted by order count."""
    edges = (
        tables.read(CORE_ORDER)
        .where("buyer_id != supplier_id")
        .groupBy(*aliased_columns(source="buyer_id", target="supplier_id"))
        .agg(*aliased_columns(weight="count(*)"))
    )
    customers = tables.read(CORE_CUSTOMER).select("customer_id")
    for endpoint in ("source", "target"):
        edges = edges.join(customers.toDF(endpoint), endpoint, "left_semi")
    return edges


def trading_network_components(spark: SparkSession, location: str) -> DataFrame:
    """Assign each customer to a connected component of the trade network."""
    tables = open_tables(spark, location)
    components = connected_components(build_trade_edges(tables)).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        tables.read(CORE_CUSTOMER)
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS network_id",
            "coalesce(size, 1) AS network_size",
        )
    )


def supplier_importance(
    spark: SparkSession, location: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score customers by weighted PageRank over the buyer-to-supplier edges."""
    edges = materialize(build_trade_edges(open_tables(spark, location)))
    return page_rank(edges, iterations, damping).selectExpr(
        "node AS customer_id", "rank AS importance", "in_degree AS direct_buyers"
    )


def supply_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Return each trading customer's distance from the nearest end buyer (in-degree 0, tier 0)."""
    edges = materialize(build_trade_edges(open_tables(spark, location)))
    customers = compute_in_degrees(edges)
    tiers = shortest_distances(edges, customers.where("in_degree = 0"))
    return customers.join(tiers, "node", "left").selectExpr(
        "node AS customer_id", "distance AS tier", "origin AS nearest_end_buyer"
    )
