"""Market basket analysis and buyer similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.baskets import Baskets
from orderloom.operators.similarity import find_similar_sets
from orderloom.schema import CORE_ORDER_LINE
from orderloom.warehouse.star import sales_lines
from orderloom.warehouse.store import open_tables


def _build_order_baskets(
    spark: SparkSession, location: str, min_orders: int
) -> Baskets:
    lines = open_tables(spark, location).read(CORE_ORDER_LINE)
    return Baskets(
        lines.selectExpr("order_id AS basket", "product_id AS item"), min_orders
    )


def products_bought_together(
    spark: SparkSession, location: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs often ordered together, with confidence and lift, for cross-selling."""
    baskets = _build_order_baskets(spark, location, min_orders)
    return baskets.frequent_pairs().selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "together / baskets_a AS confidence_ab",
        "together / baskets_b AS confidence_ba",
        f"double(together) * {baskets.basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, location: str, min_orders: int = 20
) -> DataFrame:
    """Find frequent itemsets of three or more products as candidates for bundles."""
    baskets = _build_order_baskets(spark, location, min_orders)
    return baskets.frequent_sets().selectExpr(
        "array_join(CAST(sort_array(items) AS ARRAY<STRING>), ',') AS product_ids",
        "size(items) AS set_size",
        "together AS order_count",
        f"try_divide(together, {baskets.basket_count}) AS support",
    )


def approx_similar_buyers(
    spark: SparkSession,
    location: str,
    min_jaccard: Fraction = Fraction(1, 2),
    min_products: int = 10,
) -> DataFrame:
    """Find buyer pairs whose purchased product sets have high Jaccard similarity.

    Callers can tolerate a few missed pairs, but the filters used here produce no false negatives.
    """
    purchases = sales_lines(open_tables(spark, location))
    buyer_products = purchases.selectExpr("buyer_id AS owner", "product_id AS item")
    return find_similar_sets(buyer_products, min_jaccard, min_products).toDF(
        "buyer_a", "buyer_b", "shared_products", "jaccard"
    )
