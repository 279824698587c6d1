"""Product sales over time.

Lines are aggregated by day or month before window functions are applied, so window partition size
is bounded by the date range even for a product that appears on most orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns, ratio
from orderloom.schema import CORE_PRODUCT
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import sales_lines
from orderloom.warehouse.store import Tables, open_tables

_TRAILING_DAYS = 28


def _monthly_sales(tables: Tables) -> DataFrame:
    return (
        sales_lines(tables)
        .groupBy("product_id", "order_month")
        .agg(
            *aliased_columns(
                quantity="CAST(sum(quantity) AS DECIMAL(38,4))",
                net_amount="sum(net_amount)",
            )
        )
    )


def top_products_per_month(
    spark: SparkSession, location: str, top: int = 10
) -> DataFrame:
    """Return each month's top products by net amount, with their share of the monthly total."""
    tables = open_tables(spark, location)
    sales = materialize(_monthly_sales(tables))
    monthly_totals = sales.groupBy("order_month").agg(
        *aliased_columns(month_net="sum(net_amount)")
    )
    # Spark also applies the row_number() limit within each task before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY order_month ORDER BY net_amount DESC, product_id)"
    return (
        sales.selectExpr("*", f"{rank_expr} AS sales_rank")
        .where(f"sales_rank <= {top}")
        .join(monthly_totals, "order_month")
        .join(tables.read(CORE_PRODUCT), "product_id", "left")
        .selectExpr(
            "order_month",
            "sales_rank",
            "product_id",
            "sku",
            "product_name",
            "quantity",
            "net_amount",
            f"{ratio('net_amount', 'month_net')} AS net_share",
        )
    )


def product_sales_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly net sales per product, with prior-month, prior-year and year-to-date values."""

    def lagged_net_expr(months: int) -> str:
        return f"""coalesce(sum(net_amount) OVER (
            PARTITION BY product_id ORDER BY month_no
            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING), 0)"""

    ytd_window = "PARTITION BY product_id, year(order_month) ORDER BY order_month"
    yoy_growth_expr = ratio("net_amount - previous_year_net", "previous_year_net")
    return (
        _monthly_sales(open_tables(spark, location))
        .selectExpr("*", "12 * year(order_month) + month(order_month) AS month_no")
        .selectExpr(
            "product_id",
            "order_month",
            "net_amount",
            f"{lagged_net_expr(1)} AS previous_month_net",
            f"{lagged_net_expr(12)} AS previous_year_net",
            f"sum(net_amount) OVER ({ytd_window}) AS year_to_date_net",
        )
        .selectExpr(
            "*", f"IF(previous_year_net > 0, {yoy_growth_expr}, NULL) AS year_growth"
        )
    )


def trailing_product_demand(spark: SparkSession, location: str) -> DataFrame:
    """Return daily quantity per product, with rolling 28-day quantity and distinct buyer count.

    Uses a running count instead of collecting sets of buyers. Each purchase increments the count,
    then decrements it after 28 days or at the buyer's next purchase, whichever comes first.
    """
    next_purchase_expr = (
        "lead(day) OVER (PARTITION BY product_id, buyer_id ORDER BY day)"
    )
    daily_totals = (
        sales_lines(open_tables(spark, location))
        .groupBy(
            "product_id", "buyer_id", *aliased_columns(day="unix_date(order_date)")
        )
        .agg(*aliased_columns(bought="sum(quantity)"))
        .selectExpr(
            "*", f"least(day + {_TRAILING_DAYS}, {next_purchase_expr}) AS until"
        )
        .selectExpr(
            "product_id",
            "stack(2, day, 1, bought, until, -1, NULL) AS (day, step, sold)",
        )
        .groupBy("product_id", "day")
        .agg(*aliased_columns(step="sum(step)", quantity="sum(sold)"))
    )
    product_window = "PARTITION BY product_id ORDER BY day"
    return daily_totals.selectExpr(
        "product_id",
        "date_from_unix_date(day) AS order_date",
        "quantity",
        f"sum(quantity) OVER ({product_window} RANGE {_TRAILING_DAYS - 1} PRECEDING) AS quantity_28d",
        f"sum(step) OVER ({product_window}) AS buyers_28d",
    ).where("quantity IS NOT NULL")
