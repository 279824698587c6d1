"""Buyer reports: RFM scores, ABC classes, cohort retention, discounts and reorder intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import (
    first_matching_case,
    line_amount,
    aliased_columns,
    ratio,
)
from orderloom.operators.ordered import with_preceding
from orderloom.schema import CORE_PRODUCT
from orderloom.sources.scratch import materialize, materialize_counted
from orderloom.warehouse.star import (
    dated_orders,
    latest_order_date,
    order_values,
    sales_lines,
)
from orderloom.warehouse.store import Tables, open_tables

# The measure for each RFM score, signed so that higher is better.
_RFM_MEASURES = {
    "recency": "-recency_days",
    "frequency": "order_count",
    "value": "net_amount",
}


def buyer_activity(tables: Tables) -> DataFrame:
    """Return days since the last order, order count and net amount for each buyer."""
    agg_exprs = aliased_columns(
        last_order="max(order_date)",
        order_count="count(*)",
        net_amount="coalesce(sum(net_amount), 0)",
    )
    buyers = order_values(tables, keep_empty=True).groupBy("buyer_id").agg(*agg_exprs)
    return buyers.withColumn("today", latest_order_date(tables)).selectExpr(
        "buyer_id",
        "datediff(today, last_order) AS recency_days",
        "order_count",
        "net_amount",
    )


def buyer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and value, by the share ranked below them."""
    buyers, buyer_count = materialize_counted(
        buyer_activity(open_tables(spark, location))
    )
    stack_args = (
        f"'{name}', CAST({expr} AS DECIMAL(38,2))"
        for name, expr in _RFM_MEASURES.items()
    )
    unpivoted = buyers.selectExpr(
        f"stack(3, {', '.join(stack_args)}) AS (measure, level)"
    )
    ranked = with_preceding(
        unpivoted.groupBy("measure", "level").count(),
        ["measure"],
        ["level"],
        sums={"worse": "count"},
    )
    # Lower bound per measure and score. At most 15 rows, so it is safe to collect.
    thresholds = (
        ranked.groupBy(
            "measure",
            *aliased_columns(score=f"1 + 5 * worse DIV {max(buyer_count, 1)}"),
        )
        .agg(*aliased_columns(level="min(level)"))
        .collect()
    )
    scores = {}
    for name, expr in _RFM_MEASURES.items():
        score_exprs = [
            f"IF({expr} >= {t.level}BD, {t.score}, 1)"
            for t in thresholds
            if t.measure == name
        ]
        scores[f"{name}_score"] = f"array_max(array({', '.join(['1', *score_exprs])}))"
    return buyers.select("*", *aliased_columns(**scores))


def buyer_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify buyers by cumulative sales: A up to 80% of the total, B up to 95%, C the rest."""
    by_buyer = order_values(open_tables(spark, location)).groupBy("buyer_id")
    buyers = materialize(
        by_buyer.agg(*aliased_columns(net_amount="sum(net_amount)")).where(
            "net_amount > 0"
        )
    )
    ranked = with_preceding(
        buyers.selectExpr("*", "-net_amount AS falling"),
        group_by=[],
        order_by=["falling", "buyer_id"],
        sums={"earlier_buyers": "1", "earlier_net": "net_amount"},
    )
    abc_class = first_matching_case(
        A="100 * earlier_net < 80 * total", B="100 * earlier_net < 95 * total", C="true"
    )
    return ranked.withColumn(
        "total", buyers.selectExpr("sum(net_amount)").scalar()
    ).selectExpr(
        "buyer_id",
        "net_amount",
        "earlier_buyers + 1 AS sales_rank",
        f"{ratio('earlier_net + net_amount', 'total')} AS cumulative_share",
        f"{abc_class} AS abc_class",
    )


def buyer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month.

    Every buyer is active in the cohort's first month, so the maximum count is the cohort size.
    """
    months_since = aliased_columns(
        months_since="int(months_between(order_month, cohort_month))"
    )
    return (
        dated_orders(open_tables(spark, location))
        .select("buyer_id", "order_month")
        .distinct()
        .selectExpr(
            "*", "min(order_month) OVER (PARTITION BY buyer_id) AS cohort_month"
        )
        .groupBy("cohort_month", *months_since)
        .agg(*aliased_columns(active_buyers="count(*)"))
        .selectExpr(
            "*", "max(active_buyers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "active_buyers / cohort_size AS retention")
    )


def discount_against_list_price(spark: SparkSession, location: str) -> DataFrame:
    """Compute the discount relative to current list prices, per buyer and year."""
    tables = open_tables(spark, location)
    list_prices = (
        tables.read(CORE_PRODUCT)
        .where("list_price > 0")
        .select("product_id", "list_price")
    )
    totals = (
        sales_lines(tables)
        .where("quantity > 0 AND unit_price IS NOT NULL")
        .join(list_prices, "product_id")
        .groupBy("buyer_id", "order_year")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                above_list_lines="count_if(unit_price > list_price)",
                net_amount="sum(net_amount)",
                list_amount=f"sum({line_amount('list_price')})",
            )
        )
    )
    discount_share = ratio("list_amount - net_amount", "list_amount")
    return totals.selectExpr("*", f"{discount_share} AS discount_share")


def reorder_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Compute reorder intervals for buyer-product pairs with at least three purchase dates.

    A reorder is overdue once twice the median interval has passed. Each pair's distinct dates are
    collected into an array, whose size is bounded by the number of calendar days.
    """
    tables = open_tables(spark, location)
    repeat_purchases = (
        sales_lines(tables)
        .where("quantity > 0")
        .groupBy("buyer_id", "product_id")
        .agg(*aliased_columns(days="sort_array(collect_set(order_date))"))
        .where("size(days) >= 3")
    )
    gaps_expr = "transform(slice(days, 2, size(days)), (day, place) -> datediff(day, days[place]))"
    intervals = repeat_purchases.selectExpr(
        "*", f"sort_array({gaps_expr}) AS gaps"
    ).selectExpr(
        "buyer_id",
        "product_id",
        "bigint(size(days)) AS purchase_days",
        "array_max(days) AS last_purchase",
        "(gaps[int((size(gaps) - 1) / 2)] + gaps[int(size(gaps) / 2)]) / 2 AS median_gap_days",
        "array_max(gaps) AS max_gap_days",
    )
    return intervals.withColumn("today", latest_order_date(tables)).selectExpr(
        *intervals.columns,
        "datediff(today, last_purchase) > 2 * median_gap_days AS is_overdue",
    )
