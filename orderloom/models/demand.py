"""Monthly product demand forecasting using exponential smoothing with pooled seasonality.

Most products have too few sales to estimate their own seasonality, so it is pooled across products.
The decay rate and shrinkage toward zero are tuned by backtesting on the months just before the
forecast window. Only a few dozen aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import double_array, aliased_columns
from orderloom.operators.layout import with_columns_no_inline
from orderloom.schema import CORE_ORDER
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import sales_lines
from orderloom.warehouse.store import Tables, open_tables

# Fraction of an observation's weight retained from one month to the next.
_DECAY_RATES = (0.6, 0.8, 0.9, 0.97)
# The median minimizes absolute error, and it is below the mean for intermittent demand.
_SHRINKAGE_VALUES = (0.0, 0.25, 0.5, 1.0)

_MONTH_INDEX_SQL = "12 * year(order_date) + month(order_date) - 1"


def monthly_demand(tables: Tables) -> DataFrame:
    """Aggregate each product's monthly quantity and line count into a sorted ``months`` array.

    The array size is bounded by the number of months, regardless of the number of order lines.
    """
    return (
        sales_lines(tables)
        .where("quantity > 0")
        .groupBy("product_id", *aliased_columns(month=_MONTH_INDEX_SQL))
        .agg(*aliased_columns(quantity="sum(quantity)", lines="count(*)"))
        .groupBy("product_id")
        .agg(
            *aliased_columns(
                months="sort_array(collect_list(struct(month, quantity, lines)))"
            )
        )
    )


def forecast_demand(demand: DataFrame, first_month: int, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month``, training only on earlier months.

    Months are indexed from January of year 0. Each product with prior demand gets a ``forecast``
    per ``month``, alongside ``actual`` demand and ``latest`` (demand in ``first_month - 1``).
    """
    history = demand.selectExpr("inline(months)").where(f"month < {first_month}")
    seasonality = _seasonal_factors(
        dict(history.groupBy("month").sum("lines").collect())
    )
    backtest = _compute_forecasts(
        demand,
        seasonality,
        first_month - horizon,
        horizon,
        _DECAY_RATES,
        _SHRINKAGE_VALUES,
    )
    errors = backtest.groupBy("decay", "shrink").agg(
        *aliased_columns(error="round(sum(abs(forecast - actual)), 3)")
    )
    scores = errors.select("error", "decay", "shrink").collect()
    _, decay, shrinkage = min(
        scores, default=(0, _DECAY_RATES[0], _SHRINKAGE_VALUES[0])
    )
    return _compute_forecasts(
        demand, seasonality, first_month, horizon, [decay], [shrinkage]
    )


def _seasonal_factors(volumes: dict[int, int]) -> list[float]:
    """Return each calendar month's mean ratio to the centered 12-month average, or 1 if unknown."""
    ratios = [[] for _ in range(12)]
    for month, volume in sorted(volumes.items()):
        if min(volumes) <= month - 6 and month + 6 <= max(volumes):
            window = [volumes.get(month + offset, 0) for offset in range(-6, 7)]
            ratios[month % 12].append(volume / fmean(window[1:] + window[:-1]))
    return [fmean(month_ratios) if month_ratios else 1.0 for month_ratios in ratios]


def _compute_forecasts(
    demand: DataFrame,
    seasonality: Sequence[float],
    first_month: int,
    horizon: int,
    decay_rates: Sequence[float],
    shrinkage_values: Sequence[float],
) -> DataFrame:
    """Forecast demand for every combination of decay rate and shrinkage.

    The expected line count is reduced by the shrinkage, floored at zero, and multiplied by the
    weighted mean quantity per line.
    """

    def weighted_sum_sql(measure: str) -> str:
        weight = f"pow(decay, {first_month - 1} - m.month) / {double_array(seasonality)}[m.month % 12]"
        return f"aggregate(past, 0D, (total, m) -> total + m.{measure} * {weight})"

    def quantity_sql(month: str | int) -> str:
        return f"coalesce(get(filter(months, m -> m.month = {month}), 0).quantity, 0)"

    with_history = demand.where(f"months[0].month < {first_month}").selectExpr(
        "*", f"filter(months, m -> m.month < {first_month}) AS past"
    )
    levels = with_columns_no_inline(
        with_history.selectExpr("*", f"explode({double_array(decay_rates)}) AS decay"),
        lines=weighted_sum_sql("lines"),
        quantity=weighted_sum_sql("quantity"),
        total_weight=f"(1 - pow(decay, {first_month} - months[0].month)) / (1 - decay)",
    )
    horizon_df = levels.selectExpr(
        "*", f"explode(sequence({first_month}, {first_month + horizon - 1})) AS month"
    )
    expected_lines = f"{double_array(seasonality)}[month % 12] * lines / total_weight"
    forecast = f"greatest({expected_lines} - shrink, 0) * coalesce(try_divide(quantity, lines), 0)"
    return (
        horizon_df.select(
            "*",
            *aliased_columns(
                actual=quantity_sql("month"), latest=quantity_sql(first_month - 1)
            ),
        )
        .selectExpr("*", f"explode({double_array(shrinkage_values)}) AS shrink")
        .selectExpr("*", f"{forecast} AS forecast")
    )


def forecast_product_demand(
    spark: SparkSession, location: str, horizon: int = 3
) -> DataFrame:
    """Forecast the last ``horizon`` months from earlier data, with actuals and a naive baseline."""
    tables = open_tables(spark, location)
    last_month = (
        tables.read(CORE_ORDER).selectExpr(f"max({_MONTH_INDEX_SQL})").first()[0] or 0
    )
    demand = materialize(monthly_demand(tables))
    return forecast_demand(demand, last_month - horizon + 1, horizon).selectExpr(
        "product_id",
        "make_date(month DIV 12, month % 12 + 1, 1) AS order_month",
        "CAST(actual AS DECIMAL(38,4)) AS actual_quantity",
        "CAST(latest AS DECIMAL(38,4)) AS naive_quantity",
        "forecast AS forecast_quantity",
    )
