"""Multiplicative price model with three factors: product level, buyer terms and yearly inflation.

The factors are fitted on a log scale by backfitting: each in turn is set to the mean residual of
the others. Each step is a single aggregation, and the factors are kept as DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import aliased_columns
from orderloom.schema import CORE_PRODUCT
from orderloom.sources.scratch import materialize, materialize_table
from orderloom.warehouse.star import days_before_latest_order, sales_lines
from orderloom.warehouse.store import open_tables

# Prices this many times above or below the product's typical price are treated as data entry
# errors and excluded from training.
_OUTLIER_FACTOR = 10
_FIT_ITERATIONS = 2


def _fixed_point_log_sql(price: str) -> str:
    """Return SQL for the log price in integer units of 1e-4, so sums are order-independent."""
    return f"bigint(1e4 * ln({price}))"


def _integer_mean_sql(value: str) -> str:
    return f"sum({value}) DIV nullif(count({value}), 0)"


def _fit_factor(df: DataFrame, key: str, **residuals: str) -> DataFrame:
    """Fit a factor as the mean residual per key, using each keyword as an output column name."""
    means = {name: _integer_mean_sql(residual) for name, residual in residuals.items()}
    return materialize_table(df.groupBy(key).agg(*aliased_columns(**means)))


@dataclass(frozen=True)
class PriceModel:
    """Fitted log-scale factors: ``level`` per product, ``terms`` per buyer and yearly inflation."""

    levels: DataFrame
    terms: DataFrame
    usual_level: int
    inflation: str

    def estimate(self, lines: DataFrame) -> DataFrame:
        """Add ``estimated_price`` to lines with ``product_id``, ``buyer_id`` and ``order_year``."""
        log_price = f"coalesce(level, {self.usual_level}) + coalesce(terms, 0) + {self.inflation}"
        # Clamp the estimate so that a mistyped year cannot push it outside the storable price range.
        price = (
            f"least(greatest(exp(({log_price}) / 1e4), 1e-4), 1e14) AS estimated_price"
        )
        factors = lines.join(self.levels, "product_id", "left").join(
            self.terms, "buyer_id", "left"
        )
        return factors.selectExpr(*lines.columns, price)


def fit_price_model(lines: DataFrame, products: DataFrame) -> PriceModel:
    """Fit the model on priced order lines. Products without any fall back to their list price."""
    list_prices = products.where("list_price > 0").selectExpr(
        "product_id", f"{_fixed_point_log_sql('list_price')} AS listed"
    )
    train_df = _remove_price_outliers(lines, list_prices)
    inflation = _estimate_inflation_sql(train_df)
    train_df = train_df.selectExpr(
        "product_id", "buyer_id", f"paid - {inflation} AS paid"
    )

    levels = _fit_factor(train_df, "product_id", level="paid")
    for _ in range(_FIT_ITERATIONS):
        terms = _fit_factor(
            train_df.join(levels, "product_id"), "buyer_id", terms="paid - level"
        )
        levels = _fit_factor(
            train_df.join(terms, "buyer_id"), "product_id", level="paid - terms"
        )

    joined = levels.join(list_prices, "product_id", "full")
    mean_level, list_offset = joined.selectExpr(
        _integer_mean_sql("level"), _integer_mean_sql("level - listed")
    ).first()
    levels = joined.selectExpr(
        "product_id", f"coalesce(level, listed + {list_offset or 0}) AS level"
    )
    return PriceModel(levels, terms, mean_level or 0, inflation)


def _remove_price_outliers(lines: DataFrame, list_prices: DataFrame) -> DataFrame:
    log_prices = materialize(
        lines.selectExpr(
            "product_id",
            "buyer_id",
            "order_year",
            f"{_fixed_point_log_sql('unit_price')} AS paid",
        )
    )
    # Count the list price as one observation to break ties for products with very few lines.
    means = _fit_factor(
        log_prices.select("product_id", "paid").union(list_prices),
        "product_id",
        usual="paid",
    )
    is_inlier = f"abs(paid - usual) < {_fixed_point_log_sql(str(_OUTLIER_FACTOR))}"
    return materialize(
        log_prices.join(means, "product_id").where(is_inlier).drop("usual")
    )


def _estimate_inflation_sql(lines: DataFrame) -> str:
    """Return SQL for the inflation factor, fitted to the price trend within product-buyer pairs."""
    pair_stats = lines.groupBy("product_id", "buyer_id").agg(
        *aliased_columns(
            latest="max(order_year)",
            rise="sum(order_year * paid) - sum(order_year) * avg(paid)",
            run="sum(order_year * order_year) - sum(order_year) * avg(order_year)",
        )
    )
    slope_sql = (
        "try_divide(sum(CAST(rise AS DECIMAL(28,3))), sum(CAST(run AS DECIMAL(28,3))))"
    )
    latest_year, slope = pair_stats.selectExpr(
        "max(latest)", f"bigint({slope_sql})"
    ).first()
    return f"{slope or 0}L * (order_year - {latest_year or 0})"


def estimate_missing_prices(
    spark: SparkSession, location: str, holdout_days: int = 90
) -> DataFrame:
    """Estimate prices for unpriced lines and for a holdout set of the most recent priced lines."""
    tables = open_tables(spark, location)
    cutoff = days_before_latest_order(tables, holdout_days)
    lines = sales_lines(tables)
    train_filter = f"unit_price > 0 AND order_date <= {cutoff}"
    model = fit_price_model(lines.where(train_filter), tables.read(CORE_PRODUCT))
    return model.estimate(lines.where(f"({train_filter}) IS NOT TRUE")).selectExpr(
        "order_line_id",
        "IF(unit_price > 0, 'test', 'missing') AS row_kind",
        "unit_price",
        "estimated_price",
    )
