"""Buyer lapse (churn) prediction using logistic regression.

The model is trained on buyer snapshots from one and two periods ago, labeled by whether the buyer
ordered in the following period, and then scores the current snapshot. A period is the shorter of
the prediction horizon and one third of the order history.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.functions.sql import aliased_columns
from orderloom.schema import CORE_ORDER
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import days_before_latest_order
from orderloom.warehouse.store import open_tables

logger = logging.getLogger(__name__)

_FEATURES = (
    "sqrt(recency_days)",
    "log(orders_before)",
    "log1p(recent_orders)",
    # Expected number of orders since the last one, at the buyer's historical order rate.
    "log1p(recency_days * orders_before / (known_days + 30))",
)


def build_buyer_features(
    orders: DataFrame, as_of_sql: str, horizon_days: int
) -> DataFrame:
    """Build point-in-time features for buyers known as of the SQL date expression ``as_of_sql``.

    ``has_lapsed`` is true if ``orders`` contains no later order for the buyer.
    """
    order_ages = orders.selectExpr(
        "buyer_id", f"datediff({as_of_sql}, order_date) AS age"
    )
    buyers = order_ages.groupBy("buyer_id").agg(
        *aliased_columns(
            orders_before="count_if(age >= 0)",
            recent_orders=f"count_if(age BETWEEN 0 AND {horizon_days})",
            recency_days="min(age) FILTER (WHERE age >= 0)",
            known_days="max(age)",
            has_lapsed="min(age) >= 0",
        )
    )
    return buyers.where("orders_before > 0")


def predict_lapse_probabilities(
    orders: DataFrame, as_of_sql: str, horizon_days: int
) -> DataFrame:
    """Add ``lapse_probability`` to ``build_buyer_features``, with no leakage from later orders."""
    history_days = (
        orders.selectExpr(f"datediff({as_of_sql}, min(order_date))").first()[0] or 0
    )
    period = max(min(horizon_days, history_days // 3), 1)
    snapshots = (
        build_buyer_features(
            orders.where(f"order_date <= date_sub({as_of_sql}, {lag_days})"),
            f"date_sub({as_of_sql}, {lag_days + period})",
            period,
        )
        for lag_days in (0, period)
    )
    features = array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features")
    train_df = DataFrame.union(*snapshots).select(
        features, *aliased_columns(label="double(has_lapsed)")
    )
    train_df = materialize(train_df)
    total, lapsed = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if lapsed in (0, total):
        logger.warning(
            "The history shows only one outcome, so lapses are judged by recency alone"
        )
        terms = [
            f"{math.log((lapsed + 1) / (total - lapsed + 1))}D",
            "log1p(recency_days / 30)",
        ]
    else:
        model = LogisticRegression(regParam=1 / total, tol=1e-4).fit(train_df)
        weighted = (
            f"{weight}D * {name}" for weight, name in zip(model.coefficients, _FEATURES)
        )
        terms = [f"{model.intercept}D", *weighted]
    # Rescale from the training period to the horizon. Assuming exponentially distributed order
    # rates, the odds of placing no order are inversely proportional to the window length.
    log_odds = " + ".join([*terms, f"{math.log(period / horizon_days)}D"])
    probability = f"1 / (1 + exp(-({log_odds}))) AS lapse_probability"
    return build_buyer_features(orders, as_of_sql, period).selectExpr("*", probability)


def predict_buyer_lapse(
    spark: SparkSession, location: str, horizon_days: int = 180
) -> DataFrame:
    """Predict buyer lapse as of ``horizon_days`` before the latest order, with actual outcomes."""
    tables = open_tables(spark, location)
    cutoff = days_before_latest_order(tables, horizon_days)
    return predict_lapse_probabilities(
        tables.read(CORE_ORDER), cutoff, horizon_days
    ).select(
        "buyer_id", "orders_before", "recency_days", "has_lapsed", "lapse_probability"
    )
