"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.reports.buyers import buyer_activity
from orderloom.sources.scratch import materialize
from orderloom.warehouse.store import open_tables

# Log-transform the features so that a few very large buyers do not dominate the clusters.
_FEATURES = (
    "log1p(recency_days)",
    "log1p(order_count)",
    "log1p(greatest(net_amount, 0))",
)


def assign_segments(
    buyers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``segment`` column to the output of ``buyer_activity``."""
    stats = buyers.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}))" for c in _FEATURES)
    )
    standardized = [
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(_FEATURES, stats.first())
        if stddev
    ]
    if not standardized:
        return buyers.selectExpr("*", "0 AS segment")
    feature_vector = array_to_vector(expr(f"array({', '.join(standardized)})"))
    features_df = buyers.withColumn("features", feature_vector)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def segment_buyers(
    spark: SparkSession, location: str, num_segments: int = 5
) -> DataFrame:
    """Segment buyers by ordering behavior for targeted outreach."""
    return assign_segments(
        materialize(buyer_activity(open_tables(spark, location))), num_segments
    )
