"""Test that each model beats a naive baseline on held-out orders, without data leakage."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from orderloom.models.demand import forecast_product_demand
from orderloom.models.lapse import predict_lapse_probabilities, predict_buyer_lapse
from orderloom.models.prices import estimate_missing_prices
from orderloom.models.segments import segment_buyers, assign_segments
from orderloom.schema import CORE_TABLES
from tests.building import DAY, columns
from tests.comparing import (
    assert_results_equal,
    run_reference_query,
    run_sql,
    to_sorted_tuples,
)

LATEST_ORDER_DATE_SQL = "(SELECT max(order_date) FROM core_order)"


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_demand_forecast_beats_last_month_baseline(spark, sample_tables):
    forecasts = to_pandas(forecast_product_demand(spark, sample_tables))
    error = (
        (forecasts.forecast_quantity - forecasts.actual_quantity.astype(float))
        .abs()
        .sum()
    )
    assert error <= 0.9 * float(
        (forecasts.naive_quantity - forecasts.actual_quantity).abs().sum()
    )


def test_segments_have_lower_inertia_than_value_quintiles(spark, sample_tables):
    scores = run_reference_query("buyer_rfm_scores", sample_tables).to_pandas()
    buyers = to_pandas(segment_buyers(spark, sample_tables)).merge(scores)
    features = np.log1p(
        buyers[["recency_days", "order_count", "net_amount"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers.segment).mean().to_numpy()
    nearest = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 5
    assert compute_inertia(buyers.segment) <= 0.8 * compute_inertia(buyers.value_score)
    assert (nearest == buyers.segment).mean() >= 0.95


@pytest.mark.parametrize("order_counts", [[3, 3, 3], [1, 1, 9]])
def test_buyers_with_identical_features_share_a_segment(spark, order_counts):
    buyers = columns(
        spark, recency_days=[7] * 3, order_count=order_counts, net_amount=[-1, 0, -5]
    )
    assert assign_segments(buyers).select("segment").distinct().count() == len(
        set(order_counts)
    )


@pytest.mark.parametrize(
    ("scale", "days", "error_share"),
    [("sf0.01", 9999, 0.8), ("sf0.1", 350, 1), ("sf0.1", 270, 1)],
)
def test_lapse_probabilities_rank_well_and_are_calibrated(
    spark, sample_tables, tmp_path, scale, days, error_share
):
    tables_path = str(Path(sample_tables).with_name(scale))
    history = run_sql(
        tables_path,
        f"FROM core_order WHERE order_date > {LATEST_ORDER_DATE_SQL} - {days}",
    )
    pq.write_table(history, tmp_path / "core_order.parquet")
    buyers = to_pandas(predict_buyer_lapse(spark, str(tmp_path)))
    lapsed = buyers.has_lapsed

    def compute_roc_auc(scores):
        return (scores.rank()[lapsed].mean() - (lapsed.sum() + 1) / 2) / (~lapsed).sum()

    assert compute_roc_auc(buyers.lapse_probability) >= compute_roc_auc(
        buyers.recency_days
    )
    assert ((buyers.lapse_probability - lapsed) ** 2).mean() < error_share * lapsed.var(
        ddof=0
    )


def test_lapse_probability_increases_with_recency_days_without_training_data(spark):
    orders = columns(spark, buyer_id=[1, 2], order_date=[DAY, DAY - timedelta(days=1)])
    predictions = predict_lapse_probabilities(orders, f"DATE'{DAY}'", 180)
    (_, recent_prob), (_, earlier_prob) = to_sorted_tuples(
        predictions.select("buyer_id", "lapse_probability")
    )
    assert 0 < recent_prob < earlier_prob < 1


def test_estimated_prices_beat_median_price_baseline(spark, sample_tables):
    medians = run_sql(
        sample_tables,
        f"""SELECT order_line_id, usual FROM core_order_line JOIN (
                SELECT product_id, median(unit_price::DOUBLE) AS usual
                FROM core_order_line JOIN core_order USING (order_id)
                WHERE unit_price > 0 AND order_date <= {LATEST_ORDER_DATE_SQL} - 90 GROUP BY product_id
            ) USING (product_id)""",
    )
    test_df = estimate_missing_prices(spark, sample_tables).where("row_kind = 'test'")
    lines = to_pandas(test_df).merge(medians.to_pandas())

    def compute_median_relative_error(prices):
        return (prices / lines.unit_price.astype(float) - 1).abs().median()

    assert compute_median_relative_error(
        lines.estimated_price
    ) <= 0.5 * compute_median_relative_error(lines.usual)


def override_recent_order_lines(column, start_date_sql):
    is_recent = f"order_id IN (SELECT order_id FROM core_order WHERE order_date >= {start_date_sql})"
    override_expr = (
        f"if({is_recent}, 7 * {column}, {column})::DECIMAL(18,4) AS {column}"
    )
    return {
        "core_order_line": f"SELECT * REPLACE ({override_expr}) FROM core_order_line"
    }


RECENT_ORDERS_REASSIGNED = {
    "core_order": f"""SELECT * REPLACE (if(order_date > {LATEST_ORDER_DATE_SQL} - 180, 1, buyer_id) AS buyer_id)
                      FROM core_order"""
}


@pytest.mark.parametrize(
    ("job", "changes", "truth"),
    [
        (
            forecast_product_demand,
            override_recent_order_lines(
                "quantity",
                f"date_trunc('month', {LATEST_ORDER_DATE_SQL}) - INTERVAL 2 MONTHS",
            ),
            "actual_quantity",
        ),
        (
            estimate_missing_prices,
            override_recent_order_lines("unit_price", f"{LATEST_ORDER_DATE_SQL} - 89"),
            "unit_price",
        ),
        (predict_buyer_lapse, RECENT_ORDERS_REASSIGNED, "has_lapsed"),
    ],
)
def test_held_out_orders_do_not_leak_into_predictions(
    spark, sample_tables, tmp_path, job, changes, truth
):
    for table in CORE_TABLES:
        arrow_table = run_sql(
            sample_tables, changes.get(table.name, f"FROM {table.name}")
        )
        pq.write_table(arrow_table, Path(tmp_path, f"{table.name}.parquet"))
    assert_results_equal(
        job(spark, str(tmp_path)).drop(truth), job(spark, sample_tables).drop(truth)
    )
