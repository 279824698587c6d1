"""Test that sketches stay within their error bounds when cardinality is too high for exact counts."""

from __future__ import annotations

import pytest

from orderloom.reports.estimates import approx_heavy_skus
from tests.comparing import to_sorted_tuples


@pytest.mark.parametrize("place", ["id", "999999 - id", "id * 7919 % 1000000"])
def test_finds_heavy_hitters_at_high_cardinality_in_any_row_order(
    spark, tmp_path, place
):
    sku_expr = f"""CASE WHEN {place} < 50000 THEN 'heavy' WHEN {place} < 51000 THEN 'just enough'
              WHEN {place} < 51790 THEN 'too rare' ELSE string(id) END AS sku"""
    lines_df = spark.range(0, 1_000_000, 1, 3).selectExpr(sku_expr)
    lines_df.write.parquet(str(tmp_path / "stg_order_line.parquet"))
    assert to_sorted_tuples(approx_heavy_skus(spark, str(tmp_path))) == [
        ("heavy", pytest.approx(50_000, abs=200), 1_000_000),
        ("just enough", pytest.approx(1000, abs=200), 1_000_000),
    ]
