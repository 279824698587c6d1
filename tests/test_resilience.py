"""Test that skewed keys are distributed across partitions and task retries are idempotent."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from orderloom.flatfile.records import split_records
from orderloom.operators import layout
from orderloom.operators.keys import mark_as_inserted
from orderloom.plans.facts import classify_lines
from orderloom.schema import CORE_ORDER, CORE_ORDER_LINE, CSV_FILES
from orderloom.streaming import sales
from tests.building import make_df
from tests.comparing import to_sorted_tuples

# Simulate large-scale plans on small data: disable auto-broadcast and split even small partitions.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def cluster(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_SCALE_CONF}
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def max_partition_fraction(df):
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_large_csv_file_is_distributed_across_partitions(cluster):
    text = "SKU,ProductName\n" + "S,Bolt\n" * 150_000
    files = make_df(cluster, CSV_FILES, [("d", "Product.csv", text)])
    assert max_partition_fraction(split_records(files)) < 0.2


def test_lines_with_skewed_join_keys_are_distributed_across_partitions(cluster):
    staged_lines = cluster.range(60_000).selectExpr(
        "string(id DIV 50000) AS external_order_no",
        "int(id) AS line_no",
        "string(id DIV 50000) AS sku",
        "1 AS quantity",
        "2 AS unit_price",
    )
    orders = cluster.range(9).selectExpr(
        "string(id) AS external_order_no", "id AS order_id"
    )
    products = cluster.range(9).selectExpr("string(id) AS sku", "id AS product_id")
    loaded_lines = make_df(cluster, CORE_ORDER_LINE, [(1, 0, 1, 0, 1)])
    assert (
        max_partition_fraction(
            classify_lines(staged_lines, orders, products, loaded_lines)
        )
        < 0.2
    )


def test_large_sales_batch_respects_rows_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000, raising=False)
    batch = spark.range(20_000).selectExpr(
        "id AS order_id",
        "DATE'2026-01-05' AS order_date",
        "1L AS supplier_id",
        "1L AS heads",
        "1L AS line_count",
        "2 AS net_amount",
        "explode(array(true, false)) AS is_total",
    )
    deltas = sales._compute_sales_deltas(batch)
    assert to_sorted_tuples(deltas.groupBy().sum("order_count", "net_amount")) == [
        (20_000, 40_000)
    ]
    assert 20_000 * max_partition_fraction(deltas) < 1000


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_duplicate_rows_or_shift_ids(spark, warehouse):
    orders = spark.range(0, 60_000, 1, 3).selectExpr("string(id) AS external_order_no")
    numbered = warehouse.assign_ids(
        CORE_ORDER, mark_as_inserted(fail_first_task_attempt(orders))
    )
    warehouse.append(CORE_ORDER, fail_first_task_attempt(numbered.inserted))
    totals = warehouse.read(CORE_ORDER).selectExpr(
        "count(*)",
        "count(DISTINCT external_order_no)",
        "count(DISTINCT order_id)",
        "max(order_id)",
    )
    assert to_sorted_tuples(totals) == [(60_000,) * 4]
    assert warehouse.highest_id(CORE_ORDER) == 60_000
