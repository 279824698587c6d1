"""Test the physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from orderloom.edi.orders import order_headers, order_lines, with_parsed_order
from orderloom.jobs import jobs
from orderloom.operators import layout
from orderloom.plans.facts import classify_lines
from orderloom.reports.stored import monthly_sales, sales_extract
from orderloom.schema import (
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    EDI_FILES,
    STG_ORDER_LINE,
)
from orderloom.sources.export import Export
from orderloom.warehouse import history
from orderloom.warehouse.history import get_lines_for_orders
from tests.comparing import assert_results_equal, run_reference_query


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("extract", [order_headers, order_lines])
def test_files_are_decoded_once_and_not_shuffled(
    spark, sample_tables, plan_of, extract
):
    plan = plan_of(
        extract(with_parsed_order(Export(spark, sample_tables).read(EDI_FILES)))
    )
    assert "Exchange" not in plan
    assert plan.count("isValid") == 1


def test_report_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_tables, plan_of
):
    plan = plan_of(jobs()["reorder_intervals"](spark, sample_tables))
    assert "struct<order_id:bigint,product_id:bigint,quantity:decimal(18,4)>" in plan
    assert "GreaterThan(quantity,0" in plan


def test_sales_view_filters_are_pushed_down(spark, sample_tables, plan_of):
    view = jobs()["fact_sales_view"](spark, sample_tables)
    assert "EqualTo(buyer_id,1)" in plan_of(view.where("buyer_id = 1"))


def test_line_lookup_pushes_down_order_id_lower_bound(
    spark, sample_tables, plan_of, monkeypatch
):
    monkeypatch.setattr(layout, "SMALL_BYTES", 0)
    lines = Export(spark, sample_tables).read(CORE_ORDER_LINE)
    plan = plan_of(
        get_lines_for_orders(spark.range(5000, 5010).toDF("order_id"), lines)
    )
    assert "GreaterThanOrEqual(order_id,5000)" in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_loaded_orders_are_prefiltered_before_join(spark, plan_of, monkeypatch):
    monkeypatch.setattr(layout, "SMALL_BYTES", 0)
    monkeypatch.setattr(history, "materialize_table", lambda df: df)
    orders = spark.range(1000).selectExpr(
        "id AS order_id", "string(id) AS external_order_no"
    )
    batch = spark.range(20).selectExpr("string(id % 10) AS external_order_no")
    actual = history.get_orders_in_batch(orders, batch)
    assert re.findall(r"\) (\w+Join)", plan_of(actual)) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    assert_results_equal(actual, orders.where("order_id < 10"))


@pytest.mark.usefixtures("without_broadcasts")
def test_loaded_lines_are_shuffled_once_and_keep_their_outcome(
    spark, sample_tables, plan_of, monkeypatch
):
    monkeypatch.setattr(layout, "TINY_BYTES", 0)
    read = Export(spark, sample_tables).read
    orders = read(CORE_ORDER).select("external_order_no", "order_id")
    tables = (read(STG_ORDER_LINE), orders, read(CORE_PRODUCT), read(CORE_ORDER_LINE))
    with_loaded_ids = classify_lines(*tables)
    without_loaded_ids = classify_lines(*tables, ids_of_loaded=False)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(external_order_no#\d+, line_no",
                plan_of(with_loaded_ids),
            )
        )
        == 2
    )
    loaded_rows = [
        row for row in without_loaded_ids.collect() if row.outcome == "already_loaded"
    ]
    assert {(row.order_id, row.product_id) for row in loaded_rows} == {(None, None)}
    assert re.search(
        r"\) ReusedExchange .*\nOutput .*line_no.*min#", plan_of(without_loaded_ids)
    )
    assert_results_equal(
        *(
            df.drop("order_id", "product_id")
            for df in (without_loaded_ids, with_loaded_ids)
        )
    )
    assert_results_equal(
        *(
            df.where("outcome = 'inserted'")
            for df in (without_loaded_ids, with_loaded_ids)
        )
    )


def test_id_range_predicate_stays_selective_with_outlier_id(spark):
    ids = spark.range(90_000, 90_100).union(spark.range(7, 8))
    assert (
        spark.range(100_000).where(layout.build_id_range_predicate(ids, "id")).count()
        == 101
    )
    sparse_ids = spark.range(-50, 100_000, 997)
    assert (
        sparse_ids.where(layout.build_id_range_predicate(sparse_ids, "id")).count()
        == sparse_ids.count()
    )


@pytest.mark.parametrize("report", [monthly_sales, sales_extract])
def test_month_filter_is_pushed_down_to_both_fact_scans(
    spark, sample_tables, plan_of, report
):
    plan = plan_of(report(Export(spark, sample_tables), [date(2025, 12, 1)]))
    scans = re.findall(
        r"(core_order|core_order_line)\.parquet\]\nPushedFilters: (.*)", plan
    )
    expected_filters = {
        "core_order": r"GreaterThanOrEqual\(order_date,2025-12-01\), LessThan\(order_date,2026-01",
        "core_order_line": r"GreaterThanOrEqual\(order_id,\d+\), ?LessThanOrEqual\(order_id,\d+",
    }
    assert {table for table, _ in scans} == expected_filters.keys()
    assert all(re.search(expected_filters[table], filters) for table, filters in scans)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("small_bytes", [0, layout.SMALL_BYTES])
def test_line_shuffles_exclude_order_level_columns(
    spark, awkward_tables, plan_of, monkeypatch, small_bytes
):
    monkeypatch.setattr(layout, "SMALL_BYTES", small_bytes)
    extract = sales_extract(Export(spark, awkward_tables))
    line_exchanges = re.findall(
        r"\) Exchange\nInput .*order_line_id.*", plan_of(extract)
    )
    assert line_exchanges and not any(
        "buyer_name" in exchange for exchange in line_exchanges
    )
    assert_results_equal(
        extract, run_reference_query("sales_extract_by_month", awkward_tables)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        "assign_surrogate_keys",
        "audit_failure_streaks",
        "audit_overlapping_runs",
        "orders_per_load_run",
        "trailing_product_demand",
    ],
)
def test_ordering_jobs_avoid_single_partition_and_nested_loop_joins(
    spark, sample_tables, plan_of, job
):
    plan = plan_of(jobs()[job](spark, sample_tables))
    assert not re.search("SinglePartition|NestedLoop|Cartesian|EvalPython", plan)


@pytest.mark.parametrize("job", ["top_products_per_month"])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_tables, plan_of, job):
    assert "row_number(), 10, Partial" in plan_of(jobs()[job](spark, sample_tables))
