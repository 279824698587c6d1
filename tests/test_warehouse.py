"""Tests for table storage, the catalog, the run log and temporary storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderloom.plans.dimensions import insert_missing_members
from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    CUSTOMERS,
    RUN_LOG,
    STG_CUSTOMER,
)
from orderloom.session import run_concurrently, single_row
from orderloom.sources.scratch import materialize, temporary_steps
from orderloom.warehouse.catalog import deploy, dim_customer_view, list_catalog_objects
from orderloom.warehouse.runs import logged_run
from orderloom.warehouse.store import TrialWarehouse, Warehouse
from tests.building import (
    DAY,
    NOON,
    make_arrow_table,
    columns,
    overwrite_tables,
    make_df,
)
from tests.comparing import to_sorted_tuples


def read_customer_codes(warehouse):
    return [row[0] for row in to_sorted_tuples(warehouse.read(STG_CUSTOMER))]


def customers(spark, *names):
    return make_df(spark, STG_CUSTOMER, [(name, name) for name in names])


def test_replace_from_same_table_preserves_existing_snapshot(spark, warehouse):
    warehouse.append(STG_CUSTOMER, customers(spark, "a", "b"))
    snapshot_df = warehouse.read(STG_CUSTOMER)
    warehouse.replace(STG_CUSTOMER, snapshot_df.where("customer_code = 'b'"))
    warehouse.append(STG_CUSTOMER, customers(spark, "c"))
    assert read_customer_codes(warehouse) == ["b", "c"]
    assert snapshot_df.count() == 2


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.append(STG_CUSTOMER, customers(spark, "a"))
    failing_expr = "IF(id < 99, string(id), raise_error('disk full')) AS customer_code"
    with pytest.raises(Exception, match="disk full"):
        write(
            warehouse, STG_CUSTOMER, spark.range(0, 100, 1, 4).selectExpr(failing_expr)
        )
    assert read_customer_codes(warehouse) == ["a"]


def test_interrupted_partition_overwrite_is_readable_and_resumable(
    spark, warehouse, monkeypatch
):
    warehouse.replace_parts(
        STG_CUSTOMER, columns(spark, customer_code="abc", part="123")
    )
    original_rename = warehouse.files.rename

    def fail_on_second_partition(source, target):
        if source.endswith("new/part=2"):
            raise OSError("lost the connection")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.files, "rename", fail_on_second_partition)
        warehouse.replace_parts(
            STG_CUSTOMER, columns(spark, customer_code="xy", part="12"), "fix"
        )
    assert read_customer_codes(warehouse) == ["c", "x", "y"]
    assert warehouse.finish_write(STG_CUSTOMER, "fix")
    assert not warehouse.finish_write(STG_CUSTOMER, "never-begun")
    assert read_customer_codes(warehouse) == ["c", "x", "y"]


@pytest.mark.parametrize("rewrite", [Warehouse.replace, Warehouse.replace_parts])
def test_only_append_only_tables_can_be_streamed(spark, warehouse, rewrite):
    warehouse.append(STG_CUSTOMER, customers(spark, "a"))
    assert warehouse.stream(STG_CUSTOMER).isStreaming
    rewrite(warehouse, STG_CUSTOMER, warehouse.read_with_parts(STG_CUSTOMER))
    with pytest.raises(ValueError, match="rewritten"):
        warehouse.stream(STG_CUSTOMER)


def test_trial_warehouse_does_not_modify_source(spark, warehouse):
    warehouse.append(STG_CUSTOMER, customers(spark, "a"))
    trial = TrialWarehouse(warehouse, [STG_CUSTOMER])
    trial.append(STG_CUSTOMER, customers(spark, "b"))
    assert read_customer_codes(trial) == ["a", "b"]
    trial.replace(STG_CUSTOMER, customers(spark, "c"))
    assert (read_customer_codes(trial), read_customer_codes(warehouse)) == (
        ["c"],
        ["a"],
    )


def test_highest_id_includes_orphaned_foreign_keys(warehouse):
    overwrite_tables(
        warehouse,
        core_customer=[(3, "C", "C", None, None, NOON)],
        core_order=[(5, "N", DAY, 3, 70, "EUR", "RECEIVED", NOON)],
        core_order_line=[(1, 40, 1, 1, 1)],
    )
    assert [warehouse.highest_id(t) for t in (CORE_CUSTOMER, CORE_ORDER, RUN_LOG)] == [
        70,
        40,
        0,
    ]


def test_file_only_copy_preserves_highest_id(spark, warehouse, tmp_path):
    overwrite_tables(warehouse, core_customer=[(3, "C", "C")])
    warehouse_dir = Path(urlparse(warehouse.location).path)
    copy_dir = tmp_path / "copy"
    for file in filter(Path.is_file, warehouse_dir.rglob("*")):
        target = copy_dir / file.relative_to(warehouse_dir)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file.read_bytes())
    assert Warehouse(spark, str(copy_dir)).highest_id(CORE_CUSTOMER) == 3


def test_highest_id_is_correct_after_concurrent_appends(spark, warehouse):
    def make_append_task(buyer_id):
        return lambda: warehouse.append(
            CORE_ORDER, single_row(spark, buyer_id=buyer_id)
        )

    run_concurrently(spark, *map(make_append_task, range(-3, 13)))
    assert warehouse.highest_id(CORE_CUSTOMER) == 12


def test_views_reflect_new_writes_and_redeploy_preserves_rows(spark, warehouse):
    deploy(warehouse)
    view = f"{warehouse.namespace('core')}.v_dim_customer"
    assert spark.table(view).count() == 0
    overwrite_tables(warehouse, core_customer=[(1, "C", "Acme", "Ulm", "DE", NOON)])
    assert to_sorted_tuples(spark.table(view)) == [(1, "C", "Acme", "Ulm", "DE")]
    warehouse.append(CORE_CUSTOMER, make_df(spark, CORE_CUSTOMER, [(2, "D", "Dyn")]))
    assert spark.table(view).count() == 2
    deploy(warehouse)
    non_empty_df = (
        list_catalog_objects(warehouse)
        .where("row_count > 0")
        .select("object_name", "row_count")
    )
    assert to_sorted_tuples(non_empty_df) == [
        ("core_customer", 2),
        ("v_dim_customer", 2),
    ]


def test_another_session_sees_appends_updates_and_replacements(spark, warehouse):
    def add_order(n):
        for table, row in {
            CORE_CUSTOMER: (n, f"C{n}", "Acme"),
            CORE_PRODUCT: (n, f"S{n}", "Bolt"),
            CORE_ORDER: (n, f"N{n}", DAY, n),
            CORE_ORDER_LINE: (n, n, 1, n, 1, 1),
        }.items():
            warehouse.append(table, make_df(spark, table, [row]))

    def read_views():
        views = ("v_dim_customer", "v_dim_product", "v_fact_sales")
        return [
            to_sorted_tuples(
                reader_session.table(f"{warehouse.namespace('core')}.{view}")
            )
            for view in views
        ]

    deploy(warehouse)
    reader_session = spark.newSession()
    for count in range(3):
        assert list(map(len, read_views())) == [count] * 3
        add_order(count)
    for name in ("Nut", "Screw"):
        warehouse.update(CORE_PRODUCT, make_df(spark, CORE_PRODUCT, [(1, "S1", name)]))
        overwrite_tables(warehouse, core_customer=[(1, "C1", name)])
        customer_rows, product_rows, _ = read_views()
        assert [row[2] for row in customer_rows + product_rows] == [
            name,
            "Bolt",
            name,
            "Bolt",
        ]


def test_view_over_export_includes_new_files(spark, tmp_path):
    table_dir = tmp_path / "core_customer.parquet"
    make_df(spark, CORE_CUSTOMER, [(1, "C", "Acme")]).write.parquet(str(table_dir))
    databases_before = set(spark.catalog.listDatabases())
    assert dim_customer_view(spark, str(tmp_path)).count() == 1
    (namespace,) = set(spark.catalog.listDatabases()) - databases_before
    pq.write_table(
        make_arrow_table(CORE_CUSTOMER, [(2, "D", "Dyn")]), table_dir / "more.parquet"
    )
    assert spark.table(f"{namespace.name}.v_dim_customer").count() == 2


def test_concurrent_writes_to_same_table_are_serialized(spark, warehouse):
    def make_insert_task(code):
        task_warehouse = Warehouse(spark, warehouse.location)
        return lambda: insert_missing_members(
            task_warehouse, CUSTOMERS, customers(spark, code, "shared")
        )

    run_concurrently(spark, *map(make_insert_task, "abcd"))
    ids, stored_codes, *_ = zip(*to_sorted_tuples(warehouse.read(CORE_CUSTOMER)))
    assert (ids, sorted(stored_codes)) == ((1, 2, 3, 4, 5), [*"abcd", "shared"])


def test_file_listing_cost_is_constant_after_ten_thousand_runs(
    spark, warehouse, monkeypatch
):
    original_names_in = warehouse.files.names_in
    listed_names = []

    def spy_names_in(*args):
        listed_names.extend(names := original_names_in(*args))
        return names

    def run_and_count_listed_names():
        listed_names.clear()
        with logged_run(warehouse):
            warehouse.replace(STG_CUSTOMER, customers(spark, "a"))
        return len(listed_names)

    monkeypatch.setattr(warehouse.files, "names_in", spy_names_in)
    _, baseline_count, *later_counts = (run_and_count_listed_names() for _ in range(4))
    warehouse_dir = Path(urlparse(warehouse.location).path)
    for run_number in range(5, 10_001):
        (warehouse_dir / f"stg/stg_customer/v{run_number:08d}").mkdir()
        for marker in (f"t{run_number:010d}", f"t{run_number:010d}-done"):
            (warehouse_dir / "_turns/loads" / marker).touch()
    assert {*later_counts, run_and_count_listed_names()} == {baseline_count}
    assert warehouse.folder_of(STG_CUSTOMER).endswith("v00010001")


def test_two_warehouses_cannot_share_namespaces(spark, warehouse, tmp_path):
    deploy(warehouse)
    same_name_dir = tmp_path / "elsewhere" / warehouse.location.rsplit("/", 1)[-1]
    with pytest.raises(ValueError, match="another location"):
        deploy(Warehouse(spark, str(same_name_dir)))


def test_run_failure_is_logged_and_reraised(warehouse):
    with pytest.raises(RuntimeError), logged_run(warehouse):
        raise RuntimeError("it's ${broken} " + "x" * 5000)
    with logged_run(warehouse):
        pass
    log_df = warehouse.read(RUN_LOG)
    assert to_sorted_tuples(
        log_df.selectExpr("run_id", "status", "finished_at > started_at", "message")
    ) == [
        (1, "FAILED", True, "RuntimeError: it's ${broken} ".ljust(4000, "x")),
        (1, "STARTED", None, None),
        (2, "STARTED", None, None),
        (2, "SUCCESS", True, "Load complete"),
    ]


def test_temporary_steps_cleans_up_files_from_other_threads(spark):
    with temporary_steps(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(spark.sparkContext.getCheckpointDir()).path)
        assert file.exists()
    assert not file.exists()
