"""Test that each stream matches its batch result despite out-of-order micro-batches and crashes."""

from __future__ import annotations

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.schema import (
    CORE_CUSTOMER,
    CORE_ORDER,
    CORE_ORDER_LINE,
    CORE_PRODUCT,
    EDI_FILES,
    RUN_LOG,
    UPSERT_CALLS,
)
from orderloom.session import build_file_stream_reader
from orderloom.sources.export import Export
from orderloom.streaming import alerts, inbox, master_data, orders, runner, sales
from orderloom.warehouse.quarantine import get_quarantine_table
from tests.awkward import generate_edge_case_rows
from tests.building import NOON, make_arrow_table, minutes_after_noon, make_order_file
from tests.comparing import (
    assert_results_equal,
    run_reference_query,
    get_run_statuses,
    to_sorted_tuples,
)

NUM_BATCHES = 3


class IncrementalFileSource(Export):
    """Source that adds one Parquet file per delivery, with an mtime a year before the previous."""

    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.folder = folder

    def deliver(self, table, rows):
        table_dir = self.folder / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), self.folder / "incomplete")
        file_index = len(list(table_dir.iterdir()))
        os.utime(
            self.folder / "incomplete",
            (NOON.timestamp() - file_index * 365 * 86400,) * 2,
        )
        (self.folder / "incomplete").rename(table_dir / f"{file_index}.parquet")


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path / "feed")


@pytest.fixture
def run_roughly(feed, warehouse, monkeypatch):
    """Run a job on the edge-case tables in randomly ordered batches, restarting it for each.

    From the second batch on, the job first crashes after writing but before committing its
    checkpoint, so the batch is processed twice.
    """

    def start_failing_stream(warehouse, name, updates, write, every):
        def write_and_crash(batch_df, label):
            write(batch_df, label)
            raise RuntimeError("power cut")

        return runner.start_stream(warehouse, name, updates, write_and_crash, every)

    def run(start_job, *tables):
        for batch_index in range(NUM_BATCHES):
            for table in tables:
                rows = generate_edge_case_rows(table.name)
                feed.deliver(
                    table, Random(4).sample(rows, len(rows))[batch_index::NUM_BATCHES]
                )
            if batch_index:
                with monkeypatch.context() as patch:
                    patch.setattr(
                        f"{start_job.__module__}.start_stream", start_failing_stream
                    )
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        runner.await_queries(
                            start_job(warehouse, *map(feed.stream, tables))
                        )
            runner.await_queries(start_job(warehouse, *map(feed.stream, tables)))

    return run


def test_edi_load_matches_batch_result(run_roughly, warehouse, awkward_tables):
    run_roughly(orders.start_edi_load, EDI_FILES)
    expected = run_reference_query("stream_edi_to_sales_facts", awkward_tables)
    assert_results_equal(orders.get_streamed_sales(warehouse), expected)
    rejected = warehouse.read(get_quarantine_table(EDI_FILES)).select(
        "file_name", "reason", "bad_value"
    )
    assert_results_equal(
        rejected, run_reference_query("edi_rejected_files", awkward_tables)
    )
    line_ids = to_sorted_tuples(warehouse.read(CORE_ORDER_LINE).select("order_line_id"))
    assert line_ids == [(n + 1,) for n in range(len(expected))]
    assert (
        warehouse.read(RUN_LOG).where("status = 'SUCCESS'").count()
        == 2 * NUM_BATCHES - 1
    )


def test_late_arriving_earlier_file_updates_rows_and_preserves_ids(feed, warehouse):
    for file_name, minute, quantity in (("later.edi", 5, 1), ("earlier.edi", 0, 2)):
        content = make_order_file("N", (1, "S", quantity, 3))
        feed.deliver(
            EDI_FILES, [(file_name, None, minutes_after_noon(minute), content)]
        )
        runner.await_queries(orders.start_edi_load(warehouse, feed.stream(EDI_FILES)))
    assert to_sorted_tuples(warehouse.read(CORE_ORDER_LINE)) == [(1, 1, 1, 1, 2, 3, 6)]


def test_loaded_orders_are_read_once_per_batch(feed, warehouse, monkeypatch):
    original_read, tables_read = warehouse.read, []
    monkeypatch.setattr(
        warehouse, "read", lambda t: tables_read.append(t.name) or original_read(t)
    )
    feed.deliver(
        EDI_FILES, [("a.edi", None, NOON, make_order_file("N", (1, "S", 2, 3)))]
    )
    runner.await_queries(orders.start_edi_load(warehouse, feed.stream(EDI_FILES)))
    assert tables_read.count(CORE_ORDER.name) == 1


def test_edi_load_and_master_upserts_run_concurrently(spark, feed, warehouse):
    for n in range(3):
        content = make_order_file(f"N{n}", (1, f"S{n}", 2, 3), buyer=f"B{n}")
        feed.deliver(EDI_FILES, [(f"{n}.edi", None, NOON, content)])
        codes = [("customer", f"B{n}"), ("customer", f"C{n}"), ("product", f"S{2 - n}")]
        feed.deliver(
            UPSERT_CALLS, [(9 * n + k, NOON, *c, "Named") for k, c in enumerate(codes)]
        )

    def stream_one_file_per_trigger(table):
        reader = build_file_stream_reader(spark, table.ddl).option(
            "maxBytesPerTrigger", 1
        )
        return reader.parquet(feed.folder_of(table))

    load_query = orders.start_edi_load(
        warehouse, stream_one_file_per_trigger(EDI_FILES)
    )
    runner.await_queries(
        [
            load_query,
            master_data.start_master_upserts(
                warehouse, stream_one_file_per_trigger(UPSERT_CALLS)
            ),
        ]
    )
    for table, count in ((CORE_CUSTOMER, 6), (CORE_PRODUCT, 3)):
        ids, _, names, *_ = zip(*to_sorted_tuples(warehouse.read(table)))
        assert (ids, set(names)) == (tuple(range(1, count + 1)), {"Named"})
    sales_df = orders.get_streamed_sales(warehouse).select("buyer_code", "sku")
    assert to_sorted_tuples(sales_df) == [(f"B{n}", f"S{n}") for n in range(3)]
    assert get_run_statuses(warehouse) == ["SUCCESS"] * (3 + 9)


def test_batch_recovers_from_failure_between_order_and_line_writes(
    feed, warehouse, monkeypatch
):
    feed.deliver(
        EDI_FILES,
        [("a.edi", None, minutes_after_noon(0), make_order_file("N", (1, "S", 2, 3)))],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(orders, "_store_lines", lambda *_: 1 / 0)
        runner.await_queries(orders.start_edi_load(warehouse, feed.stream(EDI_FILES)))
    (order,) = to_sorted_tuples(warehouse.read(CORE_ORDER))

    runner.await_queries(orders.start_edi_load(warehouse, feed.stream(EDI_FILES)))
    assert to_sorted_tuples(warehouse.read(CORE_ORDER)) == [order]
    assert to_sorted_tuples(warehouse.read(CORE_ORDER_LINE)) == [(1, 1, 1, 1, 2, 3, 6)]
    finished_runs = (
        warehouse.read(RUN_LOG)
        .where("finished_at IS NOT NULL")
        .select("run_id", "status")
    )
    assert to_sorted_tuples(finished_runs) == [(1, "FAILED"), (2, "SUCCESS")]


def test_stream_with_trigger_interval_keeps_running(feed, warehouse):
    feed.deliver(EDI_FILES, [])
    query = inbox.start_hourly_intake(
        warehouse, feed.stream(EDI_FILES), every="1 second"
    )
    try:
        for count in (1, 2):
            feed.deliver(
                EDI_FILES, [(f"{count}.txt", None, minutes_after_noon(count), b"x")]
            )
            query.processAllAvailable()
            assert to_sorted_tuples(
                warehouse.read(inbox.HOURLY_INTAKE).select("file_count")
            ) == [(count,)]
    finally:
        query.stop()


def test_master_upserts_match_batch_result(
    run_roughly, spark, warehouse, awkward_tables
):
    initial_export = Export(spark, awkward_tables)
    for table in (CORE_CUSTOMER, CORE_PRODUCT):
        warehouse.append(table, initial_export.read(table))
    run_roughly(master_data.start_master_upserts, UPSERT_CALLS)
    actual = master_data.get_upserted_master_data(warehouse, initial_export)
    assert_results_equal(
        actual, run_reference_query("stream_master_upserts", awkward_tables)
    )
    invalid_call_ids = {
        (call[0],)
        for call in generate_edge_case_rows("upsert_calls")
        if None in call[3:5]
    }
    assert to_sorted_tuples(
        warehouse.read(get_quarantine_table(UPSERT_CALLS)).select("call_id")
    ) == sorted(invalid_call_ids)


@pytest.mark.parametrize(
    ("statement", "start", "inputs", "output"),
    [
        (
            "stream_hourly_intake",
            inbox.start_hourly_intake,
            [EDI_FILES],
            inbox.HOURLY_INTAKE,
        ),
        (
            "distinct_file_contents",
            inbox.start_resend_filter,
            [EDI_FILES],
            inbox.DISTINCT_FILES,
        ),
        (
            "stream_sender_sessions",
            inbox.start_sender_sessions,
            [EDI_FILES],
            inbox.SENDER_SESSIONS,
        ),
        ("stream_run_alerts", alerts.start_run_alerts, [RUN_LOG], alerts.RUN_ALERTS),
        (
            "stream_daily_supplier_sales",
            sales.start_daily_supplier_sales,
            [CORE_ORDER, CORE_ORDER_LINE],
            sales.DAILY_SUPPLIER_SALES,
        ),
    ],
)
def test_output_table_matches_batch_result(
    run_roughly, warehouse, awkward_tables, statement, start, inputs, output
):
    run_roughly(start, *inputs)
    expected = run_reference_query(statement, awkward_tables)
    assert_results_equal(warehouse.read(output).select(expected.column_names), expected)


def test_late_file_merges_two_sessions_across_midnight(feed, warehouse):
    for minutes in ([690, 750], [720]):
        feed.deliver(
            EDI_FILES,
            [
                (f"{minute}.edi", "a", minutes_after_noon(minute), b"x")
                for minute in minutes
            ],
        )
        runner.await_queries(
            inbox.start_sender_sessions(warehouse, feed.stream(EDI_FILES))
        )
    sessions = warehouse.read(inbox.SENDER_SESSIONS)
    assert to_sorted_tuples(sessions) == [
        ("a", minutes_after_noon(690), minutes_after_noon(750), 3, 3)
    ]


def test_alert_is_retracted_when_run_completion_arrives_late(feed, warehouse):
    def ingest_and_get_alerts(*rows):
        feed.deliver(RUN_LOG, rows)
        runner.await_queries(alerts.start_run_alerts(warehouse, feed.stream(RUN_LOG)))
        return to_sorted_tuples(
            warehouse.read(alerts.RUN_ALERTS).select("run_id", "alert")
        )

    assert ingest_and_get_alerts((1, minutes_after_noon(0), None, "STARTED")) == []
    assert ingest_and_get_alerts(
        (2, minutes_after_noon(60), minutes_after_noon(61), "SUCCESS")
    ) == [(1, "stuck")]
    assert (
        ingest_and_get_alerts(
            (1, minutes_after_noon(0), minutes_after_noon(5), "SUCCESS")
        )
        == []
    )
