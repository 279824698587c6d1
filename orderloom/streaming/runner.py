"""Run streaming queries that write to a warehouse in replay-safe micro-batches.

None of these jobs sets a watermark: orders, files and calls are processed however late they arrive.
Their state is therefore designed to grow with the number of keys rather than rows. On a cluster,
use the RocksDB state store by setting ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.scratch import materialize_table, temporary_steps
from orderloom.warehouse.store import Warehouse

BatchWriter = Callable[[DataFrame, str], None]


def start_stream(
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    write_batch: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Pass each non-empty micro-batch of new or changed rows to ``write_batch``, with a label.

    The checkpoint is stored in the warehouse under ``name``. On restart, Spark replays the
    uncommitted batch with the same label, so ``write_batch`` must either be idempotent or tag its
    writes with that label. ``every`` is a trigger interval such as ``"1 minute"``; without it the
    query processes all available data and stops.
    """
    spark = warehouse.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id keeps labels unique if the checkpoint is ever deleted.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_steps(spark):
            rows = materialize_table(batch, spark)
            if not rows.isEmpty():
                write_batch(rows, f"{name}-{query_id[:8]}-{batch_id:08d}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{warehouse.location}/progress/{name}")


def union_totals_and_rows(totals: DataFrame, input_rows: DataFrame) -> DataFrame:
    """Union a streaming aggregate with its input rows, flagging aggregate rows as ``is_total``."""
    return totals.selectExpr("*", "true AS is_total").unionByName(
        input_rows.selectExpr("*", "false AS is_total"), allowMissingColumns=True
    )


def await_queries(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries if isinstance(queries, list) else [queries]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
