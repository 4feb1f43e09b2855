"""Streaming sinks that write to warehouse tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.joins import join_on_group
from forecourt.sources.files import read_json
from forecourt.sources.warehouse import Warehouse


class MicroBatchId(NamedTuple):
    """Unique identifier of a micro-batch. A new checkpoint restarts batch ids at 0, but also has a new query id."""

    query_id: str
    batch_id: int


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, MicroBatchId], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` on each micro-batch and checkpoints under the warehouse root."""
    checkpoint_dir = f"{warehouse.root}/checkpoints/{job_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            MicroBatchId(
                read_json(warehouse.spark, f"{checkpoint_dir}/metadata")["id"], batch_id
            ),
        )

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def append_idempotently(
    warehouse: Warehouse, table: str, batch_df: DataFrame, micro_batch_id: MicroBatchId
) -> None:
    """Append a micro-batch unless it is already committed, as happens if the stream stopped right after the write."""
    last_committed = warehouse.progress(table)
    if last_committed.get(
        "query_id", micro_batch_id.query_id
    ) != micro_batch_id.query_id or micro_batch_id.batch_id > last_committed.get(
        "batch_id", -1
    ):
        warehouse.append(table, batch_df, micro_batch_id._asdict())
    else:
        # The batch must still be executed so that upstream stateful operators commit their state.
        batch_df.write.format("noop").mode("append").save()


def append_writer(
    stream_df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Return a writer that appends the stream's rows to a table."""
    return foreach_batch_writer(
        stream_df,
        warehouse,
        table,
        lambda batch_df, micro_batch_id: append_idempotently(
            warehouse, table, batch_df, micro_batch_id
        ),
    )


def upsert_writer(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    partition_expr: Column,
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate by ``keys``, rewriting only the affected partitions."""

    def upsert(updates_df: DataFrame, _: MicroBatchId) -> None:
        def merge(existing_df: DataFrame) -> DataFrame:
            return join_on_group(
                existing_df, updates_df.select(*keys), keys, "left_anti"
            ).unionByName(updates_df)

        try:
            warehouse.update_parts(table, partition_expr, updates_df.persist(), merge)
        finally:
            updates_df.unpersist()

    return foreach_batch_writer(aggregated_df, warehouse, table, upsert, "update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
