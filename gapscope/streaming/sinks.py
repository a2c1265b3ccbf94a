"""Exactly-once sinks that run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gapscope.execution import materialize
from gapscope.sources.storage import Folder


def append_stream(stream: DataFrame, store: Folder, name: str) -> DataFrame:
    """Append all available rows to a Parquet table and return it. The commit log hides uncommitted batches."""
    _run_until_complete(
        stream.writeStream.format("parquet").option("path", store.claim(name)),
        store,
        name,
    )
    return store.read_table(name, stream.schema)


def apply_stream(
    stream: DataFrame,
    store: Folder,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_fn`` with each micro-batch of new or updated rows and its ID. A restart may replay a batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(materialize(batch_df), batch_id)

    _run_until_complete(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), store, name
    )


def _run_until_complete(writer: DataStreamWriter, store: Folder, name: str) -> None:
    checkpointed_writer = writer.option(
        "checkpointLocation", store.location(f"{name}_checkpoint")
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
