"""Checkpointed streaming sinks that can be stopped at any time and resumed.

``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If omitted, the query processes all
available data and then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.sources.workspace import Workspace


def append_to_table(
    stream_df: DataFrame,
    workspace: Workspace,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the stream to a table, relying on Spark's file commit log for exactly-once writes."""
    workspace.create_schema()
    writer = _build_checkpointed_writer(stream_df, workspace, table, trigger_interval)
    return writer.toTable(
        workspace.qualified(table), workspace.table_format, path=workspace.path(table)
    )


def for_each_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its batch ID.

    ``write_batch`` must be idempotent because a batch can be replayed after a restart.
    """
    return (
        _build_checkpointed_writer(
            stream_df, workspace, checkpoint_name, trigger_interval
        )
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .start()
    )


def _build_checkpointed_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", workspace.path(f"stream_checkpoints/{checkpoint_name}")
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
