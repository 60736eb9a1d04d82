"""Helpers for reading file streams and publishing each micro-batch to the state exactly once."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vaultloom.plans.running import Run
from vaultloom.schemas import Table
from vaultloom.sources.scratch import materialized
from vaultloom.sources.storage import Storage


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch; unlimited if unset.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_input_stream(run: Run, table: Table, trigger_config: Pace) -> DataFrame:
    """Read an input table as a file stream."""
    spark, path = run.spark, run.inputs.path(table)
    if Storage(spark, path).is_file(path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(table.schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(path)


def build_stream_writer(
    run: Run, stream_df: DataFrame, name: str, trigger_config: Pace
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to the state directory."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{run.state.root}/checkpoints/{name}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def publish_batches(
    run: Run,
    stream_df: DataFrame,
    name: str,
    stage_batch: Callable[[Run, DataFrame], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``stage_batch`` on each micro-batch and publishes the changes.

    The batch ID is committed with the tables, which makes writes idempotent: an already committed
    batch that Spark replays after a restart is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once and downstream joins can
        # use adaptive query execution, which is disabled in a stateful query's own session.
        with materialized(run.spark, batch_df) as materialized_df:
            state = run.state.reopened()
            if batch_id > state.marks.get(name, -1):
                stage_batch(replace(run, state=state), materialized_df)
                state.marks[name] = batch_id
                state.publish()

    return (
        build_stream_writer(run, stream_df, name, trigger_config)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )
