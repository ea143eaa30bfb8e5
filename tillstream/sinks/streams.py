"""Helpers for starting named, checkpointed streaming queries."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream import fs
from tillstream.session import default_settings, parallelism
from tillstream.sinks.tables import KeyedTable
from tillstream.workspace import new_path

logger = logging.getLogger(__name__)

AVAILABLE_NOW = "available-now"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OutputInUseError(RuntimeError):
    """Raised when an output directory and a checkpoint do not match."""


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger of a streaming query.

    ``trigger`` is an interval such as ``"1 minute"``, or ``AVAILABLE_NOW`` to process all available
    data and stop. ``None`` uses the job's default, usually to start a batch as soon as data arrives.
    """

    checkpoint: str
    trigger: str | None = None

    def by_default(self, trigger: str) -> Self:
        return replace(self, trigger=self.trigger or trigger)

    def branch(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def create_one_off_run(spark: SparkSession, label: str) -> tuple[str, StreamRun]:
    """Return a new output path and an ``AVAILABLE_NOW`` run with a new checkpoint."""
    run_dir = new_path(spark, label)
    return f"{run_dir}/output", StreamRun(f"{run_dir}/checkpoint", AVAILABLE_NOW)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    run: StreamRun,
    output_dir: str | None,
) -> StreamingQuery:
    """Start a query with a name that is unique to its checkpoint and stable across restarts."""
    stream_id = _bind_output_to_checkpoint(spark, run.checkpoint, output_dir)
    writer = writer.queryName(f"{name}-{stream_id[:8]}")
    if run.trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif run.trigger:
        writer = writer.trigger(processingTime=run.trigger)
    with default_settings(spark, _state_store_settings(spark)):
        query = writer.start(checkpointLocation=run.checkpoint)
    logger.info("started %s on the checkpoint %s", query.name, run.checkpoint)
    return query


def start_append_sink(
    stream: DataFrame,
    output_dir: str,
    name: str,
    run: StreamRun,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once semantics."""
    writer = (
        stream.writeStream.format(file_format)
        .outputMode("append")
        .option("path", output_dir)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_query(stream.sparkSession, writer, name, run, output_dir)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    run: StreamRun,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which writes under ``output_dir``."""
    writer = stream.writeStream.foreachBatch(process_batch)
    return start_query(stream.sparkSession, writer, name, run, output_dir)


def start_upsert_sink(
    agg_df: DataFrame, table: KeyedTable, name: str, run: StreamRun
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the changed groups."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits the aggregation state only if a retried batch is recomputed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start_query(agg_df.sparkSession, writer, name, run, table.path)


def start_console_sink(
    agg_df: DataFrame, order: Sequence[Column | str], name: str, run: StreamRun
) -> StreamingQuery:
    """Print the first rows of an aggregation's complete result after every batch.

    Unlike Spark's console sink, this collects only the rows that it prints.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch_df.orderBy(*order).show()

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(show_batch)
    return start_query(agg_df.sparkSession, writer, name, run, None)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store settings: changelog checkpointing and one partition per task."""
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
    }


def _bind_output_to_checkpoint(
    spark: SparkSession, checkpoint: str, output_dir: str | None
) -> str:
    """Bind an output directory to a single checkpoint and return their shared stream ID.

    Sinks skip committed batch IDs and checkpoints skip processed input, so a mismatched output
    directory and checkpoint would cause silent data loss.
    """
    id_file = f"{checkpoint}/stream_id"
    if not fs.exists(spark, id_file):
        fs.write_text(spark, id_file, uuid.uuid4().hex)
    stream_id = fs.read_text(spark, id_file)

    if output_dir and not fs.exists(spark, f"{output_dir}/_stream_{stream_id}"):
        if fs.list_dir(spark, output_dir):
            raise OutputInUseError(
                f"{output_dir} was not written from the checkpoint {checkpoint}"
            )
        if fs.list_dir(spark, f"{checkpoint}/offsets"):
            raise OutputInUseError(
                f"the checkpoint {checkpoint} belongs to another output"
            )
        fs.write_text(spark, f"{output_dir}/_stream_{stream_id}", checkpoint)
    return stream_id
