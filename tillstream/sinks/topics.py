"""Publish ``(topic, key, value)`` messages to Kafka or to a directory that emulates it.

The target is ``kafka://host:port`` or a path. In both cases, messages with the same key go to the
same partition, sorted by the ``order`` columns, the last of which is a sequence number.

A directory target stores topic records with partitions and contiguous offsets, so any topic job can
read it. Unlike Kafka, it also preserves extra columns.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from tillstream import fs
from tillstream.operators.joins import join_lookup
from tillstream.operators.running import with_running_aggregates
from tillstream.schemas import (
    INT,
    LONG,
    STRING,
    TOPIC_RECORD_SCHEMA,
    extend,
    struct_schema,
)
from tillstream.sinks.streams import (
    OutputInUseError,
    StreamRun,
    start_foreach_batch,
    start_query,
)
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.topics import KAFKA_SCHEME, PARTITION_KEY
from tillstream.workspace import cached

DEFAULT_PARTITIONS = 6

_BLOCK_BITS = 16
_LOG_APPEND_TIME = 1
_LOG_RECORD_SCHEMA = extend(TOPIC_RECORD_SCHEMA, partitions=INT)
_END_OFFSET_SCHEMA = struct_schema(
    topic=STRING, partition_id=LONG, partitions=INT, end_offset=LONG
)


def publish(
    messages: DataFrame,
    target: str,
    order: Sequence[str],
    num_partitions: Column | int = DEFAULT_PARTITIONS,
) -> None:
    """Publish a batch of messages to their topics. Writes to a directory are atomic.

    In a directory target, a topic's partition count is fixed by the first write to that topic.
    """
    spark = messages.sparkSession
    if target.startswith(KAFKA_SCHEME):
        _send_to_kafka(messages, target, order)
    elif any(name.startswith("_stream_") for name in fs.list_dir(spark, target)):
        raise OutputInUseError(
            f"{target} belongs to a stream, which numbers its own batches"
        )
    else:
        batch_id = (
            max(AppendTable(spark, target, _LOG_RECORD_SCHEMA).batches(), default=-1)
            + 1
        )
        _append_to_folder(messages, batch_id, target, order, num_partitions)


def start_publishing(
    messages: DataFrame,
    target: str,
    order: Sequence[str],
    name: str,
    run: StreamRun,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> StreamingQuery:
    """Publish a stream of messages: at least once to Kafka, exactly once to a directory."""
    if target.startswith(KAFKA_SCHEME):
        send_batch = partial(_send_to_kafka, target=target, order=order)
        writer = messages.writeStream.foreachBatch(
            lambda batch_df, _: send_batch(batch_df)
        )
        return start_query(messages.sparkSession, writer, name, run, None)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _append_to_folder(batch_df, batch_id, target, order, num_partitions)

    return start_foreach_batch(messages, append_batch, target, name, run)


def read_published(
    spark: SparkSession, path: str, **extra_columns: DataType
) -> DataFrame:
    """Read the messages published to a directory, casting key and value to strings."""
    records = AppendTable(
        spark, path, extend(TOPIC_RECORD_SCHEMA, **extra_columns)
    ).read()
    string_columns = [
        col(f"msg_{name}").cast("string").alias(name) for name in ("key", "value")
    ]
    return records.select(*extra_columns, "topic", *string_columns)


def _routing_key(order: Sequence[str]) -> Column:
    """Hash the message key. For null keys, hash the ``order`` columns instead to avoid skew."""
    return when(col("key").isNull(), xxhash64(*order)).otherwise(xxhash64("key"))


def _send_to_kafka(messages: DataFrame, target: str, order: Sequence[str]) -> None:
    """Send each key's messages from a single task, as Kafka only preserves order per producer."""
    sorted_df = messages.repartition(_routing_key(order)).sortWithinPartitions(*order)
    encoded_df = sorted_df.select(
        "topic", *(col(name).cast("binary") for name in ("key", "value"))
    )
    servers = target.removeprefix(KAFKA_SCHEME)
    encoded_df.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def _append_to_folder(
    messages: DataFrame,
    batch_id: int,
    path: str,
    order: Sequence[str],
    num_partitions: Column | int,
) -> None:
    """Append topic records, assigning offsets in blocks to parallelize within a topic partition."""
    spark = messages.sparkSession
    end_offsets = _read_end_offsets(messages.sparkSession, path, batch_id)
    df = messages
    count = lit(num_partitions)
    start_offset = lit(0)
    if end_offsets is not None:
        partition_counts = end_offsets.select("topic", "partitions").distinct()
        df = join_lookup(df, partition_counts, ["topic"], order, "left")
        count = coalesce("partitions", count)
        start_offset = coalesce("end_offset", start_offset)
    df = df.withColumns(
        {"partitions": count, "partition_id": pmod(_routing_key(order), count)}
    )

    block = struct(*order[:-1], shiftright(order[-1], _BLOCK_BITS))
    df = with_running_aggregates(
        df, PARTITION_KEY, order, {"sent": (F.sum, lit(1))}, block
    )
    if end_offsets is not None:
        df = join_lookup(
            df, end_offsets.drop("partitions"), PARTITION_KEY, order, "left"
        )
    records = df.select(
        *(col(name).cast("binary").alias(f"msg_{name}") for name in ("key", "value")),
        *PARTITION_KEY,
        (start_offset + col("sent") - 1).alias("msg_offset"),
        current_timestamp().alias("msg_time"),
        lit(_LOG_APPEND_TIME).alias("time_type"),
        "partitions",
        *messages.drop("topic", "key", "value").columns,
    )
    AppendTable(spark, path, records.schema).append(records, batch_id)


def _read_end_offsets(
    spark: SparkSession, path: str, batch_id: int
) -> DataFrame | None:
    """Update and return the end offsets before ``batch_id``, scanning only the previous batch."""
    log_table = AppendTable(spark, path, _LOG_RECORD_SCHEMA)
    previous_ids = log_table.batches(batch_id)
    if not previous_ids:
        return None
    offsets_table = KeyedTable(
        spark, f"{path}/_ends", _END_OFFSET_SCHEMA, PARTITION_KEY
    )
    by_partition = log_table.read_batch(previous_ids[-1]).groupBy(
        *PARTITION_KEY, "partitions"
    )
    offsets_table.upsert(
        by_partition.agg((F.max("msg_offset") + 1).alias("end_offset")),
        previous_ids[-1],
    )
    return offsets_table.read(before=batch_id)
