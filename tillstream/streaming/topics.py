"""Streaming jobs that archive records from all topics and detect late records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    shiftright,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import total
from tillstream.functions.time import MINUTE_MS, timestamp_to_utc_date, millis_between
from tillstream.operators.running import with_running_aggregates
from tillstream.registry import query
from tillstream.schemas import (
    DATE,
    LONG,
    TIMESTAMP,
    TOPIC_RECORD_SCHEMA,
    extend,
    project_schema,
)
from tillstream.sinks.streams import (
    StreamRun,
    create_one_off_run,
    start_append_sink,
    start_foreach_batch,
)
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.tables import replay_in_order
from tillstream.sources.topics import PARTITION_KEY, stored_topics
from tillstream.workspace import cached

_RECORD_TIMESTAMP_SCHEMA = project_schema(
    TOPIC_RECORD_SCHEMA, [*PARTITION_KEY, "msg_offset", "msg_time"]
)


def start_archiver(records: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Archive every record unchanged and exactly once, partitioned by topic and UTC date.

    Rebalancing splits skewed dates across tasks, and prevents late records from creating one small
    file per task in every older date partition.
    """
    partition_cols = ["topic", "msg_day"]
    with_date = records.withColumn("msg_day", timestamp_to_utc_date(col("msg_time")))
    rebalanced = with_date.hint("rebalance", *partition_cols)
    return start_append_sink(
        rebalanced, output, "topic-archiver", run, partition_by=partition_cols
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the archived records, including the ``msg_day`` partition column."""
    return spark.read.schema(extend(TOPIC_RECORD_SCHEMA, msg_day=DATE)).parquet(output)


def find_late_records(records: DataFrame, tolerance_ms: int) -> DataFrame:
    """Return records more than ``tolerance_ms`` behind their partition's high-water mark.

    The high-water mark is the latest timestamp at any lower offset.
    """
    with_high_water = with_running_aggregates(
        records,
        PARTITION_KEY,
        ["msg_offset"],
        {"high_water": (F.max, col("msg_time"))},
        block=shiftright("msg_offset", 18),
        include_current=False,
    )
    lateness_us = unix_micros("high_water") - unix_micros("msg_time")
    late = with_high_water.where(lateness_us > tolerance_ms * 1000)
    return late.withColumn(
        "late_ms", millis_between(col("msg_time"), col("high_water"))
    )


def late_records(spark: SparkSession, output: str) -> AppendTable:
    """Return the side output table of :func:`start_lateness_monitor`."""
    return AppendTable(
        spark,
        f"{output}/late",
        extend(_RECORD_TIMESTAMP_SCHEMA, high_water=TIMESTAMP, late_ms=LONG),
    )


def start_lateness_monitor(
    records: DataFrame, output: str, run: StreamRun, tolerance_ms: int = 10 * MINUTE_MS
) -> StreamingQuery:
    """Append late records to a side output. Each partition's batches must arrive in offset order.

    State from earlier batches is stored as one row per partition, holding the maximum offset and
    the latest timestamp.
    """
    late_table = late_records(records.sparkSession, output)
    state_table = KeyedTable(
        records.sparkSession,
        f"{output}/high_water",
        _RECORD_TIMESTAMP_SCHEMA,
        PARTITION_KEY,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            high_water_marks = state_table.read(before=batch_id)
            _validate_offset_order(batch, high_water_marks)
            combined = batch.unionByName(high_water_marks)
            late_table.append(find_late_records(combined, tolerance_ms), batch_id)
            max_exprs = [F.max(name).alias(name) for name in ("msg_offset", "msg_time")]
            state_table.upsert(
                combined.groupBy(*PARTITION_KEY).agg(*max_exprs), batch_id
            )

    return start_foreach_batch(
        records.select(*_RECORD_TIMESTAMP_SCHEMA.names),
        apply_batch,
        output,
        "late-records",
        run,
    )


def _validate_offset_order(batch: DataFrame, high_water_marks: DataFrame) -> None:
    last_offsets = high_water_marks.select(
        *PARTITION_KEY, col("msg_offset").alias("reached")
    )
    start_offsets = batch.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("start")
    )
    if (
        violation := start_offsets.join(last_offsets, PARTITION_KEY)
        .where(col("start") <= col("reached"))
        .first()
    ):
        raise ValueError(f"records arrived out of offset order: {violation.asDict()}")


@query
def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics and return summary statistics per topic and day."""
    output, run = create_one_off_run(spark, "topic-archive")
    start_archiver(
        stored_topics(spark, data_dir).stream(), output, run
    ).awaitTermination()
    return (
        read_archive(spark, output)
        .groupBy("topic", "msg_day")
        .agg(
            count("*").alias("records"),
            count_if(col("msg_value").isNull()).alias("tombstones"),
            count_distinct("partition_id").alias("partitions"),
            total(octet_length("msg_key")).alias("key_bytes"),
            total(octet_length("msg_value")).alias("value_bytes"),
        )
    )


@query
def late_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records more than ten minutes behind the latest timestamp seen in their partition."""
    output, run = create_one_off_run(spark, "late-records")
    sort_cols = [*PARTITION_KEY, "msg_offset"]
    records = replay_in_order(
        spark, data_dir, "topic_records", sort_cols, _RECORD_TIMESTAMP_SCHEMA.names
    )
    start_lateness_monitor(records, output, run).awaitTermination()
    return late_records(spark, output).read()
