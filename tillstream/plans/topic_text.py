"""Publish text lines as messages and dump topics back to text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    shiftright,
    substr,
    substring_index,
    when,
)

from tillstream.functions.text import utf8_text
from tillstream.operators.running import with_running_aggregates
from tillstream.registry import query
from tillstream.schemas import LONG
from tillstream.sinks.topics import DEFAULT_PARTITIONS, publish, read_published
from tillstream.sources.tables import read_table
from tillstream.workspace import new_path

KEY_SEPARATOR = ":"
KEYED_TOPICS = ("bankbranch",)


def publish_lines(
    lines: DataFrame,
    target: str,
    quarantine_path: str,
    keyed_topics: Sequence[str] = KEYED_TOPICS,
    separator: str = KEY_SEPARATOR,
    order: Sequence[str] = ("line_id",),
) -> None:
    """Publish each ``line_text`` to its ``topic``, ordered by the ``order`` columns.

    For keyed topics, lines are split into key and value at the first separator, and lines without
    one are quarantined. For unkeyed topics, the whole line is the value and the key is null. With
    a directory target, unkeyed topics use a single partition to preserve line order.
    """
    line = col("line_text")
    is_keyed = col("topic").isin(*keyed_topics)
    is_rejected = is_keyed & ~line.contains(separator)

    key = substring_index(line, separator, 1)
    value = substr(line, length(key) + len(separator) + 1)
    messages = lines.where(~is_rejected).withColumns(
        {"key": when(is_keyed, key), "value": when(is_keyed, value).otherwise(line)}
    )
    lines.where(is_rejected).write.mode("append").parquet(quarantine_path)
    publish(
        messages.drop("line_text"),
        target,
        order,
        when(is_keyed, DEFAULT_PARTITIONS).otherwise(1),
    )


def format_records(
    records: DataFrame,
    keyed_topics: Sequence[str] = KEYED_TOPICS,
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Format each record's value as a ``line``, prefixed with key and separator for keyed topics.

    A null key or value is rendered as ``null``. The line is null if a rendered field is not UTF-8.
    """

    def format_field(col_name: str) -> Column:
        return when(col(col_name).isNull(), "null").otherwise(utf8_text(col(col_name)))

    keyed_line = concat(
        format_field("msg_key"), lit(separator), format_field("msg_value")
    )
    line = when(col("topic").isin(*keyed_topics), keyed_line).otherwise(
        format_field("msg_value")
    )
    return records.select("topic", "partition_id", "msg_offset", line.alias("line"))


def write_dump(formatted: DataFrame, output_path: str) -> None:
    """Write formatted records as text, partitioned by ``topic`` and ``partition_id``.

    Large partitions are split by offset range, so file name order matches offset order.
    """
    sort_cols = ["topic", "partition_id", "msg_offset"]
    ordered = (
        formatted.where(col("line").isNotNull())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    ordered.drop("msg_offset").write.partitionBy("topic", "partition_id").text(
        output_path
    )


def _publish_pending_lines(spark: SparkSession, data_dir: str) -> str:
    base_path = new_path(spark, "published-lines")
    lines = read_table(spark, data_dir, "producer_lines")
    publish_lines(lines, f"{base_path}/topics", f"{base_path}/quarantine")
    return f"{base_path}/topics"


@query
def lines_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending lines in bulk, with keys for keyed topics, and return the messages."""
    return read_published(spark, _publish_pending_lines(spark, data_dir), line_id=LONG)


@query
def lines_publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending lines and read them back with offsets and per-key sequence numbers."""
    topics_path = _publish_pending_lines(spark, data_dir)
    records = read_published(
        spark, topics_path, line_id=LONG, partition_id=LONG, msg_offset=LONG
    )
    aggregates = {"key_seq": (F.sum, lit(1))}
    offset_block = shiftright("msg_offset", 18)
    line = concat_ws(KEY_SEPARATOR, "key", "value").alias("line")
    return with_running_aggregates(
        records, ["topic", "key"], ["msg_offset"], aggregates, offset_block
    ).select("line_id", "topic", "partition_id", "msg_offset", "key", "key_seq", line)


@query
def messages_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump every topic as text from the earliest offset, and return the formatted records."""
    formatted = format_records(read_table(spark, data_dir, "topic_records"))
    write_dump(formatted, new_path(spark, "topic-dump"))
    return formatted
