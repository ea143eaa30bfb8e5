"""Consumer group offset management: lag, replay and offset resets.

The inputs are topic records and the log of committed offsets. Nothing here modifies a broker or the
commit log; a reset produces a table of new positions to replay from, or for an operator to apply.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from tillstream.operators.joins import join_lookup
from tillstream.operators.running import with_running_aggregates
from tillstream.registry import query
from tillstream.sinks.files import write_table
from tillstream.sources.tables import read_table
from tillstream.sources.topics import PARTITION_KEY
from tillstream.workspace import materialize, new_path

CONSUMER_KEY = ["group_name", *PARTITION_KEY]


def filter_by_group_and_topic(
    records: DataFrame, commits: DataFrame, group: str | None, topic: str | None
) -> tuple[DataFrame, DataFrame]:
    """Filter records by topic, and commits by group and topic. ``None`` disables a filter."""
    if topic is not None:
        records, commits = (
            df.where(col("topic") == topic) for df in (records, commits)
        )
    return records, (
        commits if group is None else commits.where(col("group_name") == group)
    )


def log_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the ``first_offset`` and exclusive ``end_offset`` of each non-empty partition."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def clamp_to_log_range(position: Column) -> Column:
    """Clamp a position to the retained offset range."""
    return least(greatest(position, "first_offset"), "end_offset")


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the next offset to read (``position``) from the latest commit per group and partition."""
    return commits.groupBy(*CONSUMER_KEY).agg(
        max_by("next_offset", "commit_id").alias("position")
    )


def assignments(partitions: DataFrame, positions: DataFrame) -> DataFrame:
    """Pair each group with all ``partitions`` of the topics for which it has a position."""
    return positions.select("group_name", "topic").distinct().join(partitions, "topic")


def records_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each ``position`` to its partition's records at or after it; null matches all records."""
    joined = join_lookup(records, positions, PARTITION_KEY, spread=["msg_offset"])
    return joined.where(
        col("position").isNull() | (col("msg_offset") >= col("position"))
    )


def unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each group's unread records, tagged with its ``group_name``."""
    assigned = assignments(records.select(*PARTITION_KEY).distinct(), positions)
    assigned = assigned.join(positions, CONSUMER_KEY, "left")
    return records_from_positions(records, assigned).select(
        "group_name", *records.columns
    )


def _consumer_progress(
    records: DataFrame, commits: DataFrame, shift: int = 0
) -> DataFrame:
    """Return the offset range and ``unread`` count from ``position + shift`` per group and partition.

    A single scan reduces the log to a bitmap with one word per 64 offsets. The number of records
    before a position is the cumulative bit count through its word, minus that word's set bits at or
    after the position. The cost scales with records + groups rather than records * groups.
    """
    offset = col("msg_offset")
    start_offset = col("position") + shift
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_index(offset))
    bitmap_words = materialize(
        records.groupBy(*PARTITION_KEY, shiftright(offset, 6).alias("word")).agg(
            bit_or(bit_mask).alias("bits"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
    )
    partition_stats = bitmap_words.groupBy(*PARTITION_KEY).agg(
        F.min("first").alias("first_offset"),
        (F.max("last") + 1).alias("end_offset"),
        F.sum(bit_count("bits")).alias("records"),
    )

    # Bitmap rows have a null group_name, so they sort before the positions in the same word.
    positions = committed_positions(commits).withColumn(
        "word", shiftright(start_offset, 6)
    )
    running_aggs = {
        "counted": (F.sum, bit_count("bits").cast("bigint")),
        "latest": (F.max, when(col("bits").isNotNull(), struct("word", "bits"))),
    }
    timeline = bitmap_words.drop("first", "last").unionByName(
        positions, allowMissingColumns=True
    )
    block = shiftright("word", 18)
    timeline = with_running_aggregates(
        timeline, PARTITION_KEY, ["word", "group_name"], running_aggs, block
    )
    word_bits = when(col("latest.word") == col("word"), col("latest.bits")).otherwise(0)
    unread_in_word = bit_count(
        call_function("shiftrightunsigned", word_bits, _bit_index(start_offset))
    )
    consumed = timeline.where(col("position").isNotNull()).select(
        *CONSUMER_KEY, "position", (col("counted") - unread_in_word).alias("passed")
    )
    unread = coalesce("records", lit(0)) - coalesce("passed", lit(0))
    return (
        assignments(partition_stats, positions)
        .join(consumed, CONSUMER_KEY, "full")
        .withColumn("unread", unread)
    )


def _bit_index(offset: Column) -> Column:
    return offset.bitwiseAND(63).cast("int")


def lag_report(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the offset ``lag`` and count of ``unread`` retained records per group and partition.

    The two differ when the log has offset gaps or the position is out of range.
    """
    return _consumer_progress(records, commits).select(
        *CONSUMER_KEY,
        col("position").alias("current_offset"),
        "end_offset",
        (col("end_offset") - col("position")).alias("lag"),
        "unread",
    )


def shift_positions(records: DataFrame, commits: DataFrame, shift: int) -> DataFrame:
    """Shift each committed position by ``shift`` offsets, clamped to the retained offset range."""
    new_position = clamp_to_log_range(col("position") + shift)
    progress = _consumer_progress(records, commits, shift)
    return progress.where(
        col("position").isNotNull() & col("records").isNotNull()
    ).select(
        *CONSUMER_KEY,
        col("position").alias("old_position"),
        new_position.alias("new_position"),
        col("unread").alias("pending"),
    )


def reset_to_earliest(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Reset each group to the earliest retained offsets; ``reread`` counts records already consumed."""
    progress = _consumer_progress(records, commits)
    return progress.where(col("records").isNotNull()).select(
        *CONSUMER_KEY,
        col("position").alias("old_position"),
        col("first_offset").alias("new_position"),
        col("records").alias("pending"),
        (col("records") - col("unread")).alias("reread"),
    )


def offsets_for_time(records: DataFrame, moment: datetime) -> DataFrame:
    """Return each partition's start offset for replaying all records at or after ``moment``.

    Timestamps can be out of order, so ``pending_older`` counts replayed records before ``moment``.
    """
    offset = col("msg_offset")
    is_older = col("msg_time") < lit(moment)
    position = coalesce(F.min(when(~is_older, offset)), F.max(offset) + 1)
    start_offsets = records.groupBy(*PARTITION_KEY).agg(position.alias("start_offset"))
    is_pending = offset >= col("start_offset")
    return (
        join_lookup(records, start_offsets, PARTITION_KEY, spread=["msg_offset"])
        .groupBy(*PARTITION_KEY, "start_offset")
        .agg(
            count_if(is_pending).alias("pending"),
            count_if(is_pending & is_older).alias("pending_older"),
        )
    )


def lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each commit with the log end offset and lag at commit time, and a rewind flag.

    Records and commits are unioned into one timeline per partition, where the log end offset is
    a running maximum. This avoids a range join between commits and earlier records.
    """
    last_commit = (F.max, struct("commit_id", "next_offset"))
    commit_events = with_running_aggregates(
        commits,
        CONSUMER_KEY,
        ["commit_id"],
        {"previous": last_commit},
        block=shiftright("commit_id", 20),
        include_current=False,
    ).select(
        "commit_id",
        *CONSUMER_KEY,
        "next_offset",
        col("committed_at").alias("moment"),
        (col("next_offset") < col("previous.next_offset"))
        .eqNullSafe(True)
        .alias("rewound"),
    )
    record_events = records.select(
        *PARTITION_KEY,
        col("msg_time").alias("moment"),
        (col("msg_offset") + 1).alias("end_offset"),
    )

    # Records have a null commit_id, so they sort before commits with the same timestamp.
    timeline = with_running_aggregates(
        commit_events.unionByName(record_events, allowMissingColumns=True),
        PARTITION_KEY,
        ["moment", "commit_id", "end_offset"],
        {"end_offset": (F.max, col("end_offset"))},
    )
    lag = (col("end_offset") - col("next_offset")).alias("lag")
    return timeline.where(col("commit_id").isNotNull()).select(
        "commit_id", *CONSUMER_KEY, "next_offset", "end_offset", lag, "rewound"
    )


def read_records_and_commits(
    spark: SparkSession,
    data_dir: str,
    group: str | None = None,
    topic: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the stored records and commits, optionally filtered by group and topic."""
    records = read_table(spark, data_dir, "topic_records")
    return filter_by_group_and_topic(
        records, read_table(spark, data_dir, "offset_commits"), group, topic
    )


@query
def topic_replay(
    spark: SparkSession,
    data_dir: str,
    group: str | None = None,
    topic: str | None = None,
    reset: str | None = None,
) -> DataFrame:
    """Return each consumer group's unread records, with hex-encoded keys and values.

    ``reset`` is the path of a table written by a rewind or reset, used instead of the commits.
    """
    records, commits = read_records_and_commits(spark, data_dir)
    if reset is None:
        positions = committed_positions(commits)
    else:
        positions = spark.read.parquet(reset).select(*CONSUMER_KEY, "new_position")
    records, positions = filter_by_group_and_topic(
        records, positions.toDF(*CONSUMER_KEY, "position"), group, topic
    )
    return unread_records(records, positions).select(
        *CONSUMER_KEY,
        "msg_offset",
        "msg_time",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


@query
def topic_lag(
    spark: SparkSession,
    data_dir: str,
    group: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Report consumer lag per group and partition."""
    return lag_report(*read_records_and_commits(spark, data_dir, group, topic))


@query
def topic_rewind(
    spark: SparkSession,
    data_dir: str,
    shift: int = -2,
    group: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Write shifted positions (two offsets back by default) with the count of records to replay."""
    positions = shift_positions(
        *read_records_and_commits(spark, data_dir, group, topic), shift
    )
    return write_table(positions, new_path(spark, "shifted-positions"))


@query
def topic_reset_to_earliest(
    spark: SparkSession,
    data_dir: str,
    group: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Write the earliest retained positions with the count of records that would be reprocessed."""
    positions = reset_to_earliest(
        *read_records_and_commits(spark, data_dir, group, topic)
    )
    return write_table(positions, new_path(spark, "earliest-positions"))


@query
def topic_reset_to_time(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the offsets for replaying each partition from a timestamp after an incident."""
    return offsets_for_time(read_table(spark, data_dir, "topic_records"), moment)


@query
def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag at the time of each commit and flag rewinds."""
    return lag_history(*read_records_and_commits(spark, data_dir))
