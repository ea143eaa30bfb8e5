"""Running word statistics over a stream of lines.

By default, these jobs accept arbitrarily late data. Each upserts only the groups that a batch
changed into a keyed table, from which the complete result can be read at any time.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, hll_sketch_estimate, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.nulls import all_not_null
from tillstream.operators.sketches import distinct_sketch
from tillstream.plans.words import count_words, split_words
from tillstream.registry import query
from tillstream.schemas import LONG, STRING, TIMESTAMP, struct_schema
from tillstream.sinks.streams import (
    StreamRun,
    create_one_off_run,
    start_console_sink,
    start_upsert_sink,
)
from tillstream.sinks.tables import KeyedTable
from tillstream.sources.archive import restore_lines
from tillstream.sources.files import stream_lines
from tillstream.sources.tables import read_table, stream_table
from tillstream.workspace import scratch_folder


def word_count_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of cumulative counts maintained by :func:`start_word_count`."""
    return KeyedTable(spark, output, struct_schema(word=STRING, count=LONG), ["word"])


def start_word_count(
    lines: DataFrame, output: str | None, run: StreamRun
) -> StreamingQuery:
    """Write running word counts to a table, or to the console if ``output`` is None."""
    counts = count_words(lines)
    if output is None:
        return start_console_sink(counts, [desc("count"), "word"], "word-count", run)
    return start_upsert_sink(
        counts, word_count_table(lines.sparkSession, output), "word-count", run
    )


def hourly_counts(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_hourly_count`."""
    schema = struct_schema(window_start=TIMESTAMP, word=STRING, count=LONG)
    return KeyedTable(spark, output, schema, ["window_start", "word"])


def start_hourly_count(
    lines: DataFrame, output: str, run: StreamRun, lateness: str | None = None
) -> StreamingQuery:
    """Count words in one-hour tumbling windows on ``written_at``.

    By default every window stays open. A ``lateness`` such as ``"7 days"`` sets a watermark, which
    bounds the state by closing older windows and dropping late lines for them.
    """
    timestamped_lines = lines.where(all_not_null("written_at"))
    if lateness:
        timestamped_lines = timestamped_lines.withWatermark("written_at", lateness)
    counts = (
        split_words(timestamped_lines, "written_at")
        .groupBy(window("written_at", "1 hour"), "word")
        .count()
        .select(col("window.start").alias("window_start"), "word", "count")
    )
    return start_upsert_sink(
        counts, hourly_counts(lines.sparkSession, output), "hourly-words", run
    )


def vocabulary_sizes(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of :func:`start_vocabulary_size`."""
    schema = struct_schema(channel_name=STRING, tokens=LONG, distinct_words=LONG)
    return KeyedTable(spark, output, schema, ["channel_name"])


def start_vocabulary_size(
    lines: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Count tokens and estimate distinct words per channel with a fixed-size HyperLogLog sketch."""
    sizes = (
        split_words(lines, "channel_name")
        .groupBy("channel_name")
        .agg(
            count("*").alias("tokens"),
            hll_sketch_estimate(distinct_sketch("word")).alias("distinct_words"),
        )
    )
    return start_upsert_sink(
        sizes, vocabulary_sizes(lines.sparkSession, output), "vocabulary", run
    )


@query
def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored lines through the running word count, and return the final counts."""
    output, run = create_one_off_run(spark, "word-count")
    start_word_count(
        stream_table(spark, data_dir, "text_lines"), output, run
    ).awaitTermination()
    return word_count_table(spark, output).read()


@query
def word_count_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Exercise checkpoint recovery and return each word's count when stopped and after resuming.

    The first run processes lines whose ``written_at`` is null or before ``stop_at``.
    """
    lines = read_table(spark, data_dir, "text_lines")
    in_first_run = col("written_at").isNull() | (col("written_at") < lit(stop_at))
    input_dir = scratch_folder(spark, "inbox")
    output, run = create_one_off_run(spark, "word-count")

    def ingest_and_count(new_lines: DataFrame) -> DataFrame:
        restore_lines(new_lines, input_dir)
        start_word_count(stream_lines(spark, input_dir), output, run).awaitTermination()
        return word_count_table(spark, output).read()

    counts_at_stop = ingest_and_count(lines.where(in_first_run)).toDF(
        "word", "count_at_stop"
    )
    final_counts = ingest_and_count(lines.where(~in_first_run))
    return counts_at_stop.join(final_counts, "word", "right").fillna(
        {"count_at_stop": 0}
    )


@query
def word_count_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly word counts by event time, with late lines updating earlier windows."""
    output, run = create_one_off_run(spark, "hourly-words")
    start_hourly_count(
        stream_table(spark, data_dir, "text_lines"), output, run
    ).awaitTermination()
    return hourly_counts(spark, output).read()


@query
def vocabulary_size_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts and approximate distinct word counts per channel, using bounded state."""
    lines = stream_table(spark, data_dir, "text_lines")
    output, run = create_one_off_run(spark, "vocabulary")
    start_vocabulary_size(lines, output, run).awaitTermination()
    return vocabulary_sizes(spark, output).read()
