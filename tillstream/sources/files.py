"""Readers for CSV, JSON and text files, and for socket text streams."""

from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.functions.csv import DIALECT
from tillstream.operators.joins import join_lookup
from tillstream.schemas import LONG, extend
from tillstream.session import max_batch_bytes
from tillstream.workspace import materialize, ship_package


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with headers. If no schema is given, it is inferred in an extra pass.

    Missing and empty fields are null, extra fields are ignored, and ``NA`` is a literal string.
    """
    reader = spark.read.options(header=True, recursiveFileLookup=True, **DIALECT)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, landed_at, line_text)``."""
    return spark.read.text(path, recursiveFileLookup=True).select(*_line_columns())


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in a single pass as ``(file_name, split_start, line_text, line_no)``.

    Line numbers are 1-based within the split at byte offset ``split_start``. That is enough to find
    a header or locate a line and, unlike :func:`read_numbered_lines`, needs no materialization.
    """
    ship_package(spark)
    lines = spark.read.text(path, recursiveFileLookup=True)
    lines = lines.select("_metadata.file_path", "_metadata.file_block_start", "value")
    lines = lines.toDF("file_name", "split_start", "line_text")
    return lines.mapInArrow(
        _number_lines_within_splits, extend(lines.schema, line_no=LONG)
    )


def _number_lines_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_split, lines_seen = None, 0
    for batch in batches:
        split_starts = batch["split_start"].cast(pa.string())
        split_keys = pc.binary_join_element_wise(split_starts, batch["file_name"], " ")
        line_numbers = []
        # A task reads its splits sequentially, and value_counts preserves first-seen order.
        for split_key, line_count in zip(*split_keys.value_counts().flatten()):
            current_split, lines_seen = split_key, (
                lines_seen if split_key == current_split else 0
            )
            line_numbers.append(lines_seen + 1 + np.arange(line_count.as_py()))
            lines_seen += line_count.as_py()
        yield batch.append_column("line_no", pa.array(np.concatenate(line_numbers)))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, landed_at, line_text)`` with 1-based line numbers.

    Large files are still read in parallel: each task numbers the lines in its own splits, and those
    numbers are then offset by the line counts of the preceding splits.
    """
    split_key = ["file_name", "_split_start"]
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            *_line_columns(),
            col("_metadata.file_block_start").alias("_split_start"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("_split_start")
    )
    line_offsets = (
        lines.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.max("_serial").alias("last_serial"))
        .select(*split_key, (cumulative_lines - col("last_serial")).alias("_shift"))
    )
    line_no = (col("_serial") + col("_shift")).alias("line_no")
    joined_df = join_lookup(lines, line_offsets, split_key, spread=["_serial"])
    return joined_df.select("file_name", line_no, "landed_at", "line_text")


def _line_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
    ]


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a single ``(file_name, file_text)`` row.

    Spark lists zero-byte files but does not read them, so they are added from the file listing.
    """
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    contents = files.select("_metadata.file_path", col("content").cast("string"))
    contents = contents.toDF("file_name", "file_text")
    names = pa.array(
        [name.replace(":///", ":/", 1) for name in files.inputFiles()], pa.string()
    )
    empty_files = spark.createDataFrame(pa.table({"file_name": names})).join(
        contents, "file_name", "anti"
    )
    return contents.union(empty_files.withColumn("file_text", lit("")))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size and does not skip old files.

    By default Spark ignores a file that is moved in with a modification time over a week old.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes(spark), maxFileAge="36500d"
    )


def stream_file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Watch a directory and stream each new file once, as ``(source_file, line_text)``."""
    lines = file_stream_reader(spark).text(input_dir, recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("line_text")
    )


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream ``line_text`` from a watched directory or from ``socket://host:port``.

    The socket source uses one connection and cannot replay after a failure; use it only for testing.
    """
    url = urlsplit(source)
    if url.scheme != "socket":
        return stream_file_lines(spark, source).select("line_text")
    reader = spark.readStream.format("socket").options(host=url.hostname, port=url.port)
    return reader.load().toDF("line_text")
