"""Batch and streaming readers for the stored Parquet tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream import fs
from tillstream.schemas import TABLE_SCHEMAS
from tillstream.session import max_batch_bytes, parallelism
from tillstream.sources.files import file_stream_reader
from tillstream.workspace import scratch_folder

_REPLAY_FILE_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file or a watched directory in micro-batches of bounded size."""
    if fs.is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return file_stream_reader(spark).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table in place, with no ordering guarantee."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Stream some or all columns of a stored table, with ``order`` non-decreasing across batches.

    Rows are range-partitioned into files once, and file modification times are set in that order.
    """
    target_file_bytes = min(max_batch_bytes(spark), _REPLAY_FILE_BYTES)
    num_files = math.ceil(
        fs.size_in_bytes(spark, table_path(data_dir, name)) / target_file_bytes
    )
    df = read_table(spark, data_dir, name).select(*columns or "*")
    replay_dir = f"{scratch_folder(spark, 'replay')}/rows"
    partitioned_df = df.repartitionByRange(max(num_files, parallelism(spark)), *order)
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(replay_dir)
    for file in fs.list_dir(spark, replay_dir):
        if file.startswith("part-"):
            fs.set_modification_time(
                spark, f"{replay_dir}/{file}", 1000 * (1 + int(file.split("-")[1]))
            )
    return stream_parquet(spark, replay_dir, df.schema)
