"""Batch writers for Parquet tables."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter

from tillstream import fs
from tillstream.session import default_settings


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_status(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table partitioned by ``status`` in a single pass and read it back."""
    with default_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        df.write.partitionBy("status").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_atomically(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> None:
    """Write a new Parquet directory atomically.

    Files are written to a staging directory that Spark's readers ignore, which is then renamed.
    """
    staging_path = f"{path.rpartition('/')[0]}/_pending/{uuid.uuid4().hex}"
    df.write.options(**options or {}).parquet(staging_path)
    fs.rename(df.sparkSession, staging_path, path)


def partition_overwrite_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(partition_column).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")
