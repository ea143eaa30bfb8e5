"""Directories for intermediate tables and ad hoc runs, on storage shared by all executors."""

import gc
import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstream import fs
from tillstream.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return context.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for an ad hoc run. It is not cleaned up automatically."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory for intermediate data, deleted when the application exits."""
    scratch_dir = new_path(spark, prefix)
    fs.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss."""
    return materialize_with_size(rows)[0]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the stored size in bytes."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), fs.size_in_bytes(spark, path)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    spark = rows.sparkSession
    with fs.temporary_folder(spark, new_path(spark, "table")) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC to free finished jobs' shuffle files ahead of Spark's 30-minute periodic GC."""
    gc.collect()
    spark._jvm.System.gc()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    fs.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(context)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
