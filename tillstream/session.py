"""SparkSession setup and configuration helpers."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.tillstream.batchBytes"
_BATCH_BYTES_PER_TASK = 256 * 2**20

# Streaming queries plan the same jobs in every micro-batch. A shared class loader and a larger
# codegen cache avoid recompilation, and disabling call site capture reduces JVM round trips.
_PLANNING_DEFAULTS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Config precedence: ``settings``, ``spark-submit``, then defaults."""
    submit_conf = _spark_submit_conf()
    defaults = {
        key: submit_conf.get(key, value) for key, value in _PLANNING_DEFAULTS.items()
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _spark_submit_conf() -> SparkConf:
    """Return the ``spark-submit`` config, which is only visible after connecting to its JVM."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
    return SparkConf()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the target task count, which may exceed an autoscaling cluster's current cores."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the file input size limit per micro-batch, which defaults to 256 MiB per task."""
    configured_size = spark.conf.get(BATCH_BYTES_SETTING, None)
    if configured_size:
        return _parse_bytes(configured_size)
    return _BATCH_BYTES_PER_TASK * parallelism(spark)


def _parse_bytes(size: str) -> int:
    match = re.fullmatch(r"(-?\d+)([kmgtp])?b?", size.strip().lower())
    if not match:
        raise ValueError(f"not a size in bytes: {size!r}")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")
