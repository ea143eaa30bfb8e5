"""Bounded-memory sketches for frequent items and distinct counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count.
_SKETCH_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], item_col: str, min_share: float
) -> DataFrame:
    """Find the ``item_col`` values in at least ``min_share`` of each key's rows, in one pass.

    Returns the keys, ``item_col``, ``estimate`` and the key's exact ``row_count``. The estimation
    error is at most ``min_share / 4`` of the row count, so every value that reaches ``min_share``
    is reported, and none below ``min_share / 2``. ``item_col`` must not contain nulls.
    """
    num_counters = lit(math.ceil(_SKETCH_ERROR_FACTOR / (min_share / 4)))
    threshold = 0.75 * min_share
    partial_sketch = call_function(
        "approx_top_k_accumulate", col(item_col), num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_share))
    )

    # Merge in two stages so that no task receives a sketch from every input partition.
    sketches = (
        df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*keys, "_merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("row_count"))
        .groupBy(*keys, lit("no group without rows"))
        .agg(top_items.alias("leaders"), F.sum("row_count").alias("row_count"))
    )
    estimates = sketches.select(
        *keys, inline("leaders").alias(item_col, "estimate"), "row_count"
    )
    return estimates.where(col("estimate") >= threshold * col("row_count"))
