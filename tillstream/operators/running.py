"""Running sums and maxima over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tillstream.workspace import materialize

Measure = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Measure],
    block: Column | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running window aggregates per key without sending each key to a single task.

    ``measures`` maps each output column to ``(F.sum | F.min | F.max, value)``. Each group is split
    into consecutive blocks that are scanned in parallel, each seeded with the aggregate of the
    preceding blocks. Only one summary row per block goes through the group-wide window.

    ``block`` must be non-decreasing in ``order`` and must bound the rows per block, for example a
    unique offset divided by a constant. If omitted, the blocks are range partitions, which adapt
    to any distribution at the cost of an extra shuffle.
    """
    df = df.withColumns({name: value for name, (_, value) in measures.items()})
    if block is None:
        # Range boundaries are sampled, so materialize the result to keep them stable.
        partitioned = df.repartitionByRange(*keys, *order)
        df = materialize(partitioned.withColumn("_block", spark_partition_id()))
    else:
        df = df.withColumn("_block", block)

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in measures.items()
        }

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*keys, "_block")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumns(aggregate_over(preceding_blocks))
        .withColumn("_opening", lit(True))
    )
    within_block = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(within_block))
        .where(col("_opening").isNull())
        .drop("_block", "_opening")
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers by ``order`` without a single-partition sort."""
    return with_running_aggregates(
        df, [], order, {output_col: (F.sum, lit(1).cast("bigint"))}
    )
