"""Exact medians of groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, percentile_approx, when

from tillstream.operators.joins import join_lookup


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    spread: Sequence[str],
    accuracy: int = 20_000,
) -> DataFrame:
    """Compute the exact median per key, averaging the two middle values for even-sized groups.

    The first pass uses approximate percentiles to find bounds guaranteed to contain the median.
    The second clamps values to those bounds and counts them, so only about ``6 / accuracy`` of a
    group's distinct values are sorted. Keys and values must be non-null. ``df`` is read twice.
    See :func:`join_lookup` for ``spread``.
    """
    margin = 3 / accuracy
    percentiles = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = df.groupBy(*keys).agg(
        percentiles[0].alias("_low"), percentiles[1].alias("_high")
    )

    clamped = least(greatest(value_col, "_low"), "_high").alias("_value")
    counts = join_lookup(df, bounds, keys, spread).groupBy(*keys, clamped).count()

    window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy("_value")),
            "_size": F.sum("count").over(window),
        }
    )
    midpoint_offset = 2 * col("_reached") - col("_size")
    lower = F.min(when(midpoint_offset >= 0, col("_value")))
    upper = F.min(when(midpoint_offset > 0, col("_value")))
    return cumulative_counts.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))
