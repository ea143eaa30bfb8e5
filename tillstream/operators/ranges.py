"""Range filters built from a batch's values, for skipping history via Parquet statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log2, percentile_approx, signum

Range = tuple[int, int]

_CELLS_PER_DOUBLING = 8


def covering_ranges(df: DataFrame, value: Column, max_ranges: int = 64) -> list[Range]:
    """Return up to ``max_ranges`` ranges covering each integer ``value``, split at the widest gaps.

    Values are grouped into about a thousand log-scale buckets by distance from the median. An
    outlier caused by clock skew or an old resent record therefore gets its own narrow range
    instead of widening the main one.
    """
    median = df.agg(percentile_approx(value, 0.5, 100)).first()[0]
    if median is None:
        return []
    distance = value.cast("double") - median
    bucket = F.round(_CELLS_PER_DOUBLING * signum(distance) * log2(1 + F.abs(distance)))
    bucket_bounds = (
        df.where(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    lows, highs = zip(*sorted(row[1:] for row in bucket_bounds.collect()))
    indices_by_gap = sorted(
        range(1, len(lows)), key=lambda index: highs[index - 1] - lows[index]
    )
    splits = sorted(indices_by_gap[: max_ranges - 1])
    return [
        (lows[start], highs[end - 1])
        for start, end in zip([0, *splits], [*splits, len(lows)])
    ]


def overlaps_any(ranges: list[Range], start_col: str, end_col: str) -> Column:
    """Build a pushdown filter that checks whether ``[start_col, end_col]`` overlaps any range."""
    predicates = (
        f"(`{end_col}` >= {low} AND `{start_col}` <= {high})" for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")
