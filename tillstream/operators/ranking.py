"""Top-N rows per group.

Spark turns a ``row_number`` bound of up to 1,000 into a window group limit that also runs before
the shuffle, so a hot key shuffles only a few rows per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order`` descending with nulls last."""
    return top_n_per_key(df, keys, [desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )
