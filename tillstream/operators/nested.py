"""Flattening of nested documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode


def prune_array_fields(array_col: str, fields: Sequence[str]) -> Column:
    """Select ``fields`` from an array of structs. Null elements become all-null structs.

    Spark pushes this nested column pruning down to the file scan. It cannot do so when multiple
    fields are selected after an explode, and would read and shuffle entire elements.
    """
    return arrays_zip(*(col(f"{array_col}.{name}").alias(name) for name in fields))


def flatten(
    df: DataFrame,
    header_cols: Sequence[Column | str],
    array_col: str,
    fields: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Explode an array of structs into rows of ``header_cols`` followed by the element's fields.

    Header columns may be nested paths and are named after their leaf field. Null and empty arrays
    produce no rows; a null element produces null fields. ``position`` names an optional column for
    the 1-based array index. Pass ``fields`` to select a subset of the element's fields.
    """
    elements = prune_array_fields(array_col, fields) if fields else col(array_col)
    exploded = df.select(*header_cols, posexplode(elements).alias("_index", "_item"))
    position_cols = [(col("_index") + 1).alias(position)] if position else []
    return exploded.select(*exploded.columns[:-2], *position_cols, "_item.*")
