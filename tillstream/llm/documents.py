"""Helpers for processing documents in Arrow batches and joining per-row decisions back by key."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstream.llm.arrays import chunk_by_weight
from tillstream.workspace import ship_package

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""
    ship_package(df.sparkSession)
    column_names = df.columns
    # Use temporary positional names, because mapInArrow misparses column names that contain dots.
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(column_names))))
    return renamed_df.mapInArrow(
        lambda batches: func(batch.rename_columns(column_names) for batch in batches),
        schema,
    )


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to ``max_bytes`` of ``text`` to bound task memory. Texts are never split."""
    for batch in batches:
        for chunk in chunk_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    keep: Sequence[str],
    reads: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns followed by the ``schema`` columns, without a shuffle.

    ``compute_columns`` builds the new columns from a batch containing the ``reads`` columns. A new
    column replaces a ``keep`` column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_cols = [name for name in keep if name.lower() not in added_schema.names]
    output_cols = [*passthrough_cols, *added_schema.names]

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, slice_bytes):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(compute_columns(batch), arrow_types)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *columns], output_cols
            )

    input_df = docs.select(
        *map(column_named, dict.fromkeys([*passthrough_cols, *reads]))
    )
    return map_batches(
        input_df,
        append_columns,
        StructType([*(input_df.schema[n] for n in passthrough_cols), *added_schema]),
    )


def column_named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nesting."""
    return col("`" + name.replace("`", "``") + "`")


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null surrogate ``key`` for joining decisions back to their rows.

    Rows share a key only if all their columns are equal, so ids may be duplicated or null.
    """
    metadata = struct(*(column_named(name) for name in docs.columns if name != "text"))
    return concat_ws(":", "doc_id", xxhash64("text", to_json(metadata))).alias("key")


def join_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each decision to its source row on ``key``, adding the row as the struct ``doc``."""
    keyed_df = docs.select(row_key(docs), struct("*").alias("doc"))
    return keyed_df.dropDuplicates(["key"]).join(decisions, "key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once; Spark does not guarantee that inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]
