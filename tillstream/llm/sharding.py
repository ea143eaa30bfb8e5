"""Document sharding by best-fit-decreasing bin packing, keeping each group in a single shard.

Spark computes a histogram of group sizes, and only that histogram is packed on the driver: ``B``
bytes allow fewer than ``sqrt(2 * B)`` distinct sizes, regardless of the document count. Spark then
ranks the groups within each size and looks up the shard for each rank.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    unhex,
)

from tillstream.llm.bin_packing import Placement, best_fit_decreasing, find_min_capacity
from tillstream.llm.documents import join_documents, row_key
from tillstream.operators.joins import join_lookup
from tillstream.operators.running import with_running_aggregates
from tillstream.workspace import materialize

_RANKS_PER_BLOCK = 1024


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return a manifest with ``(key, doc_id, size, text_crc32, shard, slot)`` for every row.

    Pass either a shard ``capacity`` in bytes, to pack into few shards, or a number of ``shards``, to
    use the smallest capacity that stays within that count. A row's size is its UTF-8 byte length
    plus one for a separator; null text has no bytes, so its checksum is 0.

    Rows with the same ``group`` (the text by default) get adjacent slots in one shard; nulls form
    one group. A group that exceeds the capacity gets its own shard. Slots are contiguous from 0, and
    duplicate rows each get a slot. Ties are broken by group hash and then by id, so the manifest is
    deterministic. Other columns may have any name, and empty input produces an empty manifest.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    group_key = (col("text") if group is None else group).cast("string")
    text_bytes = coalesce("text", lit("")).cast("binary")
    rows = materialize(
        docs.select(
            row_key(docs),
            "doc_id",
            (length(text_bytes).cast("bigint") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(coalesce(sha2(group_key, 256), lit(""))).alias("group"),
            monotonically_increasing_id().alias("row"),
        )
    )
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size")))
    size_counts = groups.groupBy("size").count().toArrow()
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )

    assigned = join_lookup(
        rows, _assign_groups_to_shards(groups, placements), ["group"], ["row"]
    )
    manifest = _with_row_index(
        assigned, "shard", ["group", "doc_id", "key", "row"], "slot"
    )
    return manifest.select("key", "doc_id", "size", "text_crc32", "shard", "slot")


def join_shard_manifest(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the manifest's ``shard`` and ``slot`` columns to ``docs``, overwriting them if present."""
    joined = join_documents(manifest.select("key", "shard", "slot"), docs)
    sharded_doc = (
        col("doc").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return joined.select(sharded_doc.alias("doc")).select("doc.*")


def write_shards(sharded_docs: DataFrame, output_path: str) -> None:
    """Write the output of :func:`join_shard_manifest` as Parquet, partitioned by shard.

    ``output_path`` must not already exist. Each file holds consecutive slots.
    """
    partitioned = sharded_docs.repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path)


def _assign_groups_to_shards(
    groups: DataFrame, placements: list[Placement]
) -> DataFrame:
    """Range-join group ranks to placements, bucketing ranks to avoid skew on common sizes."""
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    table = pa.table(list(zip(*placements)) or [[]] * len(schema), schema=schema)

    def to_block(rank_col: str) -> Column:
        return floor(col(rank_col) / _RANKS_PER_BLOCK)

    plan = groups.sparkSession.createDataFrame(table)
    plan = plan.withColumn(
        "block", explode(sequence(to_block("first"), to_block("last")))
    )
    ranked = _with_row_index(groups, "size", ["group"], "rank").withColumn(
        "block", to_block("rank")
    )
    return (
        ranked.join(plan, ["size", "block"])
        .where(col("rank").between(col("first"), col("last")))
        .select("group", col("bin").cast("int").alias("shard"))
    )


def _with_row_index(
    df: DataFrame, partition_col: str, order: list[str], output_col: str
) -> DataFrame:
    numbered = with_running_aggregates(
        df, [partition_col], order, {output_col: (F.sum, lit(1).cast("bigint"))}
    )
    return numbered.withColumn(output_col, col(output_col) - 1)
