"""Sharded token id storage with per-shard Re-Pair compression and random access.

The output directory contains two Parquet tables, so Spark can commit them on any file system:

- ``shards``: one row per shard, with its ``doc_ids``, their token counts (``doc_tokens``) and the
  grammar: the number of ``terminals`` and the bit-packed ``rules``, expansion ``lengths`` and
  ``sequence``.
- ``starts``: the global token offset of each shard.
"""

from collections.abc import Collection
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.documents import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_text_batches,
)
from tillstream.llm.re_pair import Grammar, pack_bits, unpack_bits
from tillstream.llm.tokenizing import encoder_for
from tillstream.operators.joins import join_lookup
from tillstream.operators.running import with_running_aggregates
from tillstream.session import parallelism

_PACKED_COLUMNS = ("rules", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "terminals": pa.int64(),
        **dict.fromkeys(_PACKED_COLUMNS, pa.binary()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    output: str,
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id``, and write to a new directory in ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text. Documents are never split, so a larger one gets
    its own shard. A null text is treated as empty and produces only ``eos_id``. Rows with duplicate
    ids are all written, ordered by text, and null ids sort first. Other columns are ignored, and
    empty input produces empty files. The tokenizer file is read on the driver and broadcast.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shards(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, shard_bytes):
            token_ids, offsets = encoder_for(tokenizer_json.value).encode(batch["text"])
            grammar = Grammar.of(np.insert(token_ids, offsets[1:], eos_id))
            shard = {
                "n_tokens": len(token_ids) + len(batch),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets) + 1,
                "terminals": grammar.terminals,
                **{name: pack_bits(getattr(grammar, name)) for name in _PACKED_COLUMNS},
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    partitioned = docs.select("doc_id", "text").repartitionByRange(
        parallelism(spark), "doc_id"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    shards = map_batches(
        ordered, encode_shards, from_arrow_schema(_SHARD_SCHEMA)
    ).select(
        monotonically_increasing_id().alias("shard"),
        array_min("doc_ids").alias("min_doc_id"),
        array_max("doc_ids").alias("max_doc_id"),
        "*",
    )
    shards.write.parquet(f"{output}/shards", compression="zstd")

    sizes = spark.read.parquet(f"{output}/shards").select("shard", "n_tokens")
    ends = with_running_aggregates(
        sizes, [], ["shard"], {"end": (F.sum, col("n_tokens"))}
    )
    start = (col("end") - col("n_tokens")).alias("start")
    ends.select("shard", start).write.parquet(f"{output}/starts")


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` per document, optionally filtered by ``doc_ids``.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is the document's global token
    offset. With ``doc_ids``, only matching shards are read and only matching ranges decompressed.
    """
    shards = spark.read.parquet(f"{path}/shards")
    if doc_ids is not None:
        doc_ids = sorted(doc_ids)
        shards = shards.where(
            (col("max_doc_id") >= min(doc_ids, default=0))
            & (col("min_doc_id") <= max(doc_ids, default=0))
            & exists("doc_ids", lambda doc_id: doc_id.isin(doc_ids))
        )

    def decode_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_documents(batch[row : row + 1].to_pylist()[0], doc_ids)

    with_offsets = join_lookup(
        shards, spark.read.parquet(f"{path}/starts"), ["shard"], ["shard"]
    )
    return map_batches(with_offsets, decode_shards, from_arrow_schema(_DOCUMENT_SCHEMA))


def _decode_documents(shard: dict, requested_ids: list[int] | None) -> pa.RecordBatch:
    rules, lengths, sequence = (unpack_bits(shard[name]) for name in _PACKED_COLUMNS)
    grammar = Grammar(shard["terminals"], rules.reshape(-1, 2), lengths, sequence)
    doc_ids = pa.array(shard["doc_ids"], pa.int64())
    offsets = lengths_to_offsets(shard["doc_tokens"])
    starts, ends = offsets[:-1], offsets[1:]
    if requested_ids is None:
        tokens = np.split(grammar.expand(0, offsets[-1]), ends[:-1])
    else:
        selected = np.flatnonzero(
            pc.is_in(doc_ids, pa.array(requested_ids, pa.int64()))
        )
        doc_ids = doc_ids.take(selected)
        starts = starts[selected]
        ends = ends[selected]
        tokens = map(grammar.expand, starts, ends)
    columns = [
        doc_ids,
        shard["start"] + starts,
        ends - starts,
        [ids.tobytes() for ids in tokens],
    ]
    return pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
