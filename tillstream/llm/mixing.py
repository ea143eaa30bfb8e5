"""Weighted sampling of sources in fixed-size word blocks.

Each source's words are packed into numbered blocks. Every output shard samples a slot count per
source, and a pseudorandom permutation maps a source's n-th slot overall to a block. Each shard
derives its assignment from the seed alone, so shards are planned in parallel, and no block repeats
until every block of its source has been used. Planning shuffles only ids and counts; the text is
joined back at the end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.arrays import lengths_to_parent_indices, concat_ranges, splitmix64
from tillstream.llm.documents import Batches, join_documents, let, map_batches, row_key
from tillstream.llm.words import WORD_PATTERN
from tillstream.operators.joins import Lookup
from tillstream.operators.running import with_running_aggregates
from tillstream.session import parallelism
from tillstream.workspace import materialize

_FEISTEL_ROUNDS = 4
_SLOTS_SCHEMA = (
    "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint"
)


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``.

    ``packed`` has one row per input row. ``spans`` has one row per document span in a slot:
    ``shard, slot, epoch, offset`` (within the block), ``doc_id, first_word, n_words``.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``."""
        sampled_counts = self.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
        usage_df = self.packed.join(sampled_counts, "row", "left").fillna(0, "taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        Fully sampled documents are unchanged. Otherwise the text is the sampled spans, one per line.
        """
        sorted_spans = sort_array(collect_list(struct("first_word", "n_words")))
        doc_epochs = self.spans.groupBy("row", "key", "epoch").agg(
            when(F.sum("n_words") < F.max("size"), sorted_spans).alias("stretches")
        )
        sampled_text = array_join(_extract_span_texts(), "\n")
        text = when(isnull("stretches"), col("doc.text")).otherwise(sampled_text)
        joined = join_documents(doc_epochs, self.docs)
        return joined.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )

    def blocks(self) -> DataFrame:
        """Return one ``(shard, slot, source, text)`` row per block, with space-separated words."""
        span = struct("first_word", "n_words", "shard", "slot", "offset")
        doc_spans = self.spans.groupBy("row", "key").agg(
            collect_list(span).alias("stretches")
        )
        zipped = arrays_zip(
            col("stretches").alias("place"), _extract_span_texts().alias("text")
        )
        span_texts = join_documents(doc_spans, self.docs).select(
            "doc.source", inline(zipped)
        )
        sorted_spans = sort_array(collect_list(struct("place.offset", "text")))
        return span_texts.groupBy("place.shard", "place.slot", "source").agg(
            array_join(sorted_spans["text"], " ").alias("text")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    corpus_fraction: float = 1,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``corpus_fraction`` times the corpus word count, allocated by source weight.

    No source is used more than ``max_epochs`` times; any shortfall is redistributed to the other
    sources by weight. Each source's sampled word count is within half a block of its target. Only
    the last block of a source can be partial.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and blank
    texts have size 0 and are never sampled. Duplicate rows count separately. The plan depends on the
    rows and the seed, not on row order or partitioning. Long texts span as many blocks as needed,
    other columns pass through regardless of name, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    rows = docs.select(
        row_key(docs), "doc_id", col("source").cast("string"), size.alias("size")
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    # Wrap the source in an array to get a null-safe join key.
    rows = rows.withColumn("label", array("source"))

    names = sorted(
        (name for name in weights if weights[name] > 0), key=lambda n: (n is None, n)
    )
    source_ids = spark.createDataFrame(
        [([name], source_no) for source_no, name in enumerate(names)],
        "label array<string>, source_no bigint",
    )
    totals = rows.groupBy("label").agg(F.sum("size").alias("source_size"))
    totals = materialize(totals.join(source_ids, "label", "left"))
    size_by_source = dict(totals.groupBy("source_no").sum("source_size").collect())
    sizes = [size_by_source.get(source_no, 0) for source_no in range(len(names))]
    targets = allocate_capped_shares(
        Fraction(corpus_fraction) * sum(size_by_source.values()),
        [weights[name] for name in names],
        [max_epochs * size for size in sizes],
    )
    targets_df = spark.createDataFrame(
        list(enumerate(map(float, targets))), "source_no bigint, target double"
    )
    source_lookup = Lookup.of(
        totals.join(targets_df, "source_no", "left").fillna(0, "target")
    )

    rows = source_lookup.join_to(rows, ["label"], ["row"]).drop("label")
    order = [xxhash64("doc_id", lit(seed)), "key", "row"]
    packed = materialize(
        with_running_aggregates(
            rows, ["source_no"], order, {"end": (F.sum, col("size"))}
        )
    )
    schedule = Schedule.of(sizes, targets, block_words, shard_blocks, seed)
    slots = _plan_slots(spark, schedule)
    spans = _split_into_blocks(packed, block_words).join(slots, ["source_no", "block"])
    return Mix(docs, packed, spans)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by positive weights, redistributing any excess until all caps are met."""
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for index in sorted(
        range(len(caps)), key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


@dataclass(frozen=True)
class Schedule:
    """The assignment of source blocks to slots. ``quotas`` holds the slot count per source."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @classmethod
    def of(
        cls,
        sizes: Sequence[int],
        targets: Sequence[Fraction],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> Self:
        quotas = []
        for size, target in zip(sizes, targets):
            epochs, remainder = divmod(target, max(size, 1))
            quotas.append(
                epochs * -(-size // block_words) + round(remainder / block_words)
            )
        columns = np.array(sizes, np.int64), np.array(quotas, np.int64)
        return cls(*columns, block_words, shard_blocks, seed)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined, and for this shard.

        Bisects the shard range until one shard remains. Every shard in a range draws the same
        sample for its first half, so the counts sum to the quotas without coordination.
        """
        low = 0
        high = self.shards
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self.counts(shard)
        sources = lengths_to_parent_indices(counts)
        full_blocks, remainder = np.divmod(self.sizes[sources], self.block_words)
        epochs, blocks = np.divmod(
            concat_ranges(offsets, counts), full_blocks + (remainder > 0)
        )
        # A partial block stays last in its epoch, so an incomplete epoch has only full blocks.
        is_full = blocks < full_blocks
        keys = splitmix64(
            splitmix64(splitmix64(sources) + np.uint64(self.seed)) + epochs.astype("u8")
        )
        blocks[is_full] = permute(blocks[is_full], full_blocks[is_full], keys[is_full])
        slots = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(sources)
        )
        return pa.record_batch(
            [np.full(len(slots), shard), slots, sources, epochs, blocks],
            ["shard", "slot", "source_no", "epoch", "block"],
        )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(keys[pending] + right * _FEISTEL_ROUNDS + round_no)
            left, right = right, left ^ (round_hash & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_draws: int, caps: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``caps``, resampling draws that exceed a cap."""
    counts = np.zeros_like(caps)
    while remaining := num_draws - counts.sum():
        available = caps - counts
        counts += np.minimum(
            rng.multinomial(remaining, available / available.sum()), available
        )
    return counts


def _plan_slots(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def generate_slots(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    num_partitions = max(min(schedule.shards, parallelism(spark)), 1)
    # Materialize, or Spark would estimate the size from the small shard range and broadcast it.
    return materialize(
        map_batches(
            spark.range(0, schedule.shards, 1, num_partitions),
            generate_slots,
            _SLOTS_SCHEMA,
        )
    )


def _split_into_blocks(packed: DataFrame, block_words: int) -> DataFrame:
    """Split each document into spans at its source's block boundaries."""
    start = col("end") - col("size")
    block_start = col("block") * block_words
    blocks = sequence(floor(start / block_words), floor((col("end") - 1) / block_words))
    span_start = greatest(start, block_start)
    return (
        packed.where("size > 0")
        .withColumn("block", explode(blocks))
        .select(
            *("row", "key", "doc_id", "size", "source_no", "block"),
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (least("end", block_start + block_words) - span_start).alias("n_words"),
        )
    )


def _extract_span_texts() -> Column:
    """Extract the text of each span in the ``stretches`` column from the row's ``doc``."""

    def slice_spans(words: Column) -> Column:
        return transform(
            "stretches",
            lambda span: array_join(
                F.slice(words, span.first_word + 1, span.n_words), " "
            ),
        )

    return let(regexp_extract_all("doc.text", lit(WORD_PATTERN), 0), slice_spans)
