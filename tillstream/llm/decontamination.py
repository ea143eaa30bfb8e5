"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Each task splits its documents into shards of a few megabytes and indexes their words. Benchmark
n-grams are looked up in each index by backward search, their matches are located, and overlapping
matches are merged into spans to remove. The corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    from_json,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from tillstream.llm.documents import SLICE_BYTES, annotate, column_named
from tillstream.llm.fm_index import FMIndex
from tillstream.llm.words import NOT_ALPHANUMERIC, Words, lookup_vocab_indices
from tillstream.workspace import materialize

_FINDINGS_SCHEMA = """
    n_words bigint,
    spans array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>,
    item_ids array<string>
"""
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = SLICE_BYTES,
    benchmark_block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return the ``keep`` columns and benchmark overlap for each row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z case-folded. An n-gram
    is ``window_words`` consecutive words of an ``(item_id, text)`` item, or all of a shorter item.

    - ``n_words``, ``n_hit``: the total word count, and the count covered by matching n-grams.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.
    - ``spans``: the merged runs of matched words, as zero-based word and code point offsets.
    - ``contaminated``: whether matches exist and cover at least ``min_percent`` of the words.

    Null and empty texts have no words, so they never match. An item with a null id can match but
    is omitted from ``item_ids``. A text longer than ``shard_bytes`` gets its own shard. Result
    columns replace ``keep`` columns of the same name, duplicate rows are preserved, and empty input
    gives empty output. A benchmark larger than ``benchmark_block_bytes`` is broadcast in blocks,
    with one pass over the corpus per block; an empty benchmark matches nothing.
    """
    passthrough_cols = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    input_cols = list(dict.fromkeys([*passthrough_cols, "text"]))
    empty_findings = from_json(lit('{"spans": [], "item_ids": []}'), _FINDINGS_SCHEMA)
    findings_df = docs.select(*map(column_named, input_cols)).withColumns(
        {name: empty_findings[name] for name in ("spans", "item_ids")}
    )
    for items, is_last in _iter_benchmark_blocks(benchmark, benchmark_block_bytes):
        ngrams_bc = docs.sparkSession.sparkContext.broadcast(
            _NgramIndex.of(items, window_words)
        )
        findings_df = annotate(
            findings_df,
            lambda shard, ngrams_bc=ngrams_bc: _scan_shard(shard, ngrams_bc.value),
            _FINDINGS_SCHEMA,
            passthrough_cols if is_last else input_cols,
            reads=["text", "spans", "item_ids"],
            slice_bytes=shard_bytes,
        )
        if not is_last:
            findings_df = materialize(findings_df)
            ngrams_bc.destroy()

    hit_count = aggregate(
        "spans.n_words", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return (
        findings_df.withColumns(
            {"n_hit": hit_count, "item_ids": sort_array(array_distinct("item_ids"))}
        )
        .withColumn("contaminated", is_contaminated)
        .select(*map(column_named, passthrough_cols), *_RESULT_COLUMNS)
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` reported by :func:`find_contamination`; null text stays null."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], length(text).cast("bigint"))
    segments = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(segments, ""))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield ``(items, is_last)`` for each benchmark block of about ``block_bytes``."""
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where("text <> ''")
        .distinct()
    )
    num_blocks = (
        items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    item_block = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    for block in range(num_blocks):
        yield items_df.where(item_block == block).toArrow(), block == num_blocks - 1


@dataclass(frozen=True)
class _NgramIndex:
    """The distinct n-grams of a block of benchmark items, stored as slices of ``word_ids``."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> Self:
        words = Words.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        word_ids, vocabulary = words.encode()
        widths = np.minimum(words.counts, ngram_size)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.first[:-1], counts)
        lengths = np.repeat(widths, counts)

        # Deduplicate by refining ids one word at a time, until only identical n-grams share an id.
        ngram_ids = lengths
        for step in range(ngram_size):
            next_word_ids = word_ids[starts + np.minimum(step, lengths - 1)]
            _, first_idx, ngram_ids = np.unique(
                ngram_ids << 32 | next_word_ids, return_index=True, return_inverse=True
            )
        pair_ngram_ids, item_idx, _ = count_pairs(
            ngram_ids, lengths_to_parent_indices(counts)
        )
        return cls(
            vocabulary,
            word_ids,
            (starts + lengths)[first_idx],
            lengths[first_idx],
            lengths_to_offsets(np.bincount(pair_ngram_ids)),
            item_idx,
            items["item_id"].combine_chunks(),
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram id and starting word position of every match in a shard."""
        word_ids, vocabulary = words.encode()
        text_ends = words.first[1:]
        # End each text with a separator that is in no n-gram, so matches cannot span two texts.
        index = FMIndex(np.insert(word_ids + 1, text_ends, len(vocabulary) + 1))
        symbols = lookup_vocab_indices(self.vocabulary, vocabulary)[self.word_ids] + 1
        first_rows, counts = index.search(symbols, self.ends, self.lengths)
        positions = index.locate(concat_ranges(first_rows, counts))
        separators = text_ends + np.arange(len(text_ends))
        return lengths_to_parent_indices(counts), positions - np.searchsorted(
            separators, positions
        )

    def items_of(self, text_idx: np.ndarray, ngram_ids: np.ndarray) -> pa.Table:
        """Return the distinct ``(text, item_id)`` pairs for the given matches."""
        text_idx, ngram_ids, _ = count_pairs(text_idx, ngram_ids)
        starts = self.item_offsets[ngram_ids]
        counts = self.item_offsets[ngram_ids + 1] - starts
        text_idx, item_idx, _ = count_pairs(
            np.repeat(text_idx, counts), self.items[concat_ranges(starts, counts)]
        )
        return pa.table(
            {"text": text_idx, "item_id": self.item_ids.take(item_idx)}
        ).drop_null()


def _scan_shard(shard: pa.RecordBatch, ngrams: _NgramIndex) -> list:
    """Find n-gram matches in a shard and merge them with the findings of previous passes."""
    words = Words.split(shard["text"], NOT_ALPHANUMERIC)
    ngram_ids, starts = ngrams.occurrences(words)

    previous_ids = shard["item_ids"]
    items = ngrams.items_of(words.owners_at(starts), ngram_ids)
    previous_items = pa.table(
        [pc.list_parent_indices(previous_ids), previous_ids.flatten()],
        schema=items.schema,
    )
    items = pa.concat_tables([items, previous_items]).sort_by("text")
    item_ids = to_list_array(
        items["item_id"].combine_chunks(), items["text"].to_numpy(), len(shard)
    )

    spans = shard["spans"].flatten()
    text_idx = pc.list_parent_indices(shard["spans"]).to_numpy()
    starts = np.append(
        starts, words.first[text_idx] + spans.field("first_word").to_numpy()
    )
    lengths = np.append(ngrams.lengths[ngram_ids], spans.field("n_words").to_numpy())
    return [words.counts, _merge_spans(words, starts, starts + lengths), item_ids]


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent ``[start, end)`` word ranges into spans for each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = words.owners_at(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_idx = text_idx[is_span_start]
    start, end = words.char_spans(starts, ends - 1)
    spans = to_struct_array(
        first_word=starts - words.first[text_idx],
        n_words=ends - starts,
        start=start,
        end=end,
    )
    return to_list_array(spans, text_idx, len(words.counts))
