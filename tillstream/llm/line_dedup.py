"""Remove near-duplicate lines across the corpus using an exact set similarity join.

Tokens are ordered by corpus frequency, rarest first. Each line emits postings for its prefix
tokens. Postings are joined by token and pruned by the filters in :mod:`prefix_filter`, and the
Jaccard similarity of the remaining candidate pairs is verified on the lines' actual words.

One earlier match is enough to remove a line, so the token counting pass also pairs each line with
a few likely candidates. This resolves a group of duplicates with about one pair per member. The
join then compares each unmatched line with all earlier lines. No match is missed, and no group of
duplicates is expanded into all its pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    argsort_within_groups,
    concat_ranges,
    mark_run_starts,
    splitmix64,
    sort_with_places,
)
from tillstream.llm.documents import (
    Batches,
    column_named,
    let,
    map_batches,
    slice_text_batches,
)
from tillstream.llm.hash_counts import PARTIAL_COUNTS_SCHEMA, HashCounts, PartialCounts
from tillstream.llm.prefix_filter import (
    JaccardFilter,
    Pairs,
    Postings,
    TokenSets,
    posting_dtype,
)
from tillstream.llm.words import Words
from tillstream.operators.joins import join_lookup, salted_join
from tillstream.session import parallelism
from tillstream.workspace import materialize, release_shuffles, stored

# Rows with a null id get a surrogate id: this base plus a hash of their text.
_NULL_ID_BASE = 2**63 - 2**32
_LINE_BITS = 32
_TEXT_BYTES_PER_POSTING = 20
# Text slice size that lets word hashing and sorting fit in the CPU cache.
_CACHE_BYTES = 2**18
_LINE = ("doc", "line")
_EARLIER_LINE = ("like_doc", "like_line")
_PAIRS_SCHEMA = "doc bigint, line bigint, like_doc bigint, like_line bigint"
_BLOCKS_SCHEMA = (
    "width bigint, bucket bigint, asking boolean, size bigint, postings binary"
)
_RESULT_COLUMNS = ("text", "n_lines", "n_removed", "removed")
_OPEN, _SETTLED, _COPY = range(3)


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
    cell_rows: int = 500_000,
) -> DataFrame:
    """Return each row's ``keep`` columns and its text with near-duplicate lines removed.

    A line is removed if the Jaccard similarity of its word set to that of any earlier line, removed
    or not, is at least ``threshold``. Words are split on ASCII whitespace and ASCII case-folded.
    Lines are ordered by ``doc_id`` (nulls last), then by line number; blank lines are always kept.

    - ``text``, ``n_lines``, ``n_removed``: the remaining text and the original and removed line
      counts. A null text has no lines.
    - ``removed``: the zero-based ``line_no`` of each removed line, with an earlier matching line.

    These replace ``keep`` columns of the same name. Rows with the same id and text are treated as
    one document and get the same result; other ties are broken by a hash of the text. A task joins
    about ``cell_rows`` postings at a time, and more frequent tokens are split across tasks. Lines
    and texts are never truncated, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    passthrough_cols = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    text_hash = xxhash64("text")
    keyed_docs = docs.select(
        coalesce("doc_id", _NULL_ID_BASE + shiftrightunsigned(text_hash, 32)).alias(
            "doc"
        ),
        shiftleft(text_hash, _LINE_BITS).alias("first_line"),
        "text",
        struct(*map(column_named, passthrough_cols)).alias("kept"),
    )
    matches = _find_matches(keyed_docs.drop("kept"), threshold, cell_rows)
    removed_entry = struct(
        _line_no("line").alias("line_no"),
        when(col("like_doc") < _NULL_ID_BASE, col("like_doc")).alias("like_doc_id"),
        _line_no("like_line").alias("like_line_no"),
        "jaccard",
    )
    annotated = _with_matches(keyed_docs, matches, removed_entry)
    annotated = annotated.withColumn("removed", coalesce("matches", array()))

    def rebuild_text(lines: Column) -> Column:
        line_nos = array_except(
            sequence(lit(0), size(lines) - 1), col("removed.line_no")
        )
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    lines = split("text", "\n")
    n_removed = size("removed").cast("bigint")
    return annotated.select(
        "kept.*",
        when(n_removed > 0, let(lines, rebuild_text))
        .otherwise(col("text"))
        .alias("text"),
        coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
        n_removed.alias("n_removed"),
        "removed",
    )


def _line_no(line_col: str) -> Column:
    return col(line_col).bitwiseAND(2**_LINE_BITS - 1).cast("int")


def _with_matches(texts: DataFrame, matches: DataFrame, entry: Column) -> DataFrame:
    """Add a sorted ``matches`` array with one ``entry`` per matched line, or null if none match."""
    first_line = (col("line") - _line_no("line")).alias("first_line")
    entries = sort_array(collect_list(entry)).alias("matches")
    matches_by_text = matches.groupBy("doc", first_line).agg(entries)
    return texts.join(matches_by_text, ["doc", "first_line"], "left")


def _find_matches(texts: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Return one verified earlier match for each line that has any."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = math.ceil(total_bytes / _TEXT_BYTES_PER_POSTING / cell_rows)
    filters = JaccardFilter(Fraction(threshold).limit_denominator(10_000))
    join = _SimilarityJoin(
        texts, filters, max(n_buckets, parallelism(texts.sparkSession)), cell_rows
    )

    candidates, token_counts = join.likely_pairs()
    matches = _verify(candidates, texts, filters.threshold)
    return matches.union(
        _verify(join.open_pairs(matches, token_counts), texts, filters.threshold)
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Candidate pair generation for the similarity self-join.

    Postings are shuffled in packed blocks, one per text slice and token bucket. The ``asking``
    column marks blocks on the probe side of the join.
    """

    texts: DataFrame
    filters: JaccardFilter
    buckets: int
    cell_rows: int

    def likely_pairs(self) -> tuple[DataFrame, HashCounts]:
        """Pair each line with an earlier neighbour per MinHash; return the pairs and token counts."""
        filters, n_buckets = self.filters, self.buckets

        def emit_postings(batches: Batches) -> Batches:
            counter = PartialCounts()
            for batch in slice_text_batches(batches):
                token_sets = _build_token_sets(_explode_lines(batch)[0])
                counter.add(token_sets.tokens)
                yield from (
                    _pack_postings(p, n_buckets, True)
                    for p in filters.min_hash_postings(token_sets)
                )
            # Emit the token counts as blocks of width 0 to avoid another pass over the texts.
            for counts in counter.partial_counts():
                yield _make_block_batch(0, False, counts["stripe"], [0], counts["data"])

        with stored(map_batches(self.texts, emit_postings, _BLOCKS_SCHEMA)) as blocks:
            counts = (
                blocks.where("width = 0")
                .select("bucket", "postings")
                .toDF("stripe", "data")
            )
            grid_blocks = self._with_grids(blocks.where("width > 0"))
            cells = grid_blocks.withColumn("cell", pmod("salt", "columns"))
            pairs = _find_candidate_pairs(
                cells, lambda probes, _: filters.neighbours(probes), with_digest=True
            )
            return pairs, HashCounts.of(counts)

    def open_pairs(self, matches: DataFrame, token_counts: HashCounts) -> DataFrame:
        """Pair each unmatched line with all earlier lines that pass the filters."""
        filters = self.filters
        n_buckets = self.buckets
        spark = self.texts.sparkSession
        token_counts_bc = spark.sparkContext.broadcast(token_counts)

        def emit_postings(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                lines, line_offsets = _explode_lines(batch)
                token_sets = _build_token_sets(lines, token_counts_bc.value)
                states = np.full(len(lines), _OPEN)
                line_nos, match_states = map(
                    np.array, batch["matches"].flatten().flatten()
                )
                text_ids = pc.list_parent_indices(batch["matches"]).to_numpy()
                states[line_offsets[text_ids] + line_nos] = match_states
                for state in (_OPEN, _SETTLED):
                    for postings in filters.prefix_postings(
                        token_sets, states == state
                    ):
                        yield _pack_postings(postings, n_buckets, state == _OPEN)

        # Skip lines with the same word set as an earlier line, which yields the same matches.
        state = when(col("jaccard") == 1, _COPY).otherwise(_SETTLED)
        annotated = _with_matches(self.texts, matches, struct(_line_no("line"), state))
        with stored(map_batches(annotated, emit_postings, _BLOCKS_SCHEMA)) as blocks:
            grid_blocks = self._with_grids(blocks)
            # Spark briefly retains its latest job, so the texts' shuffle is released here.
            release_shuffles(spark)
            # Replicate each probe block across a row of its bucket's grid to cover every column.
            n_rows, n_cols = col("rows"), col("columns")
            row_start = pmod("salt", n_rows) * n_cols
            row_cells = when(col("asking"), sequence(row_start, row_start + n_cols - 1))
            col_cells = sequence(pmod("salt", n_cols), n_rows * n_cols - 1, n_cols)
            cell_id = explode(coalesce(array_union(row_cells, col_cells), col_cells))
            return _find_candidate_pairs(
                grid_blocks.withColumn("cell", cell_id), filters.candidates
            )

    def _with_grids(self, blocks: DataFrame) -> DataFrame:
        """Add each bucket's grid size (``rows``, ``columns``) and a ``salt`` for cell assignment."""
        probe_size = F.sum(when(col("asking"), col("size")))
        grids = blocks.groupBy("width", "bucket").agg(
            ceil(probe_size / self.cell_rows).alias("rows"),
            ceil(F.sum("size") / self.cell_rows).alias("columns"),
        )
        large_buckets = grids.where(col("columns") > 1)
        salted = blocks.withColumn("salt", xxhash64("postings"))
        return join_lookup(
            salted, large_buckets, ["width", "bucket"], ["salt"], "left"
        ).fillna(1)


def _make_block_batch(
    width: int,
    is_probe: bool,
    buckets: Sequence[int],
    sizes: Sequence[int],
    packed: pa.Array,
) -> pa.RecordBatch:
    columns = [
        np.full(len(packed), width),
        buckets,
        np.full(len(packed), is_probe),
        sizes,
        packed,
    ]
    return pa.record_batch(columns, ["width", "bucket", "asking", "size", "postings"])


def _pack_postings(
    postings: Postings, n_buckets: int, is_probe: bool
) -> pa.RecordBatch:
    bucket_ids, order = sort_with_places((postings.tokens % n_buckets).astype(np.int64))
    bounds = np.append(np.flatnonzero(mark_run_starts(bucket_ids)), len(bucket_ids))
    offsets = pa.py_buffer((bounds * postings.entries.itemsize).astype(np.int32))
    data = pa.py_buffer(postings.entries.take(order).tobytes())
    packed = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])
    return _make_block_batch(
        postings.width, is_probe, bucket_ids[bounds[:-1]], np.diff(bounds), packed
    )


def _find_candidate_pairs(
    blocks: DataFrame,
    find_pairs: Callable[..., Iterator[Pairs]],
    with_digest: bool = False,
) -> DataFrame:
    """Apply ``find_pairs`` to each cell's probe and non-probe postings and return distinct pairs.

    ``is_copy`` is true if both postings in a pair have the same 64-bit word set digest.
    """

    def join_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        dtype = posting_dtype(cell["width"][0].as_py(), with_digest)
        sides = (
            np.frombuffer(b"".join(cell["postings"].filter(mask).to_pylist()), dtype)
            for mask in (cell["asking"], pc.invert(cell["asking"]))
        )
        for later, earlier in find_pairs(*sides):
            if len(later):
                columns = [
                    side[name].copy() for side in (later, earlier) for name in _LINE
                ]
                is_copy = with_digest and later["digest"] == earlier["digest"]
                columns.append(np.full(len(later), is_copy))
                yield pa.record_batch(columns, [*_LINE, *_EARLIER_LINE, "is_copy"])

    cell_keys = ["width", "bucket", "cell"]
    cells = blocks.select(*cell_keys, "asking", "postings").groupBy(*cell_keys)
    return materialize(
        cells.applyInArrow(join_cell, f"{_PAIRS_SCHEMA}, is_copy boolean").distinct()
    )


def _explode_lines(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one ``(doc, line, text)`` row per line and the offset of each text's first line."""
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    counts = lines.value_lengths().to_numpy()
    doc, first_line = (batch[name].to_numpy() for name in ("doc", "first_line"))
    columns = [
        np.repeat(doc, counts),
        concat_ranges(first_line, counts),
        lines.flatten(),
    ]
    return pa.record_batch(columns, [*_LINE, "text"]), lengths_to_offsets(counts)


def _build_token_sets(
    lines: pa.RecordBatch, token_counts: HashCounts | None = None
) -> TokenSets:
    """Build each line's token set, ordered by frequency (if counts are given) and then by hash."""
    chunks = (
        _distinct_tokens(chunk["text"], token_counts)
        for chunk in slice_text_batches([lines], _CACHE_BYTES)
    )
    sizes, tokens = map(np.concatenate, zip(*chunks))
    return TokenSets(
        *(lines[name].to_numpy() for name in _LINE), lengths_to_offsets(sizes), tokens
    )


def _distinct_tokens(
    lines: pa.Array, token_counts: HashCounts | None
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(lines)
    line_indices = words.owners
    hashes = words.hashes()
    sort_keys = (
        token_counts[hashes].astype(np.uint64) << 56 | hashes >> 8
        if token_counts
        else hashes
    )
    sorted_hashes = hashes[argsort_within_groups(line_indices, sort_keys)]
    run_starts = np.flatnonzero(mark_run_starts(line_indices, sorted_hashes))
    return np.diff(np.searchsorted(run_starts, words.first)), sorted_hashes[run_starts]


def _hash_lines(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    doc, line = (batch[name].to_numpy().view(np.uint64) for name in names)
    return splitmix64(splitmix64(doc) ^ line)


def _verify(candidates: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each line's earliest candidate that meets the Jaccard threshold.

    Pairs flagged ``is_copy`` are accepted without comparing their text.
    """
    duplicates = candidates.where("is_copy").select(*_LINE, *_EARLIER_LINE, lit(1.0))
    candidates = candidates.where("NOT is_copy").drop("is_copy")

    def count_line_keys(batches: Batches) -> Batches:
        counter = PartialCounts()
        for batch in batches:
            counter.add(
                np.append(_hash_lines(batch, _LINE), _hash_lines(batch, _EARLIER_LINE))
            )
        return counter.partial_counts()

    # Filter lines by candidate key hash during the scan, so most text is never shuffled.
    release_shuffles(texts.sparkSession)
    key_counts = HashCounts.of(
        map_batches(candidates, count_line_keys, PARTIAL_COUNTS_SCHEMA)
    )
    key_counts_bc = texts.sparkSession.sparkContext.broadcast(key_counts)

    def filter_lines(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            lines, _ = _explode_lines(batch)
            yield lines.filter(key_counts_bc.value[_hash_lines(lines, _LINE)] > 0)

    def verify_pairs(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            intersection, union = _jaccard_fractions(batch["text"], batch["like_text"])
            pairs = batch.select([*_LINE, *_EARLIER_LINE])
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield pairs.append_column("jaccard", pa.array(intersection / union)).filter(
                is_similar
            )

    candidate_lines = map_batches(
        texts, filter_lines, "doc bigint, line bigint, text string"
    )
    with stored(candidate_lines.distinct()) as lines:
        earlier_lines = lines.toDF(*_EARLIER_LINE, "like_text")
        pairs = salted_join(candidates, earlier_lines, _EARLIER_LINE, spread=_LINE)
        pairs = salted_join(pairs, lines, _LINE, spread=_EARLIER_LINE)
        verified = map_batches(
            pairs, verify_pairs, f"{_PAIRS_SCHEMA}, jaccard double"
        ).union(duplicates)
        earliest = F.min(struct(*_EARLIER_LINE, "jaccard")).alias("match")
        matches = materialize(
            verified.groupBy(*_LINE).agg(earliest).select(*_LINE, "match.*")
        )
    release_shuffles(texts.sparkSession)
    return matches


def _jaccard_fractions(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard similarity of each pair of lines as a numerator and denominator."""
    intersection, union = np.ones((2, len(left)), np.int64)
    unequal = np.flatnonzero(pc.not_equal(left, right))
    words = Words.split(pa.concat_arrays([left.take(unequal), right.take(unequal)]))
    line_indices, word_ids, _ = count_pairs(words.owners, words.encode()[0])
    pair_ids, _, side_counts = count_pairs(line_indices % len(unequal), word_ids)
    intersection[unequal] = np.bincount(
        pair_ids[side_counts == 2], minlength=len(unequal)
    )
    union[unequal] = np.bincount(pair_ids, minlength=len(unequal))
    return intersection, union
