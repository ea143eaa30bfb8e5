"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The 64 bits are split into a ring of ``m`` segments. If two fingerprints are within Hamming distance
``d``, there is a starting segment from which every chain of ``l`` consecutive segments contains at
most ``l * d / m`` differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded
similarity search"). The first five segments of a chain allow so few differences that they can be
used to build join keys: 24 keys of 32 bits for ``d = 3``, versus 16-bit keys with the pigeonhole
principle. Longer chains prune the candidate pairs, and the rest are verified by Hamming distance.

Texts are never shuffled, and only distinct fingerprints are joined, so exact duplicates add no
comparisons.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstream.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from tillstream.llm.documents import (
    Batches,
    annotate,
    join_documents,
    map_batches,
    row_key,
)
from tillstream.llm.words import Words, utf8_buffers
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import join_lookup
from tillstream.workspace import materialize

_HASH_SEED = 42
_KEYED_SEGMENTS = 5
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_CELL_COLUMNS = ("pattern", "bits", "row", "column")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. It is null only if all ids in the component are null.
    Null and blank texts have fingerprint 0 and are linked normally. Duplicate rows are preserved.
    Texts are never truncated, tied bits resolve to 0, other columns are ignored, and empty input
    returns no rows.
    """
    members = _assign_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance, cell_rows
    )
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`simhash_groups` group."""
    members = _assign_groups(docs, shingle_words, max_distance, cell_rows)
    return join_documents(members.select("leader.key").distinct(), docs).select("doc.*")


def compute_simhashes(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each text's ``fingerprint`` as the bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            _majority_bits(*_hash_shingles(Words.split(batch["text"]), shingle_words))
        ]

    return annotate(docs, fingerprint_batch, "fingerprint bigint", keep)


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    data, offsets = utf8_buffers(words.values)
    joined = np.insert(data, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_word = concat_ranges(words.first[:-1], counts)
    starts = offsets[first_word]
    ends = offsets[first_word + np.repeat(widths, counts)] - 1
    shingles = [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    return np.fromiter(hashes, "<u8", len(shingles)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    offsets = 256 * lengths_to_parent_indices(counts)
    bit_counts = [
        np.bincount(offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


@dataclass(frozen=True)
class Ring:
    """Pigeonring filter: segment bitmasks and the Hamming distance allowed per chain length."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32:
            raise ValueError("max_distance must lie between 0 and 31")

    @property
    def segments(self) -> list[int]:
        count = 2 * (self.max_distance + 1)
        bounds = [64 * index // count for index in range(count + 1)]
        return [2**high - 2**low for low, high in pairwise(bounds)]

    def budget(self, length: int) -> int:
        return length * self.max_distance // len(self.segments)

    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start segment and the mask of matching bits for each valid chain prefix."""
        segments = self.segments
        steps = range(min(_KEYED_SEGMENTS, len(segments)))
        starts, masks = [], []
        for differing in combinations(steps, self.budget(len(steps))):
            if all(
                distance <= self.budget(step + 1)
                for distance, step in enumerate(differing, 1)
            ):
                for start in range(len(segments)):
                    chain = segments[start:] + segments[:start]
                    starts.append(start)
                    masks.append(
                        sum(chain[step] for step in steps if step not in differing)
                    )
        return np.array(starts), np.array(masks, np.uint64)

    def within_distance(self, xors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of pairs that pass every chain from ``starts`` and the Hamming check."""
        segments = np.array(self.segments, np.uint64)
        candidates = np.arange(len(xors))
        chain_masks = np.zeros(len(segments), np.uint64)
        for length in range(1, len(segments)):
            chain_masks |= np.roll(segments, 1 - length)
            if length >= _KEYED_SEGMENTS:
                distances = np.bitwise_count(
                    xors[candidates] & chain_masks[starts[candidates]]
                )
                candidates = candidates[distances <= self.budget(length)]
        return candidates[np.bitwise_count(xors[candidates]) <= self.max_distance]


def link_fingerprints(
    df: DataFrame, max_distance: int = 3, cell_rows: int = 2048
) -> DataFrame:
    """Return ``(source, target)`` edges with the same components as the full similarity graph.

    ``df`` must be unique on ``fingerprint``. Skewed keys with more than ``cell_rows`` rows are
    salted into buckets, and each pair of buckets is compared in its own cell. Tasks emit a spanning
    forest of their matches, so the edge count of a dense group is linear in its size.
    """
    ring = Ring(max_distance)
    masks = lit(ring.patterns()[1].view(np.int64).tolist()).cast("array<bigint>")
    keyed = df.select("fingerprint", posexplode(masks).alias("pattern", "mask")).select(
        "fingerprint",
        "pattern",
        col("fingerprint").bitwiseAND(col("mask")).alias("bits"),
    )
    sizes = keyed.groupBy("pattern", "bits").agg(
        ceil(F.count("*") / cell_rows).alias("parts")
    )
    keyed = join_lookup(
        keyed, sizes.where("parts > 1"), _CELL_COLUMNS[:2], ["fingerprint"], "left"
    )
    num_buckets = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_buckets)
    cells = (
        keyed.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .withColumns({"row": least(salt, "other"), "column": greatest(salt, "other")})
        .select(*_CELL_COLUMNS, "fingerprint")
    )

    def find_edges(batches: Batches) -> Batches:
        for batch in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(_find_cell_edges(batch, ring)), ["source", "target"]
            )

    # Sort by fingerprint too, so that a retried task emits the same spanning forest.
    ordered = cells.repartition(*_CELL_COLUMNS).sortWithinPartitions(
        *_CELL_COLUMNS, "fingerprint"
    )
    return map_batches(ordered, find_edges, "source bigint, target bigint").distinct()


def _assign_cell_ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(
        mark_run_starts(*(batch[name].to_numpy() for name in _CELL_COLUMNS))
    )


def _rebatch_by_cell(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        cell_ids = _assign_cell_ids(batch)
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        pending = [batch[last_cell_start:]]
        yield batch[:last_cell_start]
    yield from pending


def _find_cell_edges(
    batch: pa.RecordBatch, ring: Ring
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs in each cell, one row offset at a time, and return a spanning forest."""
    cell_ids = np.append(_assign_cell_ids(batch), 0)
    fingerprints = batch["fingerprint"].to_numpy()
    starts = ring.patterns()[0][batch["pattern"].to_numpy()]
    rows = np.arange(len(fingerprints))
    roots = np.arange(len(fingerprints))
    offset = 1
    while len(rows := rows[cell_ids[rows] == cell_ids[rows + offset]]):
        xors = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        matches = rows[ring.within_distance(xors, starts[rows])]
        _union_components(roots, matches, matches + offset)
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place, using union-find with full path compression."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's id and fingerprint, with its group's canonical id and key as ``leader``."""
    keyed = docs.select("doc_id", row_key(docs), "text")
    hashed = materialize(compute_simhashes(keyed, shingle_words, ["doc_id", "key"]))
    fingerprints = materialize(hashed.select("fingerprint").distinct())
    components = connected_components(
        link_fingerprints(fingerprints, max_distance, cell_rows)
    )
    components = components.select(col("node").alias("fingerprint"), "component")
    hashed = join_lookup(hashed, components, ["fingerprint"], ["key"], "left")
    hashed = materialize(
        hashed.withColumn("component", coalesce("component", "fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    canonical = hashed.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return join_lookup(hashed, canonical, ["component"], ["key"])
