"""Candidate filters for an exact Jaccard similarity join, applied to one task's postings.

Under a global token order, two similar sets share a token within a short prefix of each. Their
overlap is bounded by the set sizes (length filter) and by the number of tokens remaining from that
token on (positional filter); see Xiao et al., "Efficient similarity joins for near duplicate
detection". A parity bitmap per set gives a further bound (Sandes et al., "Bitmap filter"), so almost
all dissimilar pairs are pruned within the task. None of the filters produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from tillstream.llm.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64,
    sort_with_places,
)

Pairs = tuple[np.ndarray, np.ndarray]

# Maps each bitmap width, in 64-bit words, to the (min, max) set size it is used for.
_SIZE_CLASSES = {
    1: (1, 64),
    2: (65, 180),
    4: (181, 420),
    16: (421, 2_000),
    64: (2_001, 2**31),
}
_BANDS = 4
_LOOK_BACK = 24
_PAIR_BATCH_SIZE = 2**15


class Postings(NamedTuple):
    """The posting ``entries`` for one bitmap width, with their untruncated token hashes."""

    width: int
    entries: np.ndarray
    tokens: np.ndarray


def posting_dtype(width: int, with_digest: bool = False) -> np.dtype:
    """Return the dtype of a posting. ``rest`` counts the line's tokens from the posted one on."""
    count_type = np.min_scalar_type(_SIZE_CLASSES[width][1])
    fields = [
        ("doc", "<i8"),
        ("line", "<i8"),
        ("token", "<i4"),
        ("size", count_type),
        ("rest", count_type),
    ]
    return np.dtype(
        [("bitmap", "<u8", (width,)), *fields, *[("digest", "<u8")] * with_digest]
    )


class _Bitmaps:
    """Posting bitmaps and sizes as contiguous arrays, which are much faster to index."""

    def __init__(self, postings: np.ndarray):
        self.postings = postings
        self.sizes = postings["size"].astype(np.int64)
        self._words = np.ascontiguousarray(postings["bitmap"].T)

    def differing_bits(
        self, indices: np.ndarray, other: Self, other_indices: np.ndarray
    ) -> np.ndarray:
        distances = np.zeros(len(indices), np.int64)
        for words, other_words in zip(self._words, other._words):
            distances += np.bitwise_count(
                words.take(indices) ^ other_words.take(other_indices)
            )
        return distances


@dataclass(frozen=True)
class TokenSets:
    """The distinct token hashes of each line, sorted in a global token order."""

    doc: np.ndarray
    line: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "TokenSets":
        sizes = self.sizes[mask]
        tokens = self.tokens[concat_ranges(self.offsets[:-1][mask], sizes)]
        return TokenSets(
            self.doc[mask], self.line[mask], lengths_to_offsets(sizes), tokens
        )

    def min_hashes(self) -> np.ndarray:
        """Return one LSH key per line and band, combining the minimum and maximum token hashes.

        Near duplicates almost always share a key.
        """
        keys = np.zeros((len(self.doc), _BANDS), np.uint64)
        for band, multiplier in enumerate(splitmix64(np.arange(_BANDS)) | 1):
            permuted = self.tokens * multiplier
            for reducer in (np.minimum, np.maximum):
                keys[:, band] += reducer.reduceat(permuted, self.offsets[:-1])
        return splitmix64(keys)

    def post(
        self,
        width: int,
        counts: np.ndarray,
        tokens: np.ndarray,
        with_digest: bool = False,
    ) -> Postings:
        """Build ``counts`` postings per line from ``tokens``, treated as the line's prefix."""
        bits = (self.tokens >> 32).astype(np.int64) & 64 * width - 1
        parities = np.zeros(64 * width * len(self.doc), np.uint8)
        np.add.at(
            parities,
            64 * width * lengths_to_parent_indices(self.sizes) + bits,
            np.uint8(1),
        )
        lines = np.zeros(len(self.doc), posting_dtype(width, with_digest))
        lines["bitmap"] = np.packbits(parities & 1).view("<u8").reshape(-1, width)
        lines["doc"], lines["line"], lines["size"] = self.doc, self.line, self.sizes
        if with_digest:
            lines["digest"] = np.add.reduceat(
                splitmix64(self.tokens), self.offsets[:-1]
            )

        entries = np.repeat(lines, counts)
        entries["token"] = tokens & 0x7FFFFFFF
        entries["rest"] = -concat_ranges(-self.sizes, counts)
        return Postings(width, entries, tokens)


@dataclass(frozen=True)
class JaccardFilter:
    threshold: Fraction

    def smallest_partner(self, sizes: np.ndarray | int) -> np.ndarray:
        """Return the minimum size of a similar set for each of ``sizes`` (length filter)."""
        num, denom = self.threshold.as_integer_ratio()
        return -(-np.asarray(sizes, np.int64) * num // denom)

    def prefix_postings(self, sets: TokenSets, mask: np.ndarray) -> Iterator[Postings]:
        """Index the lines selected by ``mask`` by their prefix tokens (prefix filter).

        Any similar line must contain at least one of these tokens.
        """
        for width, members in self._size_classes(sets, mask):
            prefix_lengths = members.sizes - self.smallest_partner(members.sizes) + 1
            tokens = members.tokens[concat_ranges(members.offsets[:-1], prefix_lengths)]
            yield members.post(width, prefix_lengths, tokens)

    def min_hash_postings(self, sets: TokenSets) -> Iterator[Postings]:
        for width, members in self._size_classes(sets, True):
            keys = members.min_hashes()
            yield members.post(
                width, np.full(len(keys), _BANDS), keys.ravel(), with_digest=True
            )

    def neighbours(self, postings: np.ndarray) -> Iterator[Pairs]:
        """Pair each line with its nearest preceding line by bitmap Hamming distance.

        Only the previous ``_LOOK_BACK`` postings with the same token are searched.
        """
        tokens, order = sort_with_places(postings["token"])
        is_first = mark_run_starts(tokens)
        # Most postings share their token with no other line, so drop them before the full sort.
        shared = postings.take(order[~(is_first & np.roll(is_first, -1))])
        ordered = shared.take(
            np.lexsort([shared[name] for name in ("line", "doc", "token")])
        )
        is_first = mark_run_starts(ordered["token"])
        bitmaps = _Bitmaps(ordered)
        later = active = np.flatnonzero(~is_first)
        nearest = np.zeros(len(ordered), np.int64)
        min_distances = np.full(len(ordered), np.inf)
        for lag in range(1, _LOOK_BACK + 1):
            distances = bitmaps.differing_bits(active, bitmaps, active - lag)
            is_closer = distances < min_distances[active]
            improved = active[is_closer]
            nearest[improved], min_distances[improved] = (
                improved - lag,
                distances[is_closer],
            )
            active = active[(distances > 0) & ~is_first[active - lag]]
        yield _filter_ordered_pairs(
            *self._close_bitmaps(bitmaps, later, bitmaps, nearest[later])
        )

    def candidates(self, pending: np.ndarray, resolved: np.ndarray) -> Iterator[Pairs]:
        """Pair each ``pending`` line with all earlier lines in either input that pass the filters."""
        pending, resolved = map(_sort_by_token_and_size, (pending, resolved))
        for larger, smaller in self._meetings(pending, pending):
            yield _filter_ordered_pairs(larger, smaller)
            yield _filter_ordered_pairs(smaller, larger)
        for larger, smaller in self._meetings(pending, resolved):
            yield _filter_ordered_pairs(larger, smaller)
        for larger, smaller in self._meetings(resolved, pending):
            yield _filter_ordered_pairs(smaller, larger)

    def _size_classes(
        self, sets: TokenSets, mask: np.ndarray | bool
    ) -> Iterator[tuple[int, TokenSets]]:
        """Assign each line to its own size class and to larger classes that could hold a match."""
        for width, (min_size, max_size) in _SIZE_CLASSES.items():
            in_range = (sets.sizes >= self.smallest_partner(min_size)) & (
                sets.sizes <= max_size
            )
            yield width, sets.where(mask & in_range)

    def _largest_partner(self, postings: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set given the remaining tokens (positional filter)."""
        num, denom = self.threshold.as_integer_ratio()
        return (
            postings["rest"].astype(np.int64) * (num + denom) // num - postings["size"]
        )

    def _meetings(self, larger: np.ndarray, smaller: np.ndarray) -> Iterator[Pairs]:
        """Join two sorted posting arrays on token and yield the pairs that pass the filters.

        The second set of each pair is no larger than the first.
        """
        smaller = smaller.compress(self._largest_partner(smaller) >= smaller["size"])
        keys = _make_sort_keys(smaller["token"], smaller["size"])
        tokens, sizes = larger["token"], larger["size"]
        max_sizes = np.minimum(sizes, self._largest_partner(larger))
        starts = np.searchsorted(
            keys, _make_sort_keys(tokens, self.smallest_partner(sizes))
        )
        counts = np.maximum(
            np.searchsorted(keys, _make_sort_keys(tokens, max_sizes), "right") - starts,
            0,
        )
        left, right = _Bitmaps(larger), _Bitmaps(smaller)
        for chunk in chunk_by_weight(counts, _PAIR_BATCH_SIZE):
            probes = chunk.start + lengths_to_parent_indices(counts[chunk])
            pairs = self._close_bitmaps(
                left, probes, right, concat_ranges(starts[chunk], counts[chunk])
            )
            in_range = pairs[0]["size"] <= self._largest_partner(pairs[1])
            yield pairs[0].compress(in_range), pairs[1].compress(in_range)

    def _close_bitmaps(
        self,
        left: _Bitmaps,
        left_indices: np.ndarray,
        right: _Bitmaps,
        right_indices: np.ndarray,
    ) -> Pairs:
        """Apply the bitmap filter to the given pairs; each differing bit implies an unshared token."""
        num, denom = self.threshold.as_integer_ratio()
        total_sizes = left.sizes.take(left_indices) + right.sizes.take(right_indices)
        distances = left.differing_bits(left_indices, right, right_indices)
        passing = np.flatnonzero(
            distances * (denom + num) <= total_sizes * (denom - num)
        )
        return left.postings.take(left_indices[passing]), right.postings.take(
            right_indices[passing]
        )


def _sort_by_token_and_size(postings: np.ndarray) -> np.ndarray:
    return postings.take(
        np.argsort(_make_sort_keys(postings["token"], postings["size"]))
    )


def _make_sort_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens.astype(np.int64) << 32 | sizes


def _filter_ordered_pairs(later: np.ndarray, earlier: np.ndarray) -> Pairs:
    """Keep only the pairs where ``later`` follows ``earlier`` in ``(doc, line)`` order."""
    same_doc = later["doc"] == earlier["doc"]
    is_later = np.where(
        same_doc, later["line"] > earlier["line"], later["doc"] > earlier["doc"]
    )
    return later.compress(is_later), earlier.compress(is_later)
