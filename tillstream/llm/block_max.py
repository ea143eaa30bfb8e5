"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

from tillstream.llm.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    sort_with_places,
)

# A hit packs its rounded similarity (high bits) and inverted id (low bits) for deterministic ties.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1
_SCALE = 2.0**38
_QUERY_BATCH_SIZE = 32
_CELLS_PER_BATCH = 2**19
_ENTRIES_PER_BATCH = 2**17
# A weight is "light" if below both this limit and this fraction of its vector's norm excluding the
# largest weight. The fraction keeps small weights in posting lists when vectors differ only there.
_LIGHT_WEIGHT = 0.005
_LIGHT_SHARE = 0.07
# Only the terms with the most light weights get block maxima; the rest keep full posting lists.
_LIGHT_TERMS = 8192
# The longest remaining posting lists are stored as dense matrix rows, which are faster to sum.
_MATRIX_TERMS = 2


class StoredVectors(Protocol):
    """Sparse rows whose weights may be computed on demand instead of stored."""

    offsets: np.ndarray
    terms: np.ndarray

    def weights_at(self, rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the weights at ``entries`` (indices into ``terms``), which belong to ``rows``."""


class Vectors(NamedTuple):
    """L2-normalized sparse rows, with positive weights and at least one term each."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = self.sizes[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return Vectors(
            lengths_to_offsets(sizes), self.terms[entries], self.weights[entries]
        )

    def weights_at(self, rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return self.weights[entries]


class _QueryTable(NamedTuple):
    """A query batch as dense rows. ``columns`` maps each term to its column, or 0 if unused."""

    columns: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index with posting lists for heavy weights and per-block maxima for light weights.

    Together they give an upper bound on a query's similarity to any vector in a block of ids. A
    block is pruned when its bound is below the current k-th best score (Ding and Suel, "Faster
    top-k document retrieval using block-max indexes"). The many low-impact postings are neither
    stored nor scanned. Bounds are tighter when similar vectors have adjacent ids.

    The index stores only bounds, rounded up to float32. Candidates that survive pruning are scored
    exactly from ``vectors``, so results do not depend on which weights are classified as light.
    """

    def __init__(self, vectors: StoredVectors, num_terms: int, block_size: int = 64):
        self._vectors = vectors
        self._sizes = np.diff(vectors.offsets)
        self.size = len(self._sizes)
        self._block_size = block_size
        lengths = np.zeros(num_terms, np.int64)
        light_counts = np.zeros(num_terms, np.int64)
        for _, terms, _, is_light in self._postings():
            np.add.at(lengths, terms, 1)
            np.add.at(light_counts, terms[is_light], 1)
        light_terms = np.argsort(-light_counts)[:_LIGHT_TERMS].copy()
        lengths[light_terms] -= light_counts[light_terms]
        dense_terms = np.argsort(-lengths)[:_MATRIX_TERMS].copy()
        lengths[dense_terms] = 0
        self._maxima_rows = _build_term_index(light_terms, num_terms)
        self._matrix_rows = _build_term_index(dense_terms, num_terms)

        num_blocks = -(-self.size // block_size)
        self._maxima = np.zeros((len(light_terms), num_blocks), np.float32)
        self._matrix = np.zeros((len(dense_terms), num_blocks * block_size))
        self._offsets = lengths_to_offsets(lengths)
        self._ids = np.zeros(self._offsets[-1], np.min_scalar_type(self.size))
        self._weights = np.zeros(self._offsets[-1], np.float32)
        write_offsets = self._offsets[:-1].copy()
        for postings in self._postings():
            self._insert(postings, write_offsets)

    def _postings(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the postings of all vectors in batches of ``(ids, terms, weights, is_light)``."""
        offsets = self._vectors.offsets
        for chunk in chunk_by_weight(self._sizes, _ENTRIES_PER_BATCH):
            parent_indices = lengths_to_parent_indices(self._sizes[chunk])
            ids = chunk.start + parent_indices
            entries = np.arange(offsets[chunk.start], offsets[chunk.stop])
            weights = self._vectors.weights_at(ids, entries)
            max_weights = np.maximum.reduceat(
                weights, offsets[chunk] - offsets[chunk.start]
            )
            thresholds = np.minimum(
                _LIGHT_SHARE * np.sqrt(np.abs(1 - max_weights**2)), _LIGHT_WEIGHT
            )
            yield ids, self._vectors.terms.take(entries), weights, weights < thresholds[
                parent_indices
            ]

    def _insert(
        self, postings: tuple[np.ndarray, ...], write_offsets: np.ndarray
    ) -> None:
        """Insert a batch of postings. ``write_offsets`` tracks each list's next free position."""
        ids, terms, weights, is_light = postings
        weights = np.nextafter(weights.astype(np.float32), np.float32(np.inf))
        maxima_rows = self._maxima_rows.take(terms)
        matrix_rows = self._matrix_rows.take(terms)
        is_heavy = ~is_light | (maxima_rows < 0)
        light_idx = np.flatnonzero(~is_heavy)
        starts = maxima_rows[light_idx].astype(np.int64) * self._maxima.shape[1]
        np.maximum.at(
            self._maxima.ravel(),
            starts + ids[light_idx] // self._block_size,
            weights[light_idx],
        )
        dense_idx = np.flatnonzero(is_heavy & (matrix_rows >= 0))
        self._matrix[matrix_rows[dense_idx], ids[dense_idx]] = weights[dense_idx]
        sparse_idx = np.flatnonzero(is_heavy & (matrix_rows < 0))
        terms, order = sort_with_places(terms[sparse_idx])
        starts = np.flatnonzero(mark_run_starts(terms))
        lengths = np.diff(starts, append=len(terms))
        positions = concat_ranges(write_offsets[terms[starts]], lengths)
        self._ids[positions], self._weights[positions] = (
            ids[sparse_idx[order]],
            weights[sparse_idx[order]],
        )
        write_offsets[terms[starts]] += lengths

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and cosine scores, best first; ties go to lower ids."""
        top_hits = np.full((len(queries.sizes), min(k, self.size)), -1)
        if top_hits.size:
            columns = np.zeros(len(self._matrix_rows), np.int32)
            posting_counts = np.add.reduceat(
                self._lists(queries.terms)[1], queries.offsets[:-1]
            )
            cell_counts = self.size + posting_counts + _QUERY_BATCH_SIZE * queries.sizes
            for chunk in chunk_by_weight(
                cell_counts.clip(_CELLS_PER_BATCH // _QUERY_BATCH_SIZE),
                _CELLS_PER_BATCH,
            ):
                self._fill(
                    top_hits[chunk],
                    queries.take(np.arange(chunk.start, chunk.stop)),
                    columns,
                )
        top_hits = top_hits[:, ::-1]
        return _ID_MASK - (top_hits & _ID_MASK), (top_hits >> _ID_BITS) / _SCALE

    def _lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each term's posting list."""
        starts = self._offsets[terms]
        return starts, self._offsets[terms + 1] - starts

    def _fill(
        self, top_hits: np.ndarray, queries: Vectors, columns: np.ndarray
    ) -> None:
        """Fill ``top_hits`` for a query batch. ``columns`` is a zeroed scratch buffer."""
        columns[queries.terms] = 1 + np.arange(len(queries.terms))
        table = _QueryTable(columns, np.zeros((len(top_hits), 1 + len(queries.terms))))
        table.weights[
            lengths_to_parent_indices(queries.sizes), columns[queries.terms]
        ] = queries.weights
        heavy_bounds = self._heavy_bounds(queries)
        light_bounds = self._light_bounds(queries)
        heavy_by_block = heavy_bounds.reshape(*light_bounds.shape, self._block_size)
        heavy_maxima = heavy_by_block.max(axis=2)

        # Score each query's best candidates first to raise the pruning threshold early.
        rows = np.arange(len(top_hits))[:, None]
        k = top_hits.shape[1]
        blocks = _top_k_indices(heavy_maxima, k)
        candidate_bounds = heavy_by_block[rows, blocks].reshape(len(top_hits), -1)
        block_idx, positions = np.divmod(
            _top_k_indices(candidate_bounds, k), self._block_size
        )
        seed_ids = blocks[rows, block_idx] * self._block_size + positions
        self._score(top_hits, table, rows.repeat(k), seed_ids.ravel())
        heavy_bounds[rows, seed_ids] = -np.inf

        rows, blocks = np.nonzero(
            heavy_maxima + light_bounds >= _pruning_thresholds(top_hits)
        )
        candidate_bounds = (
            heavy_by_block[rows, blocks] + light_bounds[rows, blocks, None]
        )
        self._score_block(top_hits, table, rows, blocks, candidate_bounds)
        columns[queries.terms] = 0

    def _heavy_bounds(self, queries: Vectors) -> np.ndarray:
        """Return an upper bound on the heavy weights' score contribution, per query and id."""
        query_idx = lengths_to_parent_indices(queries.sizes)
        rows = self._matrix_rows[queries.terms]
        dense_weights = np.zeros((len(queries.sizes), len(self._matrix)))
        dense_weights[query_idx[rows >= 0], rows[rows >= 0]] = queries.weights[
            rows >= 0
        ]
        bounds = dense_weights @ self._matrix
        starts, lengths = self._lists(queries.terms)
        postings = concat_ranges(starts, lengths)
        flat_idx = np.repeat(query_idx * bounds.shape[1], lengths) + self._ids.take(
            postings
        )
        products = np.repeat(queries.weights, lengths) * self._weights.take(postings)
        np.add.at(bounds.ravel(), flat_idx, products)
        bounds[:, self.size :] = -np.inf
        return bounds

    def _light_bounds(self, queries: Vectors) -> np.ndarray:
        """Return an upper bound on the light weights' score contribution, per query and block."""
        rows = self._maxima_rows[queries.terms]
        light_idx = np.flatnonzero(rows >= 0)
        rows, weights = rows[light_idx], queries.weights[light_idx].astype(np.float32)
        spans = pairwise(np.searchsorted(light_idx, queries.offsets))
        sums = [
            weights[start:end] @ self._maxima[rows[start:end]] for start, end in spans
        ]
        # Pad the bound, since each term of a float32 sum may have been rounded down.
        return np.array(sums, float) * (1 + _LIGHT_TERMS * np.finfo(np.float32).eps)

    def _score_block(
        self,
        top_hits: np.ndarray,
        queries: _QueryTable,
        rows: np.ndarray,
        blocks: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """For each (row, block) pair, score the vectors whose ``bounds`` reach the threshold."""
        pair_idx, positions = np.nonzero(bounds >= _pruning_thresholds(top_hits)[rows])
        self._score(
            top_hits,
            queries,
            rows[pair_idx],
            blocks[pair_idx] * self._block_size + positions,
        )

    def _score(
        self,
        top_hits: np.ndarray,
        queries: _QueryTable,
        rows: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Score each candidate in ``ids`` and merge it into its row of ``top_hits``."""
        cosines = np.zeros(len(ids))
        for chunk in chunk_by_weight(self._sizes[ids], _ENTRIES_PER_BATCH):
            cosines[chunk] = self._cosines(queries, rows[chunk], ids[chunk])
        new_hits = (
            np.rint(_SCALE * cosines).astype(np.int64) << _ID_BITS | _ID_MASK - ids
        )
        num_queries, k = top_hits.shape
        hits = np.append(top_hits, new_hits)
        query_idx = np.append(np.arange(num_queries).repeat(k), rows)
        ends = np.cumsum(np.bincount(query_idx))
        top_hits[:] = hits[np.lexsort((hits, query_idx))][
            ends[:, None] + np.arange(-k, 0)
        ]

    def _cosines(
        self, queries: _QueryTable, rows: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine similarity of each (query, indexed vector) pair."""
        sizes = self._sizes[ids]
        entries = concat_ranges(self._vectors.offsets[ids], sizes)
        flat_idx = np.repeat(rows * queries.weights.shape[1], sizes)
        flat_idx += queries.columns.take(self._vectors.terms.take(entries))
        query_weights = queries.weights.take(flat_idx)
        matched_idx = np.flatnonzero(query_weights > 0)
        pair_idx = lengths_to_parent_indices(sizes)[matched_idx]
        products = query_weights[matched_idx] * self._vectors.weights_at(
            ids[pair_idx], entries[matched_idx]
        )
        return np.bincount(pair_idx, products, len(ids))


def _build_term_index(selected_terms: np.ndarray, num_terms: int) -> np.ndarray:
    """Map each term to its position in ``selected_terms``, or -1 if absent."""
    positions = np.full(num_terms, -1, np.int16)
    positions[selected_terms] = np.arange(len(selected_terms))
    return positions


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` largest values in each row, in no particular order."""
    return np.argpartition(-values, min(k, values.shape[1]) - 1)[:, :k]


def _pruning_thresholds(top_hits: np.ndarray) -> np.ndarray:
    """Return a column of thresholds below which no score can round up to tie a row's k-th hit."""
    return ((top_hits[:, :1] >> _ID_BITS) - 1) / _SCALE
