"""Marginalization over all segmentations of words into subword pieces from a fixed vocabulary."""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    sort_with_places,
)
from tillstream.llm.fm_index import RankBitVector
from tillstream.llm.words import utf8_buffers

# Longer words are split into chunks, which bounds the steps in a forward or backward pass.
MAX_WORD_BYTES = 512


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a byte-level vocabulary from a ``.tiktoken`` rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class PieceTrie:
    """A level-order trie of pieces, where a node's id is the rank of its incoming edge.

    Single bytes are always included, so any word can be segmented. ``pieces`` is indexed by id.
    """

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        level_order = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(level_order)}
        edges = np.zeros(256 * len(nodes), bool)
        edges[[256 * nodes[prefix[:-1]] + prefix[-1] for prefix in level_order[1:]]] = (
            True
        )
        self._edges = RankBitVector(edges)
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def find(self, data: np.ndarray, max_lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece occurrence in ``data``.

        ``max_lengths`` limits the match length at each start position.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            edges = 256 * nodes + data[starts + length - 1]
            has_edge = self._edges[edges]
            starts = starts[has_edge]
            nodes = self._edges.rank(edges[has_edge]) + 1
            ids = self._piece_at[nodes]
            hits = np.flatnonzero(ids >= 0)
            matches.append((starts[hits], np.full(len(hits), length), ids[hits]))
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for one or more space-prefixed words, with a node per byte boundary.

    ``pieces`` and ``words`` hold the piece id and word index of each edge. The methods take edge
    log weights, optionally with one column per model.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        word_bytes, offsets = utf8_buffers(words)
        data = np.insert(word_bytes, offsets[:-1], ord(" "))
        sizes = np.diff(offsets) + 1
        part_counts = -(-sizes // MAX_WORD_BYTES)
        part_offsets = MAX_WORD_BYTES * concat_ranges(
            np.zeros_like(part_counts), part_counts
        )
        sizes = np.minimum(np.repeat(sizes, part_counts) - part_offsets, MAX_WORD_BYTES)
        part_ids = lengths_to_parent_indices(sizes)
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        remaining_bytes = sizes[part_ids] - positions
        starts, lengths, self.pieces = trie.find(data, remaining_bytes)

        self._parts = part_ids[starts]
        self._first_parts = lengths_to_offsets(part_counts)[:-1]
        self.words = lengths_to_parent_indices(part_counts)[self._parts]
        self._tails = starts + self._parts
        self._heads = self._tails + lengths
        self._finals = np.cumsum(sizes + 1) - 1
        self._from_start = positions[starts] + lengths
        self._to_end = remaining_bytes[starts]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total weight over all segmentations (forward algorithm)."""
        forward = self._sweep(self._tails, self._heads, self._from_start, weights)
        return np.add.reduceat(forward[self._finals], self._first_parts)

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is in its word's segmentation."""
        forward = self._sweep(self._tails, self._heads, self._from_start, weights)
        backward = self._sweep(self._heads, self._tails, self._to_end, weights)
        log_totals = forward[self._finals][self._parts]
        return np.exp(
            forward[self._tails] + weights + backward[self._heads] - log_totals
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over paths to each node, one depth at a time across all words."""
        num_nodes = self._finals[-1] + 1
        keys, order = sort_with_places(depths * num_nodes + targets)
        log_sums = np.zeros((num_nodes, *weights.shape[1:]))
        depth_offsets = np.searchsorted(
            keys, num_nodes * np.arange(2, depths.max() + 1)
        )
        for edges in np.split(order, depth_offsets):
            edge_targets = targets[edges]
            run_starts = np.flatnonzero(mark_run_starts(edge_targets))
            incoming_scores = log_sums.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            log_sums[edge_targets[run_starts]] = np.logaddexp.reduceat(
                incoming_scores, run_starts
            )
        return log_sums
