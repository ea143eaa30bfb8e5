"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat)."""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillstream.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    mark_run_starts,
    splitmix64,
    sort_with_places,
)

_HEADER = struct.Struct("<BQ")
_TIE_BITS = 20
_MIN_SAVING = 1 / 256


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and the compressed ``sequence`` of symbols for a whole shard.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + n`` expands to ``rules[n]``,
    and ``lengths[n]`` is the number of ids in its full expansion.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_count: int = 3) -> Self:
        """Replace frequent pairs with new symbols until a pass shrinks the sequence by under 0.4%.

        Each pass simultaneously replaces the occurrences that are more frequent than both pairs they
        overlap. A pair needs ``min_count`` such occurrences to get a rule. Replacement only creates
        pairs that contain a new symbol, so a pair found to be infrequent is never counted again.
        """
        sequence = ids.astype(np.int64)
        num_terminals = int(sequence.max(initial=0)) + 1
        rules = [np.zeros((0, 2), np.int64)]
        lengths = np.ones(num_terminals, np.int64)
        is_candidate = np.ones(len(sequence), bool)
        while len(sequence) > min_count:
            bits = len(lengths).bit_length()
            starts = np.flatnonzero(is_candidate[:-1])
            pairs = sequence.take(starts) << bits | sequence[1:].take(starts)
            pairs, positions, rule_ids, is_frequent = _select_replacements(
                pairs, starts, min_count
            )
            rules.append(np.column_stack([pairs >> bits, pairs & (1 << bits) - 1]))
            sequence[positions] = len(lengths) + rule_ids
            is_new = sequence >= len(lengths)
            is_candidate[starts] = is_frequent
            is_candidate[:-1] |= is_new[1:]
            keep_indices = np.flatnonzero(np.append(True, ~is_new[:-1]))
            sequence = sequence.take(keep_indices)
            is_candidate = is_candidate.take(keep_indices)
            lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))
            if len(positions) <= _MIN_SAVING * len(sequence):
                break
        return cls(
            num_terminals, np.concatenate(rules), lengths[num_terminals:], sequence
        )

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in ``[start, end)``, expanding only the symbols that overlap the range."""
        lengths = np.append(np.ones(self.terminals, np.int64), self.lengths)
        left_children, right_children = np.ascontiguousarray(self.rules.T)
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        base_offset = offsets[first]
        ids = np.empty(offsets[last] - base_offset, "<u4")
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - base_offset
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminals] - self.terminals
            positions = positions[nonterminals]
            left = left_children[rule_ids]
            symbols = np.concatenate([left, right_children[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - base_offset : end - base_offset]


def pack_bits(values: np.ndarray) -> bytes:
    """Serialize as bit width (1 byte), count (8 bytes) and bit-packed values, all little-endian."""
    width = max(int(values.max(initial=0)).bit_length(), 1)
    value_bytes = values.astype("<u4").reshape(-1, 1).view(np.uint8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return (
        _HEADER.pack(width, values.size)
        + np.packbits(bits, bitorder="little").tobytes()
    )


def unpack_bits(packed: bytes) -> np.ndarray:
    width, count = _HEADER.unpack_from(packed)
    body = packed[_HEADER.size :] + bytes(8)
    unaligned_words = np.ndarray(len(body) - 7, "<i8", body, strides=1)
    bit_offsets = width * np.arange(count)
    return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1


def _select_replacements(
    pairs: np.ndarray, starts: np.ndarray, min_count: int
) -> tuple[np.ndarray, ...]:
    """Select non-overlapping ``pairs`` to replace, given their ascending positions ``starts``.

    Returns the pairs that get a rule, the positions to replace, the rule index for each position,
    and a mask over ``starts`` marking the pairs that occur at least ``min_count`` times.
    """
    sorted_pairs, order = sort_with_places(pairs)
    run_starts = np.flatnonzero(mark_run_starts(sorted_pairs))
    counts = np.diff(run_starts, append=len(pairs))
    is_frequent = counts >= min_count
    order = order.compress(np.repeat(is_frequent, counts))
    distinct = sorted_pairs.take(run_starts.compress(is_frequent))
    counts = counts.compress(is_frequent)

    tiebreakers = (splitmix64(distinct) >> 64 - _TIE_BITS).astype(np.int64)
    priority = np.zeros(len(pairs), np.int64)
    priority[order] = np.repeat((counts << _TIE_BITS | tiebreakers) << 1, counts)
    # Break ties by position parity, so alternate pairs are selected in a run of one symbol.
    priority -= starts & 1
    is_frequent = priority > 0
    is_disjoint = np.diff(starts) > 1
    is_selected = is_frequent.copy()
    is_selected[1:] &= is_disjoint | (priority[1:] > priority[:-1])
    is_selected[:-1] &= is_disjoint | (priority[:-1] > priority[1:])

    selected = np.flatnonzero(is_selected.take(order))
    counts = np.diff(np.searchsorted(selected, lengths_to_offsets(counts)))
    has_rule = counts >= min_count
    positions = starts.take(order.take(selected.compress(np.repeat(has_rule, counts))))
    return (
        distinct[has_rule],
        positions,
        lengths_to_parent_indices(counts[has_rule]),
        is_frequent,
    )
