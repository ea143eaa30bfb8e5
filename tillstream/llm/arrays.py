"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    run_starts = np.flatnonzero(mark_run_starts(keys))
    distinct_keys = keys[run_starts]
    return (
        distinct_keys >> 32,
        distinct_keys & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def sort_with_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    # Pack each index into its key, since sorting integers is several times faster than argsort.
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def argsort_within_groups(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return indices that sort uint64 ``hashes`` within each group. ``group_ids`` must be ascending."""
    prefix_bits = (
        63 - int(group_ids.max(initial=1)).bit_length() - len(group_ids).bit_length()
    )
    # The hash prefix almost always determines the order, so one sort usually suffices instead of two.
    _, order = sort_with_places(
        group_ids << prefix_bits | (hashes >> 64 - prefix_bits).view(np.int64)
    )
    sorted_hashes = hashes[order]
    is_out_of_order = (sorted_hashes[1:] < sorted_hashes[:-1]) & (
        group_ids[1:] == group_ids[:-1]
    )
    return np.lexsort((hashes, group_ids)) if is_out_of_order.any() else order


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``; oversized elements get their own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ values >> 31


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Build an Arrow array of ``count`` lists from flat values and their ascending parent indices."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
