"""Best-fit-decreasing bin packing on a histogram of sizes.

Items of equal size go into the same bin until no more fit, so they are placed in a single step.
The result is identical to packing item by item, but the cost scales only with the number of
distinct sizes and bins.
"""

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]
BinSpace = tuple[int, int]


class Placement(NamedTuple):
    """Assignment of the items of one ``size``, ranks ``first`` through ``last``, to ``bin``."""

    size: int
    first: int
    last: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack ``(size, count)`` items, largest first, each into the fullest bin that has room.

    Ties go to the bin opened first. An item larger than the capacity gets its own bin.
    """
    placements, open_bins, num_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        placed = 0
        while placed < count:
            open_bins, best_fit = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_fit or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(count - placed, max(free_space // size, 1))
            placements.append(Placement(size, placed, placed + num_items - 1, bin_id))
            placed += num_items
            if free_space > num_items * size:
                open_bins = _insert(open_bins, (free_space - num_items * size, bin_id))
    return placements


def find_min_capacity(histogram: Histogram, max_bins: int) -> int:
    """Find a capacity at which the items fit in ``max_bins`` bins, but not at one unit less."""

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < max_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    shared_bins = max_bins
    for size, count in sorted(histogram, reverse=True):
        if size * shared_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        shared_bins = shared_bins - count

    lower_bound = max((remaining_size - 1) // shared_bins, 0)
    step = 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


class _Node(NamedTuple):
    """A node of the AVL tree that orders the open bins by ``(free_space, bin_id)``."""

    left: "_Node | None"
    key: BinSpace
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: BinSpace, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: BinSpace, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating to restore balance."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: BinSpace) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, bound: BinSpace
) -> tuple[_Node | None, BinSpace | None]:
    """Remove the smallest key >= ``bound`` and return the new tree and that key (or None)."""
    if node is None:
        return None, None
    if node.key < bound:
        right, ceiling = _pop_ceiling(node.right, bound)
        return _rebalance(node.left, node.key, right), ceiling
    left, ceiling = _pop_ceiling(node.left, bound)
    if ceiling:
        return _rebalance(left, node.key, node.right), ceiling
    right, successor = _pop_ceiling(node.right, bound)
    return (_rebalance(left, successor, right) if successor else left), node.key
