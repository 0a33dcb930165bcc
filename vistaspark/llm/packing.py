"""Best-fit-decreasing bin packing through a balanced tree of remaining capacities."""

from __future__ import annotations

import random
from dataclasses import dataclass


@dataclass
class _Node:
    room: int
    bin: int
    rank: float
    left: _Node | None = None
    right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """Nodes below the key, and the others."""
    if node is None:
        return None, None
    if (node.room, node.bin) < key:
        low, high = _split(node.right, key)
        node.right = low
        return node, high
    low, high = _split(node.left, key)
    node.left = high
    return low, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.rank > high.rank:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def pack(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each item. Items go by size, largest first, into the bin with the least room that fits.

    Bins are opened only when no open one has room. The open bins are kept in a randomly
    balanced search tree, so each item takes time logarithmic in the number of bins. Equal
    sizes go by position, and the tree's ranks come from a fixed seed: the result is repeatable.
    """
    if sizes and max(sizes) > capacity:
        raise ValueError(f"an item of {max(sizes)} doesn't fit into a capacity of {capacity}")
    ranks, tree, used = random.Random(0), None, 0
    bins = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        low, high = _split(tree, (sizes[i], -1))
        best = high
        while best is not None and best.left is not None:
            best = best.left
        if best is None:
            best = _Node(capacity, used, ranks.random())
            used += 1
        else:
            _, high = _split(high, (best.room, best.bin + 1))
        bins[i] = best.bin
        room = _Node(best.room - sizes[i], best.bin, ranks.random())
        below, above = _split(_merge(low, high), (room.room, room.bin))
        tree = _merge(_merge(below, room), above)
    return bins


def pack_into(sizes: list[int], n_bins: int) -> list[int]:
    """Pack into at most ``n_bins`` bins of the smallest capacity that bisection finds to be enough."""
    low, high = max([1, *sizes, -(-sum(sizes) // n_bins)]), max(1, sum(sizes))
    best = [0] * len(sizes)
    while low <= high:
        middle = (low + high) // 2
        bins = pack(sizes, middle)
        if max(bins, default=0) < n_bins:
            best, high = bins, middle - 1
        else:
            low = middle + 1
    return best
