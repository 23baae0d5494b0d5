"""Balance items across windows using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence

Window = tuple[int, list[int]]


def _merge_partitions(
    left: list[Window], right: list[Window], count: int
) -> list[Window]:
    """Merge two partial partitions, pairing the lightest windows of one with the other's heaviest.

    A partition stores only the non-empty ones of its ``count`` windows, sorted by ascending load.
    """
    if len(left) < len(right):
        left, right = right, left
    overlap = max(0, len(left) + len(right) - count)
    pairs = zip(left[:overlap], reversed(right[:overlap]))
    combined = [
        (load_a + load_b, items_a + items_b)
        for (load_a, items_a), (load_b, items_b) in pairs
    ]
    del left[:overlap]
    for window in combined + right[overlap:]:
        insort(left, window)
    return left


def balance_windows(sizes: Sequence[int], count: int) -> list[Window]:
    """Return at most ``count`` windows as (load, item indices), sorted by ascending load.

    Each item starts in its own partition. The two partitions with the largest difference between
    their heaviest and lightest windows are repeatedly merged until only one remains.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, partition = heapq.heappop(heap)
        merged = _merge_partitions(partition, heap[0][2], count)
        min_load = merged[0][0] if len(merged) == count else 0
        heapq.heapreplace(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items and return each window's item indices. No item may exceed ``capacity``.

    Starts from the lower bound on the number of windows and adds more until none overflows.
    """
    num_windows = -(-sum(sizes) // capacity)
    while True:
        windows = balance_windows(sizes, num_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return [items for _, items in windows]
        num_windows += -(-overflow // capacity)
