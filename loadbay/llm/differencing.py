"""Multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
import math
from collections.abc import Sequence

Subset = tuple[int, list[int]]


def partition_into_windows(
    sizes: Sequence[int], capacity: int, max_windows: float = math.inf
) -> list[list[int]] | None:
    """Pack items, none larger than ``capacity``, into balanced windows and return each window's item indices.

    Starts with the fewest windows that could hold the total size. If any overflow, retries with enough extra windows
    to hold the excess. Needs at most one window per item, and returns ``None`` if the count exceeds ``max_windows``.
    """
    num_windows = -(-sum(sizes) // capacity)
    while num_windows <= max_windows:
        windows = balance(sizes, num_windows)
        overflow = sum(total - capacity for total, _ in windows if total > capacity)
        if not overflow:
            return [items for _, items in windows]
        num_windows += -(-overflow // capacity)
    return None


def balance(sizes: Sequence[int], num_subsets: int) -> list[Subset]:
    """Split items into ``num_subsets`` subsets with near-equal sums. Return the sum and items of each non-empty one.

    Each item starts as its own partial partition. The two with the widest spread between their largest and smallest
    subset sums are merged so that their imbalances cancel, until one remains. A partial partition is a heap of its
    non-empty subsets, so the cost of a merge scales with the smaller of the two.
    """
    heap = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_sum, subsets = heapq.heappop(heap)
        _, _, other_max_sum, other_subsets = heapq.heappop(heap)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        max_sum = max(
            max_sum, other_max_sum, _merge_subsets(subsets, other_subsets, num_subsets)
        )
        min_sum = subsets[0][0] if len(subsets) == num_subsets else 0
        heapq.heappush(heap, (min_sum - max_sum, tiebreaker, max_sum, subsets))
    return heap[0][3] if heap else []


def _merge_subsets(
    subsets: list[Subset], other_subsets: list[Subset], num_subsets: int
) -> int:
    """Merge ``other_subsets`` into ``subsets``, pairing largest sums with smallest. Return the largest new sum."""
    other_subsets.sort(reverse=True)
    num_empty = num_subsets - len(subsets)
    merged = other_subsets[:num_empty]
    for total, items in other_subsets[num_empty:]:
        target_total, target_items = heapq.heappop(subsets)
        target_items.extend(items)
        merged.append((target_total + total, target_items))
    for subset in merged:
        heapq.heappush(subsets, subset)
    return max(total for total, _ in merged)
