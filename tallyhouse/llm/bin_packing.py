"""Bin packing on a histogram of lengths, so that its cost does not depend on the number of items.

The Martello and Toth (1990) reduction first fixes bins of up to three items that are known to be
part of an optimal packing. Best-fit decreasing then packs the remaining items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A group of `n_bins` identical bins. `copies` maps each item length to its count per bin."""

    n_bins: int
    copies: Mapping[int, int]


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly the items in `counts`, of lengths 1 to `capacity`."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and the remaining item counts.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of an item of
    A. A set that dominates all others with the same first item stays dominant as items are removed,
    so it is fixed as many times as the counts allow. This may make further sets dominant.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed_patterns: list[PackingPattern] = []
    prev_n_patterns = -1
    while len(fixed_patterns) > prev_n_patterns:
        prev_n_patterns = len(fixed_patterns)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while histogram[length] and (
                item_counts := _find_dominant_set(length, histogram, capacity)
            ):
                n_bins = min(
                    int(histogram[item]) // n for item, n in item_counts.items()
                )
                histogram[list(item_counts)] -= n_bins * np.array(
                    list(item_counts.values())
                )
                fixed_patterns.append(PackingPattern(n_bins, item_counts))
    return fixed_patterns, {
        length: int(histogram[length]) for length in np.flatnonzero(histogram).tolist()
    }


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    # Groups of identical bins by ascending remaining capacity. The last group holds the empty bins.
    groups = [_BinGroup(capacity, sum(counts.values()), {})]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            free_space, n_bins, item_counts = groups.pop(
                bisect_left(groups, length, key=_remaining_capacity)
            )
            # The chosen bin remains the best fit, so add as many items of this length as will fit.
            items_per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            n_remaining -= n_filled * items_per_bin
            filled = _BinGroup(
                free_space - items_per_bin * length,
                n_filled,
                {**item_counts, length: items_per_bin},
            )
            insort(groups, filled, key=_remaining_capacity)
            if n_filled < n_bins:
                insort(
                    groups,
                    _BinGroup(free_space, n_bins - n_filled, item_counts),
                    key=_remaining_capacity,
                )
    return [
        PackingPattern(group.n_bins, group.copies) for group in groups if group.copies
    ]


class _BinGroup(NamedTuple):
    room: int
    n_bins: int
    copies: Mapping[int, int]


def _remaining_capacity(group: _BinGroup) -> int:
    return group.room


def _find_dominant_set(
    length: int, histogram: np.ndarray, capacity: int
) -> Counter | None:
    """Find a set of up to three items that dominates all other feasible sets with this item."""
    free_space = capacity - length
    other_counts = histogram[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return Counter([length])
    largest = int(candidates[-1])
    if largest == free_space:
        return Counter([length, largest])
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. The largest item dominates any pair whose sum does not exceed it.
    n_partners = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    larger = candidates[n_partners > 0]
    smaller = candidates[n_partners[n_partners > 0] - 1]
    undominated_partners = smaller[larger + smaller > largest]
    if not len(undominated_partners):
        return Counter([length, largest])
    if larger[-1] == largest and undominated_partners.max() == smaller[-1]:
        return Counter([length, largest, int(smaller[-1])])
    return None
