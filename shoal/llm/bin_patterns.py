"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, so a packing is a list of patterns, each with the number of
bins that use it. Time and memory depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern shared by `bins` bins, with `contents` given as (item length, item count) pairs."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def pack_histogram(counts: np.ndarray) -> list[Pattern]:
    """Pack `counts[n]` items of each length n >= 1 into bins of capacity `len(counts) - 1`."""
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Fix bins that belong to some optimal packing (Martello and Toth 1990); return them and the remaining counts.

    A set of up to three items is fixed if it dominates every other feasible set containing its first item.
    Removing items only removes feasible sets, so a dominant set is fixed as many times as the counts allow.
    """
    counts, fixed, changed = counts.copy(), [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (dominant_lengths := _find_dominant_lengths(length, counts))
                is not None
            ):
                contents = Counter([length, *dominant_lengths])
                n_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in contents.items()
                )
                for item, per_bin in contents.items():
                    counts[item] -= n_bins * per_bin
                fixed.append(Pattern(n_bins, tuple(contents.items())))
                changed = True
    return fixed, counts


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Place each item, longest first, in the fullest bin it fits. Identical bins are filled in bulk."""
    capacity = len(counts) - 1
    by_residual = [(capacity, Pattern(int(counts.sum()), ()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            residual, pattern = by_residual.pop(bisect_left(by_residual, (length,)))
            # The chosen bin remains the best fit for items of this length until no more of them fit.
            per_bin = min(residual // length, remaining)
            n_bins = min(pattern.bins, remaining // per_bin)
            insort(
                by_residual,
                (
                    residual - per_bin * length,
                    Pattern(n_bins, (*pattern.contents, (length, per_bin))),
                ),
            )
            if n_bins < pattern.bins:
                insort(
                    by_residual,
                    (residual, Pattern(pattern.bins - n_bins, pattern.contents)),
                )
            remaining -= n_bins * per_bin
    return [pattern for _, pattern in by_residual if pattern.contents]


def _find_dominant_lengths(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths of up to two items that form a dominant set with an item of `length`, or None."""
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == length)
    items = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == residual or len(items) == 1 or items[:2].sum() > residual:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each item with the largest preceding item that fits in the same bin.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, residual - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= largest:
        return [largest]
    if pair_indices[-1] < 0:
        return None
    second = int(items[pair_indices[-1]])
    larger = items[items > second]
    return [largest, second] if len(larger) < 2 or larger[:2].sum() > residual else None
