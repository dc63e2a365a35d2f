"""Bin packing within a single task: best-fit decreasing, then local search over the underfull bins.

A bin is a list of item lengths. Items of equal length are interchangeable, so they are assigned to bins afterwards.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items longest first, placing each in the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_gap: dict[int, list[Bin]] = defaultdict(list)
    # Bit g is set while some bin has a gap (remaining capacity) of g.
    gap_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := gap_mask >> length:
            gap = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_gap[gap].pop()
            gap_mask ^= (not bins_by_gap[gap]) << gap
        else:
            gap, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_gap[gap - length].append(best_bin)
        gap_mask |= 1 << gap - length
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items until the sum of squared fills stops increasing or the bin count reaches its lower bound.

    Each exchange moves length from an emptier bin to a fuller one, concentrating free space in a few bins until they
    are empty. A bin trades up to two items for one or two items with a greater total length.
    The sum of squared fills is a bounded integer that increases with every exchange, so the search terminates.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins:
        exchange_index = _ExchangeIndex(bins, capacity)
        # Short items are more useful in large gaps than in bins that are nearly full.
        emptiest_first = sorted(range(len(bins)), key=lambda index: sum(bins[index]))
        num_exchanges = sum(exchange_index.top_up(index) for index in emptiest_first)
        bins = [items for items in bins if items]
        if not num_exchanges:
            break
    return bins


def _enumerate_bundles(items: Bin) -> list[Bundle]:
    lengths = sorted(set(items))
    equal_pairs = [(length, length) for length in lengths if items.count(length) > 1]
    return [*combinations(lengths, 1), *combinations(lengths, 2), *equal_pairs]


class _ExchangeIndex:
    """Candidate bundles from underfull bins, in one min-heap per total length, ordered by the donor's remaining fill.

    An exchange increases the sum of squared fills if and only if the donor retains less than the receiver does.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._versions = [0] * len(bins)
        self._offers: dict[int, list[tuple[int, int, int, Bundle]]] = defaultdict(list)
        self._least_kept = np.full(capacity + 1, capacity)
        for index in range(len(bins)):
            self._offer(index)

    def top_up(self, receiver: int) -> int:
        """Apply the bin's best exchange until none remains, and return the number of exchanges."""
        items, num_exchanges = self._bins[receiver], 0
        self._versions[receiver] += 1
        while 0 < (fill := sum(items)) < self._capacity:
            candidates = filter(
                None,
                (
                    self._best_for(outgoing, fill)
                    for outgoing in [(), *_enumerate_bundles(items)]
                ),
            )
            best = max(candidates, default=None)
            if best is None:
                break
            _, donor, incoming, outgoing = best
            for source, target, bundle in (
                (items, self._bins[donor], outgoing),
                (self._bins[donor], items, incoming),
            ):
                for length in bundle:
                    source.remove(length)
                    target.append(length)
            self._offer(donor)
            num_exchanges += 1
        self._offer(receiver)
        return num_exchanges

    def _best_for(
        self, outgoing: Bundle, fill: int
    ) -> tuple[int, int, Bundle, Bundle] | None:
        """Return the highest-gain exchange for `outgoing` as (gain, donor, incoming, outgoing), or None."""
        size = sum(outgoing)
        candidate_mask = (
            self._least_kept[size + 1 : size + self._capacity - fill + 1] < fill - size
        )
        for gain in (candidate_mask.nonzero()[0][::-1] + 1).tolist():
            heap = self._offers[size + gain]
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heapq.heappop(heap)
            self._least_kept[size + gain] = heap[0][0] if heap else self._capacity
            if heap and heap[0][0] < fill - size:
                return gain, heap[0][1], heap[0][3], outgoing
        return None

    def _offer(self, index: int) -> None:
        self._versions[index] += 1
        fill = sum(self._bins[index])
        if fill < self._capacity:
            for bundle in _enumerate_bundles(self._bins[index]):
                size = sum(bundle)
                heapq.heappush(
                    self._offers[size],
                    (fill - size, index, self._versions[index], bundle),
                )
                if fill - size < self._least_kept[size]:
                    self._least_kept[size] = fill - size
