"""Bin packing: best fit decreasing, improved by a local search of exchanges between bins."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
Items = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into as few bins as the heuristic can, and return each bin's item indices."""
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        pos = bisect_left(open_bins, (sizes[item], 0))
        if pos < len(open_bins):
            free_space, bin_id = open_bins.pop(pos)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve_packing(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Apply moves and 1-for-1 or 2-for-1 swaps while they increase the sum of squared bin loads.

    These exchanges concentrate free space in fewer bins, until some become empty. The search stops
    at a local optimum, or when the bin count reaches the lower bound set by the total size.
    """
    search = _LocalSearch(bins, sizes, capacity)
    min_bins = -(-sum(sizes) // capacity)
    while search.n_bins() > min_bins and search.sweep():
        pass
    return [items for items in search.bins if items]


class _LocalSearch:
    """Search state: the bins, plus the items and item pairs of underfull bins indexed by size."""

    def __init__(self, bins: Sequence[Bin], sizes: Sequence[int], capacity: int):
        self._sizes, self._capacity = sizes, capacity
        # A modified bin is emptied and re-added under a new ID, which invalidates its heap entries.
        self.bins: list[Bin] = []
        self._fills: list[int] = []
        self._offers = {1: defaultdict(list), 2: defaultdict(list)}
        for items in bins:
            self._enter(list(items))

    def n_bins(self) -> int:
        return sum(map(bool, self.bins))

    def sweep(self) -> bool:
        """Fill each bin as far as possible, fullest first. Return whether any bin changed."""
        initial_count = len(self.bins)
        underfull = [
            i
            for i in range(initial_count)
            if self.bins[i] and self._fills[i] < self._capacity
        ]
        for target in sorted(underfull, key=lambda bin_id: -self._fills[bin_id]):
            while self.bins[target] and (exchange := self._best_exchange(target)):
                outgoing, source, incoming = exchange
                self._replace(source, incoming, outgoing)
                target = self._replace(target, outgoing, incoming)
        return len(self.bins) > initial_count

    def _best_exchange(self, target: int) -> tuple[Items, int, Items] | None:
        """Return the best exchange as ``(outgoing items, source bin, incoming items)``, or None."""
        load = self._fills[target]
        best = None
        best_gain = 0
        for (n_outgoing, size), outgoing in [
            ((0, 0), ()),
            *self._bundles(target).items(),
        ]:
            for n_incoming in (1, 2) if n_outgoing == 1 else (1,):
                heaps_by_size = self._offers[n_incoming]
                for delta in range(1, self._capacity - load + 1):
                    heap = heaps_by_size.get(size + delta)
                    if not heap or delta * (load + delta - heap[0][0]) <= best_gain:
                        continue
                    if candidate := self._emptiest(heap, target):
                        source_load, source, incoming = candidate
                        if (gain := delta * (load + delta - source_load)) > best_gain:
                            best = (outgoing, source, incoming)
                            best_gain = gain
        return best

    def _emptiest(self, heap: list, target: int) -> tuple[int, int, Items] | None:
        """Return a valid heap entry from the least-loaded bin other than ``target``, or None."""
        while heap and not self.bins[heap[0][1]]:
            heappop(heap)
        if not heap or heap[0][1] != target:
            return heap[0] if heap else None
        target_entry = heappop(heap)
        candidate = self._emptiest(heap, target)
        heappush(heap, target_entry)
        return candidate

    def _bundles(self, bin_id: int) -> dict[tuple[int, int], Items]:
        """Map each ``(item count, total size)`` to a representative item or pair from the bin."""
        by_size = defaultdict(list)
        for item in self.bins[bin_id]:
            by_size[self._sizes[item]].append(item)
        subsets = {(1, size): (items[0],) for size, items in by_size.items()}
        for a, b in combinations(
            [item for items in by_size.values() for item in items[:2]], 2
        ):
            subsets[2, self._sizes[a] + self._sizes[b]] = (a, b)
        return subsets

    def _replace(self, bin_id: int, outgoing: Items, incoming: Items) -> int:
        items, self.bins[bin_id] = self.bins[bin_id], []
        return self._enter(
            [item for item in items if item not in outgoing] + list(incoming)
        )

    def _enter(self, items: Bin) -> int:
        bin_id = len(self.bins)
        load = sum(self._sizes[item] for item in items)
        self.bins.append(items)
        self._fills.append(load)
        if load < self._capacity:
            for (n_items, size), subset in self._bundles(bin_id).items():
                heappush(self._offers[n_items][size], (load, bin_id, subset))
        return bin_id
