"""Bin packing by bin completion, based on Korf, "A New Algorithm for Optimal Bin Packing" (2002).

Items are represented only by size, so the search treats equal-sized items as interchangeable.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

type Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, in descending size order, into the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set if any bin has exactly r capacity remaining.
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + _lowest_set_bit_index(feasible_mask)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from total size plus unavoidable waste in bins with large items."""
    counts = Counter(sizes)
    waste = carryover = 0
    for free_space in range(1, (capacity + 1) // 2):
        carryover += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(-carryover, 0)
        carryover = max(carryover, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack_with_bin_completion(
    sizes: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack all items into the fewest bins found within a search budget of ``steps`` steps.

    The result is never worse than best-fit decreasing, and is optimal if the search finishes under budget.
    """
    return _BinCompletionSearch(sizes, capacity, steps).run()


class _BinCompletionSearch:
    """Depth-first branch and bound over completions of the bin containing the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self.bound = bin_count_lower_bound(sizes, capacity)
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.left = Counter(sizes)
        self.available = sum(
            1 << size for size in self.left
        )  # Bit s is set if an item of size s is still unpacked.
        self.closed: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        stack, max_depth = [self._fillings()], 0
        while stack and self.steps > 0 and len(self.incumbent) > self.bound:
            if completion := next(stack[-1], None):
                self._close(completion)
                stack.append(self._fillings())
                continue
            if not self.available or len(self.closed) > max_depth:
                max_depth = len(self.closed)
                self._finish_by_best_fit()
            stack.pop()
            if self.closed:
                self._reopen()
        self._finish_by_best_fit()
        return self.incumbent

    def _finish_by_best_fit(self) -> None:
        self.steps -= self.left.total()
        bins = self.closed + best_fit_decreasing(self.left.elements(), self.capacity)
        if len(bins) < len(self.incumbent):
            self.incumbent = bins

    def _allowed_waste(self) -> int:
        """Return the maximum capacity the remaining bins can waste while still improving on the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated completions for the largest item in order of increasing waste, up to the allowed waste."""
        if not self.available:
            return
        largest = self.available.bit_length() - 1
        free_space = self.capacity - largest
        smallest = _lowest_set_bit_index(self.available)
        for waste in chain(range(free_space - smallest + 1), [free_space]):
            if waste > self._allowed_waste() or self.steps <= 0:
                return
            for subset in self._subsets(free_space - waste, largest, largest):
                if not self._is_dominated(largest, subset, waste):
                    yield [largest, *subset]

    def _subsets(self, target_sum: int, max_size: int, largest: int) -> Iterator[Bin]:
        """Yield subsets of items up to ``max_size`` that sum to ``target_sum``, reserving one of size ``largest``."""
        if target_sum == 0:
            yield []
            return
        candidate_mask = self.available & ((2 << min(target_sum, max_size)) - 1)
        while candidate_mask and self.steps > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            for count in range(
                min(self.left[size] - (size == largest), target_sum // size), 0, -1
            ):
                self.steps -= 1
                remainder = target_sum - count * size
                if remainder == 0 or candidate_mask & ((2 << remainder) - 1):
                    for subset in self._subsets(remainder, size - 1, largest):
                        yield [size] * count + subset

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Check whether an excluded item fits in place of items with a smaller sum, or several with an equal sum."""
        subset_sums, replacement_mask = (
            1,
            0,
        )  # Bit s marks sum s of any subset and of a multi-item one, respectively.
        for size in subset:
            replacement_mask |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        for gain in range(1, waste + 1):
            replacement_mask |= subset_sums << gain
        exhausted_mask = sum(
            1 << size
            for size, count in Counter([largest, *subset]).items()
            if count == self.left[size]
        )
        return bool(replacement_mask & (self.available - exhausted_mask))

    def _close(self, completion: Bin) -> None:
        self.closed.append(completion)
        self.waste += self.capacity - sum(completion)
        for size in completion:
            self.left[size] -= 1
            if not self.left[size]:
                self.available ^= 1 << size

    def _reopen(self) -> None:
        completion = self.closed.pop()
        self.waste -= self.capacity - sum(completion)
        for size in completion:
            self.left[size] += 1
            self.available |= 1 << size


def _lowest_set_bit_index(mask: int) -> int:
    return (mask & -mask).bit_length() - 1
