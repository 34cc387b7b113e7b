"""Bin packing by bin completion (Korf, 2003) over a histogram of item lengths.

The branch-and-bound search fills one bin at a time, starting from the largest remaining item and
trying only undominated patterns in order of increasing waste. A branch is pruned when its
unavoidable waste rules out improving on the incumbent. Incumbents come from completing partial
solutions with best-fit decreasing. Each pattern is first repeated as often as the histogram allows,
so the cost depends on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

BinPattern = tuple[int, ...]
Packing = list[tuple[BinPattern, int]]
"""Pairs of a bin pattern (the item lengths in one bin) and the number of bins that use it."""

# Complete the current branch with best-fit decreasing whenever its depth is a multiple of this.
INCUMBENT_INTERVAL = 64


def n_bins(packing: Packing) -> int:
    return sum(repeats for _, repeats in packing)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Packing:
    """Pack items with best-fit decreasing, processing bins with the same pattern as a group."""
    bin_groups: list[tuple[int, BinPattern, int]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            best_fit_idx = bisect_left(bin_groups, (length,))
            fits_open_bin = best_fit_idx < len(bin_groups)
            free_space, pattern, repeats = (
                bin_groups.pop(best_fit_idx)
                if fits_open_bin
                else (capacity, (), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            n_used = min(repeats, remaining // items_per_bin)
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    n_used,
                ),
            )
            if fits_open_bin and n_used < repeats:
                insort(bin_groups, (free_space, pattern, repeats - n_used))
            remaining -= items_per_bin * n_used
    return [(pattern, repeats) for _, pattern, repeats in bin_groups]


def bin_count_lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on bins from item volume plus unfillable space next to large items."""
    waste = surplus = 0
    for free_space in range(1, (capacity + 1) // 2):
        surplus += free_space * (
            counts.get(free_space, 0) - counts.get(capacity - free_space, 0)
        )
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    volume = sum(length * count for length, count in counts.items())
    return -(-(volume + waste) // capacity)


def solve_bin_completion(
    counts: Mapping[int, int], capacity: int, max_steps: int
) -> Packing:
    """Return the best packing found after evaluating at most ``max_steps`` bin patterns.

    The result contains every item and never uses more bins than best-fit decreasing. It is optimal
    if the search finishes before reaching the step limit.
    """
    return _BinCompletionSearch(counts, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, counts: Mapping[int, int], capacity: int, max_steps: int):
        self._left = dict(sorted(counts.items()))
        self._capacity = capacity
        self._steps_left = max_steps

    def run(self) -> Packing:
        best = best_fit_decreasing(self._left, self._capacity)
        lower_bound = bin_count_lower_bound(self._left, self._capacity)
        n_best, n_used = n_bins(best), 0
        path: Packing = []
        branches = [self._branches(n_best)]
        while branches and n_best > lower_bound and self._steps_left > 0:
            if len(path) == len(branches):
                pattern, repeats = path.pop()
                self._take(pattern, -repeats)
                n_used -= repeats
            if (candidate := next(branches[-1], None)) is None:
                branches.pop()
                continue
            path.append(candidate)
            self._take(*candidate)
            n_used += candidate[1]
            n_needed = bin_count_lower_bound(self._left, self._capacity)
            if n_used + n_needed >= n_best:
                continue
            if not n_needed or len(path) % INCUMBENT_INTERVAL == 0:
                best = min(
                    best,
                    path + best_fit_decreasing(self._left, self._capacity),
                    key=n_bins,
                )
                n_best = n_bins(best)
            if n_needed:
                branches.append(self._branches(n_best - n_used))
        return best

    def _take(self, pattern: BinPattern, repeats: int) -> None:
        for length in pattern:
            self._left[length] -= repeats

    def _branches(self, upper_bound: int) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns that contain the largest item and fit the waste budget."""
        available = {length: count for length, count in self._left.items() if count}
        volume = sum(length * count for length, count in available.items())
        max_waste = (upper_bound - 1) * self._capacity - volume
        largest = max(available)
        available[largest] -= 1
        free_space = self._capacity - largest
        available = {
            length: count
            for length, count in available.items()
            if count and length <= free_space
        }
        subsets = _SubsetSums(available, free_space)
        for waste in range(min(free_space, max_waste) + 1):
            for completion in subsets.adding_up_to(free_space - waste):
                self._steps_left -= 1
                if self._steps_left < 0:
                    return
                if _is_dominated(completion, waste, available):
                    continue
                pattern = (largest, *completion)
                max_repeats = min(
                    self._left[length] // n for length, n in Counter(pattern).items()
                )
                yield pattern, max_repeats
                if max_repeats > 1:
                    yield pattern, 1


class _SubsetSums:
    """Subset-sum enumerator that uses bitmasks to prune unreachable totals."""

    def __init__(self, counts: Mapping[int, int], max_total: int):
        self._stock = counts
        self._lengths = sorted(counts)
        # Bit s of entry i is set if items of the i shortest lengths can sum to s.
        self._reachable = [1]
        full_mask = (2 << max_total) - 1
        for length in self._lengths:
            sums = self._reachable[-1]
            if sums != full_mask:
                for _ in range(min(counts[length], max_total // length)):
                    sums |= sums << length & full_mask
            self._reachable.append(sums)

    def adding_up_to(
        self, total: int, length_limit: int | None = None
    ) -> Iterator[BinPattern]:
        """Yield subsets of lengths below ``length_limit`` summing to ``total``, longest items first."""
        if not total:
            yield ()
        max_length = total if length_limit is None else min(total, length_limit - 1)
        for idx in reversed(range(bisect_right(self._lengths, max_length))):
            if not self._reachable[idx + 1] >> total & 1:
                return
            length = self._lengths[idx]
            for repeats in range(min(self._stock[length], total // length), 0, -1):
                for rest in self.adding_up_to(total - repeats * length, length):
                    yield (length,) * repeats + rest


def _is_dominated(
    completion: BinPattern, waste: int, available: Mapping[int, int]
) -> bool:
    """Check whether an unused item can be added, or can replace a shorter item or several items."""
    single_item_sums = multi_item_sums = 0
    for length in completion:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    replacements = multi_item_sums
    for extra in range(1, waste + 1):
        replacements |= (1 | single_item_sums | multi_item_sums) << extra
    while replacements:
        length = replacements.bit_length() - 1
        if available.get(length, 0) > completion.count(length):
            return True
        replacements ^= 1 << length
    return False
