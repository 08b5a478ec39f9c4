"""Bin packing over a size histogram, with time and memory that depend only on the bin capacity.

Items of the same size are interchangeable, so a plan is a list of packing patterns and their bin
counts. Each step processes all bins that share a pattern at once.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

# The contents of a bin as ordered (item size, item count) pairs.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Plan, dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Implements the reduction of Martello and Toth (1990). A set containing an item is dominant if
    its other items could replace those in any other feasible bin for that item. Removing items only
    eliminates alternatives, so a set stays dominant while items of its sizes remain.
    """
    remaining = +Counter(histogram)
    sizes, fixed_bins = sorted(remaining), []
    while True:
        previous_count = len(fixed_bins)
        for size in sizes[::-1]:
            while remaining[size] and (
                items := _dominant_set(size, sizes, remaining, capacity)
            ):
                pattern = Counter(items)
                bin_count = min(
                    remaining[item_size] // count
                    for item_size, count in pattern.items()
                )
                fixed_bins.append((tuple(pattern.items()), bin_count))
                for item_size, count in pattern.items():
                    remaining[item_size] -= count * bin_count
                    if not remaining[item_size]:
                        sizes.remove(item_size)
        if len(fixed_bins) == previous_count:
            return fixed_bins, dict(+remaining)


def _dominant_set(
    size: int, sizes: list[int], remaining: Counter, capacity: int
) -> list[int] | None:
    residual = capacity - size

    def iter_other_items(ordered_sizes: Iterator[int]) -> Iterator[int]:
        """Yield the other unpacked items of these sizes; at most three per size are ever needed."""
        return (
            item_size
            for item_size in ordered_sizes
            for _ in range(min(3, remaining[item_size] - (item_size == size)))
        )

    smallest = list(islice(iter_other_items(iter(sizes)), 3))
    max_extra_items = sum(
        sum(smallest[: count + 1]) <= residual for count in range(len(smallest))
    )
    if max_extra_items == 0:
        return [size]
    feasible_sizes = sizes[: bisect_right(sizes, residual)]
    largest = next(iter_other_items(reversed(feasible_sizes)))
    if max_extra_items == 1 or largest == residual:
        return [size, largest]
    if max_extra_items > 2:
        return None

    items = list(iter_other_items(iter(feasible_sizes)))
    pairs = [
        (items[high], items[low])
        for high in range(len(items))
        if (low := min(high, bisect_right(items, residual - items[high])) - 1) >= 0
    ]
    if largest >= max(map(sum, pairs)):
        return [size, largest]
    larger, smaller = pairs[-1]
    if larger == largest and smaller == max(second for _, second in pairs):
        return [size, larger, smaller]
    return None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    bins_by_residual: dict[int, Plan] = {}
    residuals: list[int] = []

    def add_bins(pattern: Pattern, bin_count: int, residual: int) -> None:
        if bin_count:
            if residual not in bins_by_residual:
                insort(residuals, residual)
            bins_by_residual.setdefault(residual, []).append((pattern, bin_count))

    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(residuals, size)
            if index == len(residuals):
                residual, pattern, bin_count = capacity, (), remaining
            else:
                residual = residuals[index]
                pattern, bin_count = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    del bins_by_residual[residual], residuals[index]
            # The chosen bin remains the best fit for items of this size until no more fit.
            items_per_bin = min(remaining, residual // size)
            bins_used = min(bin_count, remaining // items_per_bin)
            remaining -= bins_used * items_per_bin
            add_bins(
                (*pattern, (size, items_per_bin)),
                bins_used,
                residual - size * items_per_bin,
            )
            if pattern:
                add_bins(pattern, bin_count - bins_used, residual)
    return [entry for residual in residuals for entry in bins_by_residual[residual]]
