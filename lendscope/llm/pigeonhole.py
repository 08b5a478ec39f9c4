"""Plan index probes that find every fingerprint within a given Hamming distance.

Uses the generalised pigeonhole principle (Qin et al., "GPH", 2018): split the bits into m
partitions and assign thresholds of at least -1 that sum to distance - m + 1. Two fingerprints
within the distance are then within the threshold in at least one partition. Any such allocation
gives exact results, so each fingerprint uses the one with the lowest estimated cost.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

BITS = 64

# An index key packs the partition number into its high bits and the value into its low bits.
PARTITION_SHIFT = 32

# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
_HISTOGRAM_BITS = 11

# A probe is a binary search, which costs about as much as verifying this many candidates.
_PROBE_COST = 16


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def cheapest_partitions(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions, three or two, with the lower estimated cost.

    Two partitions need more probes, but their wider keys produce fewer candidates. With more than
    three, the keys would be so narrow that random collisions are common even in a small corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        budgets = [
            (max_distance + 1 + i) // num_partitions for i in range(num_partitions)
        ]
        probes = sum(
            math.comb(width, distance)
            for budget in budgets
            for distance in range(budget)
        )
        return probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min((3, 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, num_groups: int
) -> list[list[int]]:
    """Greedily group correlated bits into partitions of near-equal width.

    ``cooccurrence[i, j]`` is how many of the ``count`` fingerprints have both bit i and bit j set.
    """
    mean = np.diag(cooccurrence) / count
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence / count - np.outer(mean, mean)) / np.outer(
        std, std
    )
    np.fill_diagonal(correlation, 0)
    unused, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        width = math.ceil(len(unused) / remaining)
        group = [unused.pop(correlation[np.ix_(unused, unused)].max(axis=1).argmax())]
        while len(group) < width:
            group.append(
                unused.pop(correlation[np.ix_(unused, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def histograms(bits: np.ndarray, groups: Sequence[Sequence[int]]) -> np.ndarray:
    """Compute a histogram of values for each bit chunk of each partition."""
    values = [
        _project(bits, chunk) for group in groups for chunk in _split_bit_group(group)
    ]
    return np.stack([np.bincount(x, minlength=1 << _HISTOGRAM_BITS) for x in values])


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds for an exact search by dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the distance. A
    threshold of t uses t + 1 budget units, and the allocation must total distance + 1 units.
    """
    num_partitions, num_levels, count = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: n + 1] + min_costs[n::-1] for n in range(num_levels)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    budgets = np.empty((num_partitions, count), int)
    budgets[0] = num_levels - 1
    for partition in range(num_partitions - 1, 0, -1):
        budgets[partition] = backpointers[partition - 1][budgets[0], np.arange(count)]
        budgets[0] -= budgets[partition]
    return budgets - 1


class ProbePlanner:
    """Computes index keys for fingerprints and picks probe thresholds from partition histograms."""

    def __init__(
        self, groups: Sequence[Sequence[int]], counts: np.ndarray, max_distance: int
    ):
        self.groups = groups
        self.distances = range(max_distance + 1)
        self.count = int(counts[0].sum())
        chunks = [chunk for group in groups for chunk in _split_bit_group(group)]
        self.shares = {
            chunk: self._shares_by_distance(histogram, len(chunk))
            for chunk, histogram in zip(chunks, counts, strict=True)
        }

    def keys(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the fingerprints' index keys, one array per partition."""
        bits = bit_matrix(fingerprints)
        for partition, group in enumerate(self.groups):
            yield _project(bits, group) | (partition << PARTITION_SHIFT)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe threshold for each partition and fingerprint."""
        bits = bit_matrix(fingerprints)
        return allocate_thresholds(
            np.stack([self._costs(bits, group) for group in self.groups])
        )

    def _costs(self, bits: np.ndarray, group: Sequence[int]) -> np.ndarray:
        """Estimate probe plus verification cost per threshold, assuming independent chunks."""
        probs, *others = (
            self.shares[chunk][:, _project(bits, chunk)]
            for chunk in _split_bit_group(group)
        )
        for other in others:
            probs = np.stack(
                [(probs[: d + 1] * other[d::-1]).sum(0) for d in self.distances]
            )
        probes = np.array(
            [[math.comb(len(group), distance)] for distance in self.distances]
        )
        costs = np.cumsum(self.count * probs + _PROBE_COST * probes, axis=0)
        return np.vstack([np.zeros(len(bits)), costs])

    def _shares_by_distance(self, histogram: np.ndarray, width: int) -> np.ndarray:
        values = np.arange(1 << width)[:, None]
        counts = [
            histogram[values ^ flip_masks(width, d)].sum(axis=1) for d in self.distances
        ]
        return np.stack(counts) / self.count


def _split_bit_group(group: Sequence[int]) -> list[tuple[int, ...]]:
    starts = range(0, len(group), _HISTOGRAM_BITS)
    return [tuple(group[start : start + _HISTOGRAM_BITS]) for start in starts]


def _project(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def flip_masks(width: int, distance: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``distance`` bits set."""
    single_bit_masks = [1 << bit for bit in range(width)]
    return np.fromiter(map(sum, combinations(single_bit_masks, distance)), np.int64)
