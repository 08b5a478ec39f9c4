"""Suffix, longest common prefix (LCP) and longest previous factor arrays for a suffix batch."""

import numpy as np


def sort_suffixes(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays, given each suffix's leading bytes as a row of ``prefixes``.

    ``lcp[i]`` is the common prefix length, in bytes, of the suffixes at ranks ``i`` and ``i - 1``.
    """
    suffix_count, prefix_length = prefixes.shape
    order = np.argsort(prefixes.view(f"S{prefix_length}").ravel())
    sorted_prefixes = prefixes[order]
    is_mismatch = np.ones((suffix_count, prefix_length + 1), bool)
    np.not_equal(
        sorted_prefixes[1:], sorted_prefixes[:-1], out=is_mismatch[1:, :prefix_length]
    )
    return order, is_mismatch.argmax(axis=1)


def compute_longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, by rank, each suffix's longest match length with one at a strictly smaller position.

    Match length never increases with distance in suffix order, so only the previous and next
    smaller positions need checking (Crochemore and Ilie, 2008). Matches shorter than
    ``min_length`` are reported as 0.
    """
    previous_lengths = _match_previous_smaller(positions, lcp, min_length)
    next_lengths = _match_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    return np.maximum(previous_lengths, next_lengths)


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the minimum LCP back to each suffix's previous smaller position, by pointer jumping."""
    pointers = np.arange(len(lcp)) - 1
    match_lengths = lcp.copy()
    pending = np.flatnonzero(match_lengths >= min_length)
    while len(pending):
        pending = pending[positions[pointers[pending]] >= positions[pending]]
        skipped = pointers[pending]
        match_lengths[pending] = np.minimum(
            match_lengths[pending], match_lengths[skipped]
        )
        pointers[pending] = pointers[skipped]
        pending = pending[match_lengths[pending] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
