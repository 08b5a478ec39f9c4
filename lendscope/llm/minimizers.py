"""Minimizer-based text segmentation, in which identical windows always have the same anchor.

A window's anchor is its minimizer: the smallest hash of its k-grams (Roberts et al., 2004). It
depends only on the window's bytes and is usually shared by adjacent windows, so a run of windows
can be sent to one partition as a single segment.
"""

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendscope.llm.arrays import is_run_start, expand_run_lengths

MAX_SEGMENT_WINDOWS = 32
SEGMENT_DTYPE = np.dtype([("start", "i8"), ("windows", "u1"), ("anchor", "u8")])

_CHUNK_SIZE = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_segments(
    data: np.ndarray, bounds: np.ndarray, window_size: int
) -> np.ndarray:
    """Group all windows of the texts delimited by ``bounds`` into ``SEGMENT_DTYPE`` records."""
    chunk_starts = range(0, len(data) - window_size + 1, _CHUNK_SIZE)
    parts = [_segment_chunk(data, bounds, window_size, start) for start in chunk_starts]
    return np.concatenate([np.empty(0, SEGMENT_DTYPE), *parts])


def explode_segments(
    data: np.ndarray, segments: np.ndarray, window_size: int
) -> np.ndarray:
    """Return one segment per window, using a hash of the full window as its anchor."""
    segment_idx, offset = expand_run_lengths(segments["windows"])
    exploded = np.ones(len(segment_idx), SEGMENT_DTYPE)
    exploded["start"] = segments["start"][segment_idx] + offset
    windows = np.pad(
        sliding_window_view(data, window_size)[exploded["start"]],
        [(0, 0), (0, -window_size % 8)],
    )
    exploded["anchor"] = _hash(windows.view("<u8").T, len(exploded))
    return exploded


def _segment_chunk(
    data: np.ndarray, bounds: np.ndarray, window_size: int, chunk_start: int
) -> np.ndarray:
    anchors = _anchor_hashes(
        data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1], window_size
    )
    is_start = is_run_start(anchors)
    is_start[
        bounds[
            slice(*np.searchsorted(bounds, [chunk_start, chunk_start + len(anchors)]))
        ]
        - chunk_start
    ] = True
    starts = chunk_start + np.flatnonzero(is_start)
    text_ends = bounds[np.searchsorted(bounds, starts, side="right")]
    ends = np.minimum(
        np.append(starts[1:], chunk_start + len(anchors)), text_ends - window_size + 1
    )
    run_idx, part_idx = expand_run_lengths(
        np.maximum(0, -((starts - ends) // MAX_SEGMENT_WINDOWS))
    )
    segments = np.empty(len(run_idx), SEGMENT_DTYPE)
    segments["start"] = starts[run_idx] + part_idx * MAX_SEGMENT_WINDOWS
    segments["windows"] = np.minimum(
        MAX_SEGMENT_WINDOWS, ends[run_idx] - segments["start"]
    )
    segments["anchor"] = anchors[starts[run_idx] - chunk_start]
    return segments


def _anchor_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    k = min(24, (window_size + 1) // 2)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=1).copy()
    num_kgrams = len(data) - k + 1
    masks = {
        offset: np.uint64((1 << 8 * min(8, k - offset)) - 1)
        for offset in range(0, k, 8)
    }
    hashes = _hash(
        (words[offset : offset + num_kgrams] & mask for offset, mask in masks.items()),
        num_kgrams,
    )
    covered = 1
    kgrams_per_window = window_size - k + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _hash(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    hashes = np.zeros(num_rows, np.uint64)
    for words in columns:
        hashes ^= words
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
