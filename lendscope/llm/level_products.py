"""Contingency tables of count levels, computed by block multiplication of one-hot matrices."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A float32 product of binary matrices is exact up to 2**24 rows, far above this block size.
_BLOCK_ROWS = 8192
_BLOCK_COLUMNS = 512


class Levels(NamedTuple):
    """The (group, count) pair represented by each column of a one-hot matrix."""

    groups: np.ndarray
    counts: np.ndarray


class JointTable(NamedTuple):
    """Sparse counts of ``terms`` by ``left`` level (rows) and ``right`` level (columns)."""

    left: Levels
    right: Levels
    rows: np.ndarray
    columns: np.ndarray
    terms: np.ndarray


def joint_tables(left: np.ndarray, right: np.ndarray) -> Iterator[JointTable]:
    """Yield blocks that sum to the contingency table of every ``left`` and ``right`` group pair.

    Both inputs are count matrices with one row per term and one column per group. Terms of similar
    frequency share most levels, so they are batched together. Blocks with too many levels are
    split in half.
    """
    if not left.size or not right.size:
        return
    order = np.argsort(left.sum(axis=1) + right.sum(axis=1))
    pending = np.split(order, range(_BLOCK_ROWS, len(order), _BLOCK_ROWS))
    while pending:
        block = pending.pop()
        (left_levels, left_codes), (right_levels, right_codes) = _encode_levels(
            left[block]
        ), _encode_levels(right[block])
        if (
            len(block) > 1
            and max(len(left_levels.counts), len(right_levels.counts)) > _BLOCK_COLUMNS
        ):
            pending += np.array_split(block, 2)
            continue
        product = _one_hot(left_codes).T @ _one_hot(right_codes)
        rows, columns = np.nonzero(product)
        yield JointTable(
            left_levels,
            right_levels,
            rows,
            columns,
            product[rows, columns].astype(np.int64),
        )


def _encode_levels(counts: np.ndarray) -> tuple[Levels, np.ndarray]:
    """Return the distinct levels and the level index of each entry in ``counts``."""
    num_groups = counts.shape[1]
    levels, codes = np.unique(
        counts * num_groups + np.arange(num_groups), return_inverse=True
    )
    return Levels(levels % num_groups, levels // num_groups), codes.reshape(
        counts.shape
    )


def _one_hot(codes: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(codes), codes.max() + 1), np.float32)
    np.put_along_axis(matrix, codes, 1, axis=1)
    return matrix
