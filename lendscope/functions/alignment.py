"""Aligning two lists by a longest common subsequence, which no built-in function can do.

The problem is halved as Hirschberg (1975) does it, so memory stays linear. A row of the table of
lengths is the bits of an integer (Hyyrö, 2004), so a step covers thousands of cells.
"""

import sys
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# This code travels with its tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRIP_BITS = 8192

Items = Sequence[Hashable]


def unmatched_positions(old: Column, new: Column) -> Column:
    """For two lists of texts, the two lists of places, from 1, that a best alignment leaves out."""

    @arrow_udf("array<array<int>>")
    def left_out(olds: pa.Array, news: pa.Array) -> pa.Array:
        each = (
            _find_unmatched_positions(before.as_py(), after.as_py())
            for before, after in zip(olds, news)
        )
        return pa.array(each, pa.list_(pa.list_(pa.int32())))

    return left_out(old.cast("array<binary>"), new.cast("array<binary>"))


def lcs_index_pairs(old: Items, new: Items) -> Iterator[tuple[int, int]]:
    """The pairs of indexes of a longest common subsequence, in no particular order."""
    pending = [(range(len(old)), range(len(new)))]
    while pending:
        rows, columns = pending.pop()
        shared = {old[row] for row in rows} & {new[column] for column in columns}
        rows = deque(row for row in rows if old[row] in shared)
        columns = deque(column for column in columns if new[column] in shared)
        while rows and columns and old[rows[0]] == new[columns[0]]:
            yield rows.popleft(), columns.popleft()
        while rows and columns and old[rows[-1]] == new[columns[-1]]:
            yield rows.pop(), columns.pop()
        if rows and columns:
            rows, columns, middle = list(rows), list(columns), len(rows) // 2
            down = [old[row] for row in rows]
            across = [new[column] for column in columns]
            above = _lcs_lengths(down[:middle], across)
            below = _lcs_lengths(down[middle:][::-1], across[::-1])[::-1]
            cut = max(range(len(above)), key=lambda at: above[at] + below[at])
            pending += [(rows[:middle], columns[:cut]), (rows[middle:], columns[cut:])]


def _find_unmatched_positions(old: Items, new: Items) -> list[list[int]]:
    partners = dict(lcs_index_pairs(old, new))
    sides = ((old, partners), (new, set(partners.values())))
    return [
        [at + 1 for at in range(len(items)) if at not in kept] for items, kept in sides
    ]


def _lcs_lengths(down: Items, across: Items) -> list[int]:
    """The length of a longest common subsequence of ``down`` with each prefix of ``across``."""
    carries, steps = bytearray(len(down)), []
    for start in range(0, len(across), _STRIP_BITS):
        strip, places = across[start : start + _STRIP_BITS], defaultdict(int)
        for at, item in enumerate(strip):
            places[item] |= 1 << at
        row = ones = (1 << len(strip)) - 1
        for at, item in enumerate(down):
            hits = row & places.get(item, 0)
            total = row + hits + carries[at]
            carries[at], row = total >> len(strip), total & ones | row ^ hits
        steps += (bit == "0" for bit in reversed(f"{row:0{len(strip)}b}"))
    return list(accumulate(steps, initial=0))
