"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive runs: its run and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def hash_isin(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``np.isin`` by hashing rather than sorting."""
    return pc.is_in(pa.array(values), pa.array(wanted)).to_numpy(zero_copy_only=False)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit`` plus the weight of one element."""
    firsts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(weights)]))


def slices_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of whole texts with about ``limit`` bytes each."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), limit)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space, so that work on words is done once per distinct word.

    Returns the distinct words, the index among them of each word in turn, and the offsets of the
    texts in that sequence.
    """
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds = lengths_to_offsets(pieces.value_lengths().to_numpy())
    blanks = np.flatnonzero(codes == coded.dictionary.index("").as_py())
    if len(blanks):
        codes = np.delete(codes, blanks)
        bounds = bounds - np.searchsorted(blanks, bounds)
    return coded.dictionary, codes, bounds


def translate_ascii(texts: pa.Array, old: str, new: str) -> pa.Array:
    """Non-null texts with each ASCII character of ``old`` replaced by its partner in ``new``."""
    compact = pa.concat_arrays([texts])
    _, offsets, content = compact.buffers()
    replaced = content.to_pybytes().translate(
        bytes.maketrans(old.encode(), new.encode())
    )
    return pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, pa.py_buffer(replaced)]
    )


def group_indices(values: np.ndarray) -> Iterator[np.ndarray]:
    """For each distinct value in ascending order, the places that hold it."""
    order = np.argsort(values, kind="stable")
    firsts = np.flatnonzero(is_run_start(values[order]))
    return (
        order[start:end] for start, end in pairwise([*firsts.tolist(), len(values)])
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The rows again, with about ``limit`` bytes of ``text`` at a time."""
    for batch in batches:
        yield from (batch[part] for part in slices_by_bytes(batch["text"], limit))
    release_memory()


def rebatch_by_language(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Rows of one ``lang`` at a time, with about ``limit`` bytes of ``text``."""
    for batch in batches:
        for places in group_indices(
            batch["lang"].dictionary_encode().indices.to_numpy()
        ):
            sizes = pc.binary_length(batch["text"]).to_numpy()[places]
            for part in slices_by_weight(sizes, limit):
                yield batch["lang"][places[0]].as_py(), batch.take(places[part])
    release_memory()


def release_memory() -> None:
    """Hand freed memory back, or the worker would hold its peak through all later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
