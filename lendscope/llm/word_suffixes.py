"""Task-local operations on word-level suffixes: hash partitioning and sort-based phrase counts."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendscope.llm.arrays import lengths_to_offsets, split_words, expand_run_lengths

# Reserved word code that marks the end of each text segment.
_END_SENTINEL = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BucketedSuffixes(NamedTuple):
    """Distinct suffixes as text, with their occurrence counts and bucket ids."""

    texts: pa.Array
    weights: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class Suffixes:
    """Suffixes as pointers into ``codes`` (dictionary-encoded words), with lengths and weights."""

    words: pa.Array
    codes: np.ndarray
    pointers: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    @classmethod
    def whole(cls, segments: pa.Array, weights: np.ndarray) -> Self:
        """Build one full-length suffix per segment."""
        words, codes, offsets = split_words(segments)
        pointers = offsets[:-1] + np.arange(len(segments))
        return cls(
            words,
            np.insert(codes, offsets[1:], _END_SENTINEL),
            pointers,
            np.diff(offsets),
            weights,
        )

    @classmethod
    def at_every_word(cls, segments: pa.Array, max_length: int) -> Self:
        """Build all suffixes of the segments, each truncated to ``max_length`` words."""
        full_suffixes = cls.whole(segments, np.ones(len(segments), np.int64))
        segment_indices, positions = expand_run_lengths(full_suffixes.lengths)
        lengths = np.minimum(
            full_suffixes.lengths[segment_indices] - positions, max_length
        )
        pointers = full_suffixes.pointers[segment_indices] + positions
        return replace(
            full_suffixes,
            pointers=pointers,
            lengths=lengths,
            weights=full_suffixes.weights[segment_indices],
        )

    def word_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct first words and the number of suffixes that start with each."""
        counts = np.bincount(self.codes[self.pointers], minlength=len(self.words))
        return self.words.filter(counts > 0), counts[counts > 0]

    def routed(
        self, prefix_length: int, bucket_count: int, seed: int
    ) -> BucketedSuffixes:
        """Deduplicate suffixes and hash-partition them by their first ``prefix_length`` words.

        The weights of duplicates are summed. Suffixes shorter than the prefix are dropped.
        """
        is_long_enough = self.lengths >= prefix_length
        pointers = self.pointers[is_long_enough]
        encoded = self._texts(
            pointers, self.lengths[is_long_enough]
        ).dictionary_encode()
        indices = encoded.indices.to_numpy()
        distinct_pointers, weights = np.zeros((2, len(encoded.dictionary)), np.int64)
        distinct_pointers[indices] = pointers
        np.add.at(weights, indices, self.weights[is_long_enough])

        word_bytes = self.words.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        hashes = np.full(len(distinct_pointers), seed, np.uint64)
        for depth in range(prefix_length):
            hashes = (
                hashes ^ word_hashes[self.codes[distinct_pointers + depth]]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return BucketedSuffixes(
            encoded.dictionary, weights, (hashes % np.uint64(bucket_count)).astype(int)
        )

    def phrase_counts(
        self, min_length: int, max_length: int, min_count: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield frequent prefixes of ``min_length`` to ``max_length`` words, with weighted counts.

        Uses multikey quicksort (Bentley and Sedgewick, 1997), splitting all partitions in each pass.
        Each is split three ways on its pivot's word at the current depth. The equal partition holds
        the occurrences of one phrase and advances to the next word; the other two keep their depth.
        A partition with total weight below ``min_count`` has no frequent phrase and is pruned.
        """
        if not len(self.pointers):
            return
        rng = np.random.default_rng(0)
        cursors, weights = self.pointers, self.weights
        sizes, depths = np.array([len(cursors)]), np.array([0])
        while len(sizes):
            starts, keys = lengths_to_offsets(sizes)[:-1], self.codes[cursors]
            pivots = starts + rng.integers(sizes)
            pivot_keys = np.repeat(keys[pivots], sizes)
            masks = (keys < pivot_keys, keys == pivot_keys, keys > pivot_keys)
            totals = [np.add.reduceat(weights * mask, starts) for mask in masks]
            keep_less, keep_equal, keep_greater = (
                total >= min_count for total in totals
            )

            keep_equal &= keys[pivots] != _END_SENTINEL
            should_emit = keep_equal & (depths + 1 >= min_length)
            phrase_starts = cursors[pivots[should_emit]] - depths[should_emit]
            yield self._texts(phrase_starts, depths[should_emit] + 1), totals[1][
                should_emit
            ]

            keep_flags = (
                keep_less,
                keep_equal & (depths + 1 < max_length),
                keep_greater,
            )
            partitions = list(zip(masks, keep_flags, (0, 1, 0)))
            order = np.concatenate(
                [
                    np.flatnonzero(mask & np.repeat(keep, sizes))
                    for mask, keep, _ in partitions
                ]
            )
            cursors, weights = (cursors + masks[1])[order], weights[order]
            sizes = np.concatenate(
                [np.add.reduceat(mask, starts)[keep] for mask, keep, _ in partitions]
            )
            depths = np.concatenate(
                [depths[keep] + step for _, keep, step in partitions]
            )

    def _texts(self, pointers: np.ndarray, lengths: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(pointers - offsets[:-1], lengths) + np.arange(offsets[-1])
        phrases = pa.LargeListArray.from_arrays(
            offsets, self.words.take(self.codes[positions])
        )
        return pc.binary_join(phrases, pa.scalar(" ", self.words.type))
