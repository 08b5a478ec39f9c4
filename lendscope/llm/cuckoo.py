"""A vectorized cuckoo filter (Fan et al., 2014) for arrays of 64-bit hashes."""

from typing import Self

import numpy as np

_SLOTS_PER_BUCKET = 4
_MIN_BUCKETS = 1024
_MAX_KICKS = 200


class CuckooFilter:
    """An approximate set of hashes with deletion, no false negatives and rare false positives.

    Each hash is stored as a 16-bit tag in one of two buckets. Buckets grow when the filter fills
    up, so insertion never fails. At full load the false positive rate is about
    ``2 * slots / 65536``, where ``slots`` is the number of slots per bucket.
    """

    def __init__(self, tags: np.ndarray):
        self.tags = tags

    @classmethod
    def sized_for(cls, capacity: int) -> Self:
        """Create an empty filter that holds ``capacity`` hashes at a load factor of at most 0.5."""
        num_buckets = max(
            _MIN_BUCKETS, 1 << (2 * capacity // _SLOTS_PER_BUCKET).bit_length()
        )
        return cls(np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        num_buckets = int.from_bytes(data[:4], "little")
        return cls(np.frombuffer(data, "<u2", offset=4).reshape(num_buckets, -1).copy())

    def to_bytes(self) -> bytes:
        return len(self.tags).to_bytes(4, "little") + self.tags.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, buckets = self._locate(hashes)
        candidate_tags = np.hstack(
            [self.tags[buckets], self.tags[self._other(buckets, tags)]]
        )
        return (candidate_tags == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        tags, buckets = self._locate(hashes)
        rng, kicks = np.random.default_rng(0), 0
        while len(tags):
            num_slots = self.tags.shape[1]
            # Insert one tag per bucket in each round, using a free slot or evicting another tag.
            _, insert_idx = np.unique(buckets, return_index=True)
            rows = buckets[insert_idx]
            is_free = self.tags[rows] == 0
            victim_slots = rng.integers(num_slots, size=len(rows))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            tags[insert_idx], self.tags[rows, slot] = (
                self.tags[rows, slot],
                tags[insert_idx],
            )
            tags, buckets = tags[tags != 0], self._other(buckets, tags)[tags != 0]
            kicks += 1
            if kicks % _MAX_KICKS == 0:
                self.tags = np.hstack([self.tags, np.zeros_like(self.tags)])

    def delete(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes. Deleting a non-member may remove a member's tag."""
        tags, buckets = self._locate(hashes)
        while len(tags):
            in_bucket = (self.tags[buckets] == tags[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, tags))
            _, delete_idx = np.unique(buckets, return_index=True)
            matches = self.tags[buckets[delete_idx]] == tags[delete_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a hash to delete is not in the filter")
            self.tags[buckets[delete_idx], matches.argmax(axis=1)] = 0
            tags = np.delete(tags, delete_idx)
            buckets = np.delete(buckets, delete_idx)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-zero tag and primary bucket index of each hash."""
        return ((hashes >> 32) % 0xFFFF + 1).astype("<u2"), hashes & (
            len(self.tags) - 1
        )

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (buckets ^ (tags.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            len(self.tags) - 1
        )
