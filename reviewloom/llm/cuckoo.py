"""Vectorized cuckoo filter (Fan et al., 2014) for arrays of well-mixed unsigned 64-bit keys.

Each key is stored as a 16-bit fingerprint in one of two four-slot buckets. Either bucket can be derived from the other
and the fingerprint, so a fingerprint can be relocated without its key. The false positive rate is about 1 in 8,000.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewloom.llm.batches import splitmix64_finalize

BUCKET_SLOTS = 4
MAX_LOAD_FACTOR = 0.95
MAX_EVICTIONS = 500

_FINGERPRINT_DTYPE = np.dtype("<u2")
_EMPTY_SLOT = 0


@dataclass(frozen=True)
class CuckooFilter:
    slots: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray, n_buckets: int = 256) -> CuckooFilter:
        """Build a filter from the keys, doubling ``n_buckets`` (a power of two) until they fit."""
        while not (
            result := cls(np.zeros((n_buckets, BUCKET_SLOTS), _FINGERPRINT_DTYPE))
        ).add(keys):
            n_buckets *= 2
        return result

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(
            np.frombuffer(data, _FINGERPRINT_DTYPE).reshape(-1, BUCKET_SLOTS).copy()
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ splitmix64_finalize(fingerprints) % len(self.slots)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            keys % len(self.slots),
            (keys >> 40) % np.iinfo(_FINGERPRINT_DTYPE).max + 1,
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        buckets, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def hits_in_turn(self, keys: np.ndarray) -> np.ndarray:
        """Return the :meth:`contains` result for each key as if all preceding keys had been added."""
        buckets, fingerprints = self._locate(keys)
        signatures = (
            np.minimum(buckets, self._other(buckets, fingerprints)) << 16 | fingerprints
        )
        first_indices = np.unique(signatures, return_index=True)[1]
        hits = np.ones(len(keys), bool)
        hits[first_indices] = self.contains(keys[first_indices])
        return hits

    def add(self, keys: np.ndarray) -> bool:
        """Add a fingerprint for each key. Returns False on overflow, after which the filter must be rebuilt."""
        if np.count_nonzero(self.slots) + len(keys) > MAX_LOAD_FACTOR * self.slots.size:
            return False
        buckets, pending = self._locate(keys)
        for attempt in range(MAX_EVICTIONS):
            if not len(pending):
                break
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self.slots[target_buckets] == _EMPTY_SLOT
            eviction_slots = (
                splitmix64_finalize(pending[first_indices] + attempt) % BUCKET_SLOTS
            ).astype(np.int64)
            target_slots = target_buckets, np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.slots[target_slots], pending[first_indices] = (
                pending[first_indices],
                self.slots[target_slots],
            )
            buckets = self._other(buckets, pending)[pending != _EMPTY_SLOT]
            pending = pending[pending != _EMPTY_SLOT]
        return not len(pending)

    def remove(self, keys: np.ndarray) -> None:
        """Remove a fingerprint for each key. Keys must have been added, or another key's fingerprint may be removed."""
        buckets, fingerprints = self._locate(keys)
        for _ in range(4 * BUCKET_SLOTS):
            matches = self.slots[buckets] == fingerprints[:, None]
            hit_indices = np.flatnonzero(matches.any(axis=1))
            slot_indices = buckets[hit_indices].astype(
                np.int64
            ) * BUCKET_SLOTS + matches[hit_indices].argmax(axis=1)
            slot_indices, first_indices = np.unique(slot_indices, return_index=True)
            self.slots.flat[slot_indices] = _EMPTY_SLOT
            buckets = np.delete(
                self._other(buckets, fingerprints), hit_indices[first_indices]
            )
            fingerprints = np.delete(fingerprints, hit_indices[first_indices])
