"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import numpy as np
import pandas as pd

from affinery.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MIN_BUCKETS = 64
MAX_LOAD = 0.94
MAX_ROUNDS = 500

# Maximum number of keys looked up and inserted per batch.
INSERT_BATCH_SIZE = 2**13


class CuckooFilter:
    """An approximate membership filter that stores 16-bit fingerprints (tags) of 64-bit keys.

    Each tag is stored in one of two candidate buckets; 0 marks an empty slot. There are no false
    negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.buckets = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def empty(cls, n_buckets: int = MIN_BUCKETS) -> CuckooFilter:
        """Create an empty filter. `n_buckets` must be a power of two."""
        return cls(np.zeros(n_buckets * SLOTS_PER_BUCKET, np.uint16))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        tags, primary = self._place(keys)
        first = self.buckets[primary]
        second = self.buckets[self._other(primary, tags)]
        return ((first == tags[:, None]) | (second == tags[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys. Return False on overflow, which leaves the filter incomplete and unusable.

        Each round inserts one pending tag per bucket. If the bucket is full, an existing tag is
        evicted and queued for its alternate bucket.
        """
        if np.count_nonzero(self.buckets) + len(keys) > MAX_LOAD * self.buckets.size:
            return False
        tags, target_buckets = self._place(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_ROUNDS):
            if not len(tags):
                break
            buckets, tag_indices = np.unique(target_buckets, return_index=True)
            is_free = self.buckets[buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            tags[tag_indices], self.buckets[buckets, slots] = (
                self.buckets[buckets, slots],
                tags[tag_indices],
            )
            target_buckets[tag_indices] = self._other(buckets, tags[tag_indices])
            tags, target_buckets = tags[tags > 0], target_buckets[tags > 0]
        return not len(tags)

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing an absent key may delete another key's tag."""
        while len(keys):
            tags, primary = self._place(keys)
            in_primary = (self.buckets[primary] == tags[:, None]).any(axis=1)
            target_buckets = np.where(in_primary, primary, self._other(primary, tags))
            buckets, tag_indices = np.unique(target_buckets, return_index=True)
            self.buckets[
                buckets,
                (self.buckets[buckets] == tags[tag_indices, None]).argmax(axis=1),
            ] = 0
            keys = np.delete(keys, tag_indices)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        return np.maximum(hashes >> 48, 1).astype(np.uint16), self._bucket(hashes)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix64(tags))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self.buckets) - 1)).astype(np.int64)


class ResizableCuckooFilter:
    """A cuckoo filter that retains its keys so it can be rebuilt with more buckets on overflow."""

    def __init__(self, slots: np.ndarray, keys: np.ndarray) -> None:
        self.filter = CuckooFilter(slots.copy()) if len(slots) else CuckooFilter.empty()
        self.keys = keys

    def insert(self, incoming_keys: np.ndarray) -> np.ndarray:
        """Insert keys and return the filter hits: all duplicates plus any false positives."""
        hits = []
        for batch in np.array_split(
            incoming_keys, len(incoming_keys) // INSERT_BATCH_SIZE + 1
        ):
            # A new key repeated within a batch would miss every time, so process duplicates last.
            is_duplicate = pd.Series(batch).duplicated().to_numpy()
            for keys in (batch[~is_duplicate], batch[is_duplicate]):
                is_hit = self.filter.contains(keys)
                hits.append(keys[is_hit])
                self._add(keys[~is_hit])
        hits = np.unique(np.concatenate(hits))
        # A false positive needs its own tag, or deleting the colliding key would remove it too.
        self._add(hits[~np.isin(hits, self.keys)])
        return hits

    def delete(self, keys: np.ndarray) -> None:
        """Delete the given keys, ignoring any that are not present."""
        delete_mask = np.isin(self.keys, keys)
        self.filter.remove(self.keys[delete_mask])
        self.keys = self.keys[~delete_mask]

    def _add(self, new_keys: np.ndarray) -> None:
        if not len(new_keys):
            return
        self.keys = np.concatenate([self.keys, new_keys])
        while not self.filter.add(new_keys):
            self.filter, new_keys = (
                CuckooFilter.empty(2 * len(self.filter.buckets)),
                self.keys,
            )
