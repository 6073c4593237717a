"""A minimal perfect hash function for strings, built with the hash-and-displace algorithm.

Follows Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009). The n keys
are hashed into n buckets. Each bucket is then assigned a pilot (displacement value) that maps all
of its keys to free slots. Larger buckets are placed first, while most slots are still free.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionbook.llm.arrays import counts_to_offsets, splitmix64
from sessionbook.llm.words import Words, to_utf8_buffer


def string_hashes(keys: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash each string, treating it as a single word."""
    data, offsets = to_utf8_buffer(keys)
    return Words(
        data, offsets, offsets[:-1] + 1, offsets[1:], np.arange(len(offsets))
    ).hashes(seed)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known strings to slots 0 to n - 1 in a single probe, and detects unknown strings."""

    # A seed for which the keys' 64-bit hashes have no collisions; almost always 0.
    seed: int
    # Each bucket's displacement, or the bitwise complement of its slot for single-key buckets.
    pilots: np.ndarray
    # The key stored in each slot.
    keys: pa.Array

    @classmethod
    def build(cls, keys: pa.Array) -> "PerfectHash":
        """Build the hash from one or more distinct keys. The result is independent of key order."""
        for seed in count():
            hashes = string_hashes(keys, seed)
            if len(np.unique(hashes)) == len(keys):
                break
            if len(keys.unique()) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
        pilots = _find_pilots(hashes)
        return cls(seed, pilots, keys.take(np.argsort(_lookup_slots(hashes, pilots))))

    def slots(self, keys: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return each key's slot, or -1 if unknown. ``hashes`` takes precomputed ``string_hashes``."""
        if hashes is None or self.seed:
            hashes = string_hashes(keys, self.seed)
        slots = _lookup_slots(hashes, self.pilots)
        is_match = pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False)
        return np.where(is_match, slots, -1)


def _reduce_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map the low 32 bits of each hash to ``[0, size)`` by multiply-shift."""
    return ((hashes & 0xFFFFFFFF) * np.uint64(size) >> 32).view(np.int64)


def _displace_hashes(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return _reduce_to_range(splitmix64(hashes + pilots.astype(np.uint64)), size)


def _lookup_slots(hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
    key_pilots = pilots[_reduce_to_range(hashes, len(pilots))]
    return np.where(
        key_pilots < 0, ~key_pilots, _displace_hashes(hashes, key_pilots, len(pilots))
    )


def _find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket, searching all same-size buckets at once."""
    n_slots = len(hashes)
    buckets = _reduce_to_range(hashes, n_slots)
    bucket_sizes = np.bincount(buckets, minlength=n_slots)
    hashes_by_bucket = hashes[np.argsort(buckets)]
    offsets = counts_to_offsets(bucket_sizes)
    pilots = np.zeros(n_slots, np.int32)
    occupied = np.zeros(n_slots, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            pilots[pending] += 1
            pending_hashes = hashes_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = _displace_hashes(pending_hashes, pilots[pending, None], n_slots)
            slot_counts = np.bincount(slots.ravel(), minlength=n_slots) + occupied
            collision_free = (slot_counts[slots] == 1).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
