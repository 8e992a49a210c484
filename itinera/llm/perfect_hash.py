"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A shard's n keys are hashed into n buckets, which are processed in descending size order. Each bucket's *pilot* is the
first seed that maps all its keys to free slots. A single-key bucket instead stores the bitwise complement of a
remaining free slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from itinera.llm.arrays import sizes_to_offsets, hash_to_buckets


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pilots and the keys in slot order. Keys must be distinct; their order does not affect the result."""
    keys, n_keys = np.sort(keys), len(keys)
    bucket_ids = hash_to_buckets(keys, 0, n_keys)
    bucket_sizes = np.bincount(bucket_ids, minlength=n_keys)
    keys_by_bucket = keys[np.argsort(bucket_ids, kind="stable")]
    offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(n_keys, np.int32)
    occupied = np.zeros(n_keys, bool)
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending_buckets = np.flatnonzero(bucket_sizes == size)
        pilot = 0
        while len(pending_buckets):
            pilot += 1
            slots = hash_to_buckets(
                keys_by_bucket[offsets[pending_buckets, None] + np.arange(size)],
                pilot,
                n_keys,
            )
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            (
                occupied[slots[is_collision_free]],
                pilots[pending_buckets[is_collision_free]],
            ) = (True, pilot)
            pending_buckets = pending_buckets[~is_collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots, keys[np.argsort(_compute_slots(keys, pilots[bucket_ids], n_keys))]


@dataclass(frozen=True)
class PerfectHash:
    """Concatenated ``build_shard`` outputs. Keys are sharded modulo the shard count, and shards may be empty."""

    shard_sizes: np.ndarray
    pilots: np.ndarray
    keys: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and slots of the keys in the table. Each hit is verified against the stored key."""
        shard_ids = keys % len(self.shard_sizes)
        sizes = self.shard_sizes[shard_ids]
        key_indices = np.flatnonzero(sizes)
        keys = keys[key_indices]
        sizes = sizes[key_indices]
        offsets = sizes_to_offsets(self.shard_sizes)[shard_ids[key_indices]]
        slots = offsets + _compute_slots(
            keys, self.pilots[offsets + hash_to_buckets(keys, 0, sizes)], sizes
        )
        is_match = self.keys[slots] == keys
        return key_indices[is_match], slots[is_match]


def _compute_slots(
    keys: np.ndarray, pilots: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    return np.where(pilots < 0, ~pilots, hash_to_buckets(keys, pilots, sizes))
