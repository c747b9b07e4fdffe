"""Binary fuse filters (Graf and Lemire, 2022): static membership filters using just over one byte per 64-bit key.

Each key hashes to one slot in each of three consecutive segments, and the slots are filled so that those three bytes
XOR to the key's fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from dealhouse.llm.batches import mix64, run_start_mask


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    fingerprints: bytes

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        table = np.frombuffer(self.fingerprints, np.uint8)
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, self.seed, self.segment_length, len(table)
        )
        return np.bitwise_xor.reduce(table[slots]) == fingerprints


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from unsigned 64-bit ``keys``. Key order and duplicates do not affect the result."""
    keys = np.sort(keys)
    keys = keys[run_start_mask(keys)]
    segment_length, num_slots = _compute_dimensions(max(len(keys), 2))
    for seed in count():
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, seed, segment_length, num_slots
        )
        layers = _peel(slots, num_slots)
        if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
            break

    table = np.zeros(num_slots, np.uint8)
    for key_indices, assigned_slots in reversed(layers):
        table[assigned_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
            table[slots[:, key_indices]]
        )
    return FuseFilter(seed, segment_length, table.tobytes())


def _compute_dimensions(keys: int) -> tuple[int, int]:
    """Return the segment length and slot count that the paper recommends for this number of keys."""
    segment_length = 2 ** min(int(math.log(keys, 3.33) + 2.25), 18)
    min_slots = keys * max(1.125, 0.875 + 0.25 * math.log(1e6, keys))
    return (
        segment_length,
        max(math.ceil(min_slots / segment_length), 3) * segment_length,
    )


def _compute_slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot indices, with shape ``(3, len(keys))``, and their fingerprints."""
    hashes = mix64(mix64(keys) + np.uint64(seed))
    first_segment = (hashes >> 8) % (num_slots // segment_length - 2)
    offset_bits = mix64(hashes)
    slots = [
        (first_segment + step) * segment_length
        + (offset_bits >> 21 * step) % segment_length
        for step in range(3)
    ]
    return np.array(slots, np.int64), hashes.astype(np.uint8)


def _peel(slots: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that occupy a singleton slot. Return each layer's key indices and singleton slots."""
    key_counts = np.bincount(slots.ravel(), minlength=num_slots)
    # Once a slot has only one key left, the sum of its key indices is that key's index.
    index_sums = np.zeros(num_slots, np.int64)
    np.add.at(index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_positions = np.unique(
            index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_positions]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
