"""Static binary-fuse filters: a set of 64-bit keys in about nine bits a key.

A filter always finds the keys it was built from, and one other key in 256.
"""

from __future__ import annotations

import numpy as np

from seqtab.llm.shingles import mix


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's slot in three neighbouring segments, and its one-byte fingerprint."""
    spread = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((spread >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((spread >> np.uint64(16)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (spread & inside)
    return np.stack([first, second, third]).astype(np.int64), (mix(spread) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """seed, segment length, number of first segments and the filter's bytes."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    segments = max(1, int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) / segment)))
    size, seed = segment * (segments + 2), 0
    while True:
        slots, print_ = _slots(keys, seed, segment, segments)
        count = np.bincount(slots.ravel(), minlength=size)
        # The exclusive or of the keys in a slot: with one key left there, it is that key.
        held = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(held, row, np.arange(len(keys)))
        layers, left, single = [], len(keys), np.flatnonzero(count == 1)
        while len(single):
            key, at = np.unique(held[single], return_index=True)
            layers.append((key, single[at]))
            left -= len(key)
            gone = slots[:, key].ravel()
            np.subtract.at(count, gone, 1)
            np.bitwise_xor.at(held, gone, np.tile(key, 3))
            single = np.unique(gone[count[gone] == 1])
        if not left:
            break
        seed += 1
    table = np.zeros(size, np.uint8)
    for key, own in reversed(layers):
        table[own] = 0
        table[own] = print_[key] ^ table[slots[0, key]] ^ table[slots[1, key]] ^ table[slots[2, key]]
    return seed, segment, segments, table.tobytes()


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, data: bytes) -> np.ndarray:
    slots, print_ = _slots(keys, seed, segment, segments)
    table = np.frombuffer(data, np.uint8)
    return print_ == table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]
