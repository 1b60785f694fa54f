"""Static three-wise binary fuse filters over sets of distinct 64-bit keys.

About 9 bits a key, no false negatives, and 1 in 256 false positives.  A filter
is built once for an unchanging set and never updated.
"""

from __future__ import annotations

import math

import numpy as np

from graphloom.llm.text import scramble


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments and an 8-bit fingerprint for each key."""
    h = scramble(keys + np.uint64(seed))
    g = scramble(h + np.uint64(1))
    first = h % np.uint64(segments)
    inside = np.uint64(segment - 1)
    slots = np.stack(
        [(first + np.uint64(k)) * np.uint64(segment) + ((g >> np.uint64(20 * k)) & inside) for k in range(3)]
    )
    return slots.astype(np.int64), (h >> np.uint64(56)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (keys, slot that only this key still used), or None when a core remains."""
    n = slots.shape[1]
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, np.int64)
    np.add.at(total, slots, np.broadcast_to(np.arange(n), slots.shape))
    layers, left, look = [], n, np.arange(size)
    while left:
        alone = look[count[look] == 1]
        keys, at = np.unique(total[alone], return_index=True)
        if not len(keys):
            return None
        layers.append((keys, alone[at]))
        gone = slots[:, keys]
        np.subtract.at(count, gone, 1)
        np.subtract.at(total, gone, np.broadcast_to(keys, gone.shape))
        left -= len(keys)
        look = np.unique(gone)
    return layers


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """(seed, segment length, fingerprints) of a filter for the distinct uint64 `keys`."""
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        if seed % 10 == 0:
            segments += 1 + segments // 10
        slots, marks = _slots(keys, seed, segment, segments)
        layers = _peel(slots, (segments + 2) * segment)
        if layers is not None:
            break
    else:
        raise ValueError("keys of a filter must be distinct")
    table = np.zeros((segments + 2) * segment, np.uint8)
    for picked, slot in reversed(layers):
        others = table[slots[0, picked]] ^ table[slots[1, picked]] ^ table[slots[2, picked]]
        table[slot] = marks[picked] ^ others
    return seed, segment, table.tobytes()


def contains(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """For each key, whether the filter may hold it."""
    marks = np.frombuffer(table, np.uint8)
    slots, want = _slots(keys, seed, segment, len(marks) // segment - 2)
    return marks[slots[0]] ^ marks[slots[1]] ^ marks[slots[2]] == want
