"""Words and word shingles of whole texts, hashed with NumPy on Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  A text's shingles are its runs of five words; a text with
one to four words has its whole word sequence as its only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
CHUNK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_KIND = np.where(_SPACE, 0, 1)
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes with A-Z in lower case, and a space for each ASCII character that is neither letter nor digit.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _BYTE[_LOWER]
_STEP = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for at least `n` positions."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers


def plain_terms(text: bytes | None) -> list[bytes]:
    """The runs of letters and digits of a UTF-8 text in order, A-Z as a-z; non-ASCII characters count as letters."""
    return (text or b"").translate(_PLAIN).split()


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and len(data) else np.empty(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHUNK_BYTES together; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, signs_apart: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (n + 1 values).

    With `signs_apart`, runs of ASCII punctuation are words of their own.
    """
    start, end = int(offsets[0]), int(offsets[-1])
    data, offsets = data[start:end], offsets - start
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    power, inverse = _power_tables(len(data))
    space = _SPACE[data]
    cut = np.diff(_KIND[data]) != 0 if signs_apart else np.diff(space)
    before = np.concatenate(([True], cut))
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.concatenate((cut, [True]))
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    first, last = np.flatnonzero(~space & before), np.flatnonzero(~space & after)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[: len(data)], dtype=np.uint64)))
    hashes = scramble((sums[last + 1] - sums[first]) * inverse[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles."""
    data, offsets = string_buffers(column)
    for a, b in chunks(offsets):
        words, bounds = word_hashes(data, offsets[a : b + 1])
        runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
        for k in range(SHINGLE):
            runs += words[k : k + len(runs)] * _STEP[k]
        runs = scramble(runs)
        for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if e - s >= SHINGLE:
                yield np.unique(runs[s : e - SHINGLE + 1])
            elif e > s:
                short = (words[s:e] * _STEP[: e - s]).sum(dtype=np.uint64) + np.uint64(e - s)
                yield scramble(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)
