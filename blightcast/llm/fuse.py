"""Static binary-fuse filters: membership in a fixed set of 64-bit keys with about nine bits a key."""

from __future__ import annotations

from math import log

import numpy as np

HEADER = 4
U = np.uint64


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ U(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> U(shift))) * U(factor)
    return h ^ (h >> U(33))


def _cells(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three cells for each hash, in three neighbouring segments."""
    first = (((hashes >> U(32)) * U(segment * segments)) >> U(32)).astype(np.int64)
    mask = segment - 1
    second = (first + segment) ^ ((hashes >> U(18)).astype(np.int64) & mask)
    third = (first + 2 * segment) ^ (hashes.astype(np.int64) & mask)
    return np.stack([first, second, third])


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> U(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct uint64 ``keys``: seed, segment length and count, then one byte a cell.

    Keys are peeled off in waves: whichever key is alone in a cell goes, which
    frees others.  Cells are then set in the reverse order of the waves, so that
    the three cells of every key add up to its mark.
    """
    size = len(keys)
    segment = 1 << max(2, min(18, int(log(max(size, 2)) / log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * log(1e6) / log(max(size, 2)))
    segments = max(1, -(-int(size * factor) // segment) - 2)
    for seed in range(1, 1000):
        hashes = _mixed(keys, seed)
        cells = _cells(hashes, segment, segments)
        total = segment * (segments + 2)
        count = np.bincount(cells.ravel(), minlength=total)
        held = np.zeros(total, dtype=np.int64)  # exclusive or of the keys in a cell: the key itself where it is alone
        for c in cells:
            np.bitwise_xor.at(held, c, np.arange(size))
        waves, single, left = [], np.flatnonzero(count == 1), size
        while len(single):
            alone, where = np.unique(held[single], return_index=True)
            waves.append((alone, single[where]))
            left -= len(alone)
            gone = cells[:, alone].ravel()
            np.subtract.at(count, gone, 1)
            np.bitwise_xor.at(held, gone, np.tile(alone, 3))
            single = np.unique(gone[count[gone] == 1])
        if not left:
            marks, table = _marks(hashes), np.zeros(total, dtype=np.uint8)
            for alone, where in reversed(waves):
                a, b, c = cells[:, alone]
                table[where] = marks[alone] ^ table[a] ^ table[b] ^ table[c] ^ table[where]
            return np.array([seed, segment, segments, 0], dtype="<i8").tobytes() + table.tobytes()
        if seed % 20 == 0:
            segments += 1 + segments // 20
    raise ValueError("keys are not distinct")


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each uint64 key may be in the filter: always true for its own keys, for 1 in 256 others."""
    seed, segment, segments, _ = np.frombuffer(data, dtype="<i8", count=HEADER).tolist()
    table = np.frombuffer(data, dtype=np.uint8, offset=8 * HEADER)
    hashes = _mixed(keys, seed)
    a, b, c = _cells(hashes, segment, segments)
    return (table[a] ^ table[b] ^ table[c]) == _marks(hashes)
