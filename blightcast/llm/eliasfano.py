"""Elias-Fano code of a rising sequence: about two bits a value more than the logarithm of the mean gap."""

from __future__ import annotations

import numpy as np

SAMPLE = 64
HEADER = 3
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.int64)


def encode(values: np.ndarray) -> bytes:
    """Code of whole numbers from 0 on that never fall.

    The low bits of each value are stored as they are.  Its high bits say how far
    from the previous one's its mark lies in a row of bits.  Every 64th mark's
    place is kept as a 32-bit number, so that one value is found without reading the others.
    """
    values = np.asarray(values, dtype=np.int64)
    count = len(values)
    top = int(values[-1]) if count else 0
    width = max(0, (top // max(count, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8)
    marks = (values >> width) + np.arange(count)
    high = np.zeros(int(marks[-1]) + 1 if count else 0, dtype=np.uint8)
    high[marks] = 1
    return (np.array([count, width, len(high)], dtype="<i8").tobytes() + marks[::SAMPLE].astype("<u4").tobytes()
            + np.packbits(low.ravel(), bitorder="little").tobytes() + np.packbits(high, bitorder="little").tobytes())


class EliasFano:
    """Reads values out of a code, one by one or all at once."""

    def __init__(self, data: bytes | memoryview):
        self.count, self.width, bits = np.frombuffer(data, dtype="<i8", count=HEADER).tolist()
        samples, start = -(-self.count // SAMPLE), 8 * HEADER
        self.samples = np.frombuffer(data, dtype="<u4", count=samples, offset=start)
        start += 4 * samples
        self.low = np.frombuffer(data, dtype=np.uint8, count=-(-self.count * self.width // 8), offset=start)
        start += len(self.low)
        self.high = np.frombuffer(data, dtype=np.uint8, count=-(-bits // 8), offset=start)
        self.size = start + len(self.high)

    def __getitem__(self, index: int) -> int:
        """Value number ``index``: go to the sampled mark before it and count marks from there."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        at = place // 8
        word = int(self.high[at]) >> place % 8 << place % 8
        while int(_ONES[word]) <= left:
            left -= int(_ONES[word])
            at += 1
            word = int(self.high[at])
        for _ in range(left):
            word &= word - 1
        mark = 8 * at + (word & -word).bit_length() - 1
        first = index * self.width
        chunk = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return (mark - index) << self.width | chunk >> first % 8 & (1 << self.width) - 1

    def values(self) -> np.ndarray:
        """The whole sequence."""
        marks = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.width].reshape(self.count, self.width)
        low = (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1, dtype=np.int64)
        return (marks - np.arange(self.count)) << self.width | low
