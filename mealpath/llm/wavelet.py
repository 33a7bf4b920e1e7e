"""A wavelet matrix: a sequence of small integers as planes of bits.

The first plane holds the highest bit of each value. The values with a 0 there
then move before those with a 1, in their order, and the next plane holds the
next bit of each, and so on. The planes take no more room than the values. With
counts of the bits before every word of a plane, they answer what the value at
a place is, how often a value occurs before a place, and where it occurs.
"""

from __future__ import annotations

import numpy as np


def bit_planes(values: np.ndarray, width: int) -> list[bytes]:
    """The planes of ``values``, all below ``2 ** width``."""
    planes = []
    for bit in reversed(range(width)):
        ones = (values >> bit) & 1 != 0
        planes.append(np.packbits(ones, bitorder="little").tobytes())
        values = np.concatenate((np.compress(~ones, values), np.compress(ones, values)))
    return planes


class WaveletMatrix:
    """Reads ``size`` values from their planes. All methods take arrays of places or numbers, and a single value."""

    def __init__(self, planes: list[bytes], size: int):
        self.size, self.planes, self.words, self.before = size, planes, [], []
        for plane in planes:
            words = np.zeros(size // 64 + 1, "<u8")
            words.view(np.uint8)[:len(plane)] = np.frombuffer(plane, np.uint8)
            self.words.append(words)
            self.before.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))))

    def ones(self, level: int, places: np.ndarray) -> np.ndarray:
        """How many ones the plane has before each place."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[level][word] + np.bitwise_count(self.words[level][word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def zeros(self, level: int) -> int:
        return self.size - int(self.before[level][-1])

    def select(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """The place of the plane's one or zero with each number, from 0."""
        before = self.before[level] if bit else 64 * np.arange(len(self.before[level])) - self.before[level]
        word = np.searchsorted(before, numbers, side="right") - 1
        bits = np.unpackbits(self.words[level][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return 64 * word + np.argmax(np.cumsum(bits, axis=1) > (numbers - before[word])[:, None], axis=1)

    def values(self) -> np.ndarray:
        """The whole sequence, from the last plane back to the first."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size, bitorder="little").view(bool)
            low, high, moved = np.flatnonzero(~ones), np.flatnonzero(ones), np.empty_like(out)
            moved[low], moved[high] = out[:len(low)], out[len(low):] | out.dtype.type(1 << bit)
            out = moved
        return out

    def access(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        places = np.asarray(places, np.int64)
        out = np.zeros(len(places), np.int64)
        for level in range(len(self.planes)):
            ones = self.ones(level, places)
            bit = self.ones(level, places + 1) > ones
            out = 2 * out + bit
            places = np.where(bit, self.zeros(level) + ones, places - ones)
        return out

    def count(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often the value occurs before each place."""
        start, places = self.descend(value, np.asarray(places, np.int64))
        return places - start

    def descend(self, value: int, places: np.ndarray) -> tuple[int, np.ndarray]:
        """Where the value's own run starts after the last plane, and where it would end if the sequence ended at each place."""
        ends = np.concatenate(([0], places))
        if value >> len(self.planes):
            return 0, np.zeros(len(places), np.int64)
        for level in range(len(self.planes)):
            ones = self.ones(level, ends)
            ends = self.zeros(level) + ones if value >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), ends[1:]

    def occurrences(self, value: int) -> np.ndarray:
        """All places of the value, found upwards from its run."""
        start, end = self.descend(value, np.array([self.size]))
        places = np.arange(start, end[0])
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            places = self.select(level, bit, places - self.zeros(level) if bit else places)
        return places
