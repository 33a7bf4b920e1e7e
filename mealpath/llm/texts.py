"""Arrow text columns seen as numpy arrays, so that a task works on whole blocks of bytes.

A null text counts as an empty one throughout.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at once. A longer text is a block of its own.
BLOCK_BYTES = 1 << 21

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Block:
    """Some consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes, never inside a text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        cut = offsets[first:end + 1]
        yield Block(first, cut - cut[0], data[cut[0]:cut[-1]])
        first = end


def hand_back() -> None:
    """Return freed memory to the system. Spark keeps a worker for its next tasks, and with it all that it holds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``codes`` from one start to the next. Zero codes at a run's end don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = np.diff(starts, append=len(codes))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat(codes[starts[0]:] * powers(int(sizes.max()))[place], starts - starts[0]))


@dataclass
class Words:
    """The words of a block: byte ranges, and ``bounds[i]:bounds[i + 1]`` for those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(block: Block, blank: np.ndarray = WHITE) -> Words:
    """Runs of bytes that aren't blank: other than space, tab, line feed, vertical tab, form feed and carriage return, if not given."""
    solid = ~blank[block.data]
    edge = np.zeros(len(solid) + 1, dtype=bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def hash_words(block: Block, found: Words, lower: bool = False, blank: np.ndarray = WHITE) -> np.ndarray:
    """A 64-bit hash of each word, after lower-casing A-Z if asked for."""
    codes = BYTE_CODES[LOWER[block.data] if lower else block.data]
    codes[blank[block.data]] = 0
    return hash_runs(codes, found.starts)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, by doubling; entry ``i`` covers ``hashes[i:i + size]``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, width = np.zeros(n, np.uint64), 0, mix(hashes + BASE), 1
    while done < size:
        if size & width:
            out = mix(out * BASE + part[done:done + n])
            done += width
        part = mix(part[:-width] * BASE + part[width:]) if 2 * width <= size else part
        width *= 2
    return out


def roll_windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Like ``hash_windows``, at a cost that doesn't depend on the size: differences of a running sum, for codes of random bits."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers(len(codes)), dtype=np.uint64)))
    back = np.full(len(codes) - size + 1, pow(int(BASE), -1, 1 << 64), np.uint64)
    back[0] = 1
    return mix((total[size:] - total[:-size]) * np.multiply.accumulate(back))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    n, width = len(values) - size + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[size - width:size - width + n])
