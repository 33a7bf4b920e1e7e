"""Sorts suffixes blockwise, with the help of a difference cover, to find equal ones.

A difference cover modulo V holds, for any two positions, a distance below V
that takes both to covered positions. Only covered suffixes, a few in V, are
ranked in full beforehand. All others are sorted by their first V bytes, one
bucket of suffixes at a time; where these tie, the ranks of the covered
suffixes a little further on decide. So a long tie costs no more than a short
one, and memory is that of the text, the ranks and one bucket.
"""

from __future__ import annotations

import numpy as np

V = 32

#: Suffixes sorted at once.
BUCKET = 1 << 19


def difference_cover(v: int) -> list[int]:
    """Residues whose differences give all of 0 to v - 1: greedily, the one that adds most."""
    cover, seen = [0], {0}
    while len(seen) < v:
        gains = [len({(a - b) % v for b in cover} | {(b - a) % v for b in cover} | seen) for a in range(v)]
        cover.append(int(np.argmax(gains)))
        seen |= {(a - cover[-1]) % v for a in cover} | {(cover[-1] - a) % v for a in cover}
    return sorted(cover)


COVER = difference_cover(V)

#: By the residues of two positions, the least distance that takes both to the cover.
DISTANCE = np.array([[next(d for d in range(V) if (a + d) % V in COVER and (b + d) % V in COVER) for b in range(V)] for a in range(V)])


def heads(text: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """The next ``size`` bytes from each position as big-endian numbers of eight bytes, which sort as the bytes do."""
    out = []
    for first in range(0, size, 8):
        value = np.zeros(len(at), np.uint64)
        for i in range(first, first + 8):
            value = value << np.uint64(8) | text[at + i]
        out.append(value)
    return out


def dense(keys: list[np.ndarray]) -> np.ndarray:
    """The rank of each row among the distinct rows."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(len(order), np.int64)
    for key in keys:
        fresh[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(fresh)
    return out


class CoverRanks:
    """Ranks of the covered suffixes by their first ``size`` bytes, by doubling: distances that are multiples of V stay in the cover."""

    def __init__(self, text: np.ndarray, size: int):
        self.slot = np.full(V, -1)
        self.slot[COVER] = np.arange(len(COVER))
        length = len(text) // V
        padded = np.concatenate((text, np.zeros(size + 2 * V, np.uint8)))
        self.ranks = dense(heads(padded, (np.arange(length + 1)[:, None] * V + np.array(COVER)).ravel(), V))
        done = V
        while done < size:
            step = min(done, size - done) // V * len(COVER)
            later = np.concatenate((self.ranks[step:], np.full(step, -1)))
            self.ranks = dense([self.ranks, later])
            done += step // len(COVER) * V

    def at(self, position: np.ndarray) -> np.ndarray:
        return self.ranks[position // V * len(COVER) + self.slot[position % V]]


def repeated_starts(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of the starts begin ``size`` bytes that begin at another of them too. ``size`` is a multiple of 8, and over 2 * V."""
    ranked = (size - V) // V * V
    ranks = CoverRanks(text, ranked)
    out = np.zeros(len(starts), dtype=bool)
    lead = text[starts].astype(np.int64) << 16 | text[starts + 1].astype(np.int64) << 8 | text[starts + 2]
    order = np.argsort(lead, kind="stable")
    edges = np.flatnonzero(np.diff(lead[order], prepend=-1))
    first = 0
    while first < len(order):  # as many leading letters as fit, and at least those of one bucket
        after = edges[edges > first]
        fit = after[after <= first + BUCKET]
        end = int(fit[-1]) if len(fit) else int(after[0]) if len(after) else len(order)
        end = len(order) if len(order) - first <= BUCKET else end
        out[order[first:end]] = bucket_repeats(text, starts[order[first:end]], size, ranked, ranks)
        first = end
    return out


def bucket_repeats(text: np.ndarray, at: np.ndarray, size: int, ranked: int, ranks: CoverRanks) -> np.ndarray:
    """Sort one bucket by the bytes that ranks may not reach, at either end, then settle the ties by rank."""
    out = np.zeros(len(at), dtype=bool)
    tie = dense(heads(text, at, V) + heads(text, at + ranked, size - ranked))
    rest = np.flatnonzero(np.bincount(tie)[tie] > 1)
    rest = rest[np.argsort(tie[rest], kind="stable")]
    while len(rest):
        head = np.flatnonzero(np.diff(tie[rest], prepend=-1))
        count = np.diff(head, append=len(rest))
        pivot = np.repeat(at[rest[head]], count)
        distance = DISTANCE[at[rest] % V, pivot % V]
        equal = ranks.at(at[rest] + distance) == ranks.at(pivot + distance)
        group = np.repeat(np.arange(len(head)), count)
        out[rest[equal & (np.bincount(group, equal)[group] > 1)]] = True
        rest = rest[~equal]
    return out
