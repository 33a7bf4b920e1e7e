"""Cuts texts into runs of windows that share a minimiser.

A window is so many consecutive symbols (words or bytes). Its minimiser is
the least hash of the grams within it, so equal windows have equal minimisers,
wherever they stand. Consecutive windows with the same one form a run, which
is short enough to send and long enough to be few. Only where another run has
the same minimiser can a window repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.staging import stage
from mealpath.llm.texts import Block, blocks, roll_windows, mix, sliding_min

#: Turns a block into one hash per symbol and the bounds of each text's symbols.
Symbols = Callable[[Block], tuple[np.ndarray, np.ndarray]]


#: Low bits of a gram's hash that make room for its place.
PLACE = np.uint64(0xFFFF)


def leftmost_min(grams: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive hashes, with the low bits of its place; of equal ones, the leftmost."""
    place = np.arange(len(grams), dtype=np.uint64)
    least = sliding_min(grams & ~PLACE | place & PLACE, size)
    for edge in range(int(PLACE) + 1, len(grams), int(PLACE) + 1):  # here the low bits begin anew, so they are counted from further left
        first = edge - size + 1
        near = grams[first:edge + size - 1] & ~PLACE
        near = sliding_min(near | place[:len(near)], size)
        least[first:first + len(near)] = near & ~PLACE | (near & PLACE) + np.uint64(first) & PLACE
    return least


def runs(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int, apart: bool) -> tuple[np.ndarray, ...]:
    """First window, number of windows, minimiser and content digest of each run.

    With ``apart``, a run ends where the minimiser is the same gram at another
    place, so that strings that repeat within a text lie in several runs.
    """
    grams = roll_windows(codes, gram)
    least = leftmost_min(grams, window - gram + 1) if apart else sliding_min(grams, window - gram + 1)
    inside = np.zeros(len(least) + 1, np.int64)
    size = np.diff(bounds)
    full = size >= window
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, np.minimum(bounds[1:][full] - window + 1, len(least)), -1)
    inside = np.cumsum(inside)[:-1] > 0
    first = np.zeros(len(least), dtype=bool)
    first[bounds[:-1][full]] = True
    first[1:] |= least[1:] != least[:-1]
    starts = np.flatnonzero(inside & first)
    ends = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True)) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(roll_windows(codes, window), dtype=np.uint64))) if len(least) else np.zeros(1, np.uint64)
    count = ends - starts
    digest = mix(total[ends] - total[starts] + count.astype(np.uint64)) if len(starts) else np.empty(0, np.uint64)
    return starts, count, least[starts] & ~PLACE, digest


def shared_runs(docs: DataFrame, symbols: Symbols, window: int, gram: int, apart: bool = False) -> DataFrame:
    """The runs (key, content, id, at, n) whose minimiser occurs in more than one. ``docs`` has columns id and text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                codes, bounds = symbols(block)
                starts, count, keys, digest = runs(codes, bounds, window, gram, apart)
                owner = np.searchsorted(bounds, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(digest.view(np.int64)), batch.column(0).take(pa.array(block.first + owner)),
                     pa.array((starts - bounds[owner]).astype(np.int32)), pa.array(count.astype(np.int32))], ["key", "content", "id", "at", "n"])

    found = stage(docs.mapInArrow(cut, f"key bigint, content bigint, id {docs.schema['id'].dataType.simpleString()}, at int, n int"), "runs")
    # Aggregates are staged before they are joined: only then can Spark split a minimiser with very many runs over tasks.
    common = stage(found.groupBy("key").agg(F.count("*").alias("times")).filter("times > 1").select("key"), "minimisers")
    return stage(found.join(common, "key"), "shared-runs")


def by_text(spans: DataFrame) -> DataFrame:
    """The spans (at, n) of each text together; their number is bounded by the text's length."""
    return spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("spans"))


def covered(size: int, spans, window: int) -> np.ndarray:
    """Which of a text's symbols lie in a window that one of the spans names. A span holds ``n`` windows from ``at`` on."""
    edges = np.zeros(size + 1, np.int64)
    if spans.is_valid and len(spans.values):
        at, n = (spans.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
        np.add.at(edges, at, 1)
        np.add.at(edges, at + n + window - 1, -1)
    return np.cumsum(edges)[:-1] > 0
