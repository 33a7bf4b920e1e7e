"""Removes passages of 50 words or more that an earlier document has too.

Runs of windows that share a minimiser are compared first. A run that occurs
as it is in an earlier document goes as a whole. What is left are runs that
resemble another one without being equal: each travels as one packed string
to the bucket of its minimiser, where its windows are unpacked and sorted. A
bucket that is too large for one task is split; windows from its parts meet
in a last sort by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.staging import stage
from mealpath.llm.super_kmers import by_text, covered, shared_runs
from mealpath.llm.texts import Block, blocks, hash_windows, hash_words, mix, words

WINDOW = 50

#: Words in a gram. Shorter ones give longer runs, but more that share a minimiser by chance.
GRAM = 8


def word_symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found = words(block)
    return hash_words(block, found), found.bounds


def packed(texts: DataFrame) -> DataFrame:
    """The words of each span of each text as one string, with its minimiser, id and first window."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                found = words(block)
                for i in range(len(block)):
                    spans = batch.column(2)[block.first + i]
                    for span in spans.as_py() or ():
                        a = found.bounds[i] + span["at"]
                        rows.append((span["key"], block.first + i, span["at"],
                                     block.data[found.starts[a]:found.ends[a + span["n"] + WINDOW - 2]].tobytes()))
            key, row, at, string = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), batch.column(0).take(pa.array(row, pa.int64())), pa.array(at, pa.int32()),
                                              pa.array(string, pa.binary())], ["key", "id", "at", "words"])

    return texts.mapInArrow(pack, f"key bigint, id {texts.schema['id'].dataType.simpleString()}, at int, words binary")


def sorted_windows(strings: DataFrame) -> DataFrame:
    """Unpack each bucket's strings into windows: a 128-bit digest, the document and the window's place."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3)):
                codes, bounds = word_symbols(block)
                count = np.diff(bounds) - WINDOW + 1
                owner = np.repeat(np.arange(len(block)), count)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                place = bounds[:-1][owner] + step
                x, y = hash_windows(codes, WINDOW)[place], hash_windows(mix(codes ^ np.uint64(0x5DEECE66D)), WINDOW)[place]
                order = np.lexsort((y, x))
                at = batch.column(2).to_numpy()[block.first + owner] + step
                yield pa.RecordBatch.from_arrays([pa.array(x[order].view(np.int64)), pa.array(y[order].view(np.int64)),
                                                  batch.column(1).take(pa.array(block.first + owner[order])), pa.array(at[order].astype(np.int32))],
                                                 ["x", "y", "id", "at"])

    return strings.mapInArrow(unpack, f"x bigint, y bigint, id {strings.schema['id'].dataType.simpleString()}, at int")


def later_windows(windows: DataFrame) -> DataFrame:
    """The windows that a document with a smaller id has too.

    The least id of each window is found where its bucket was unpacked, before
    anything is shuffled. As these are staged, Spark can split a window that
    very many documents share over tasks when they are joined back.
    """
    windows = stage(windows, "windows")
    firsts = stage(windows.groupBy("x", "y").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .filter("first < last").select("x", "y", "first"), "first-windows")
    return windows.join(firsts, ["x", "y"]).filter("id > first").select("id", "at", F.lit(1).alias("n"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by single spaces.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller id. Repeats within a document stay, as do texts
    with fewer words. A null text has no words. Rows with the same id are
    taken to be copies of one row; a row without an id keeps all its words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = shared_runs(texts.filter("id is not null"), word_symbols, WINDOW, GRAM)
    contents = stage(found.groupBy("key", "content").agg(F.min("id").alias("first")), "contents")
    unequal = contents.groupBy("key").agg(F.count("*").alias("contents")).filter("contents > 1").select("key")
    known = found.join(contents, ["key", "content"])
    unsure = known.filter("id = first").join(unequal, "key") \
        .groupBy("id").agg(F.collect_list(F.struct("key", "at", "n")).alias("spans"))
    strings = packed(texts.join(unsure, "id", "left"))
    windows = sorted_windows(strings.hint("rebalance", "key"))
    gone = by_text(known.filter("id > first").select("id", "at", "n").union(later_windows(windows)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                found = words(block)
                for i in range(len(block)):
                    a, b = found.bounds[i:i + 2]
                    keep = np.flatnonzero(~covered(b - a, batch.column(2)[block.first + i], WINDOW)) + a
                    data = [block.data[s:e].tobytes() for s, e in zip(found.starts[keep].tolist(), found.ends[keep].tolist())]
                    rows.append((b - a, b - a - len(keep), b" ".join(data)))
            total, removed, kept = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["id", "n_words", "n_removed", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.join(gone, "id", "left").mapInArrow(cut, f"id {id_type}, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)


def passage_removals(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many go, and a digest of those that stay."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
