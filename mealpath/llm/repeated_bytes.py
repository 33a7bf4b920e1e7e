"""Removes every byte that lies in a 400-byte string which occurs elsewhere too.

Strings can only be equal if their minimisers are, so runs of strings with a
minimiser that occurs once are settled without further work, and so are runs
that occur twice as they are. The others are sent to the bucket of their
minimiser, where their suffixes are sorted blockwise. A minimiser that stands
in very many different runs, such as a common line, would make a bucket that
no task can hold: there, each string is counted by a 128-bit hash of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.suffix_blocks import repeated_starts
from mealpath.llm.staging import stage
from mealpath.llm.super_kmers import by_text, covered, shared_runs
from mealpath.llm.texts import BASE, BYTE_CODES, Block, blocks, mix, roll_windows

WINDOW = 400

#: Bytes in a gram.
GRAM = 96

#: Strings of whole buckets are sorted together up to about so many bytes.
SORTED_BYTES = 1 << 22

#: Different runs that are sorted in one bucket. A run has under 2 * WINDOW bytes.
BUCKET_RUNS = 1 << 13

#: Codes for the second half of a string's hash.
OTHER_CODES = mix(BYTE_CODES + BASE)


def byte_symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[block.data], block.offsets


def packed(texts: DataFrame) -> DataFrame:
    """The bytes of each span of each text, with its minimiser, id and first string."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                for i in range(len(block)):
                    for span in batch.column(2)[block.first + i].as_py() or ():
                        a = block.offsets[i] + span["at"]
                        rows.append((span["key"], block.first + i, span["at"], block.data[a:a + span["n"] + WINDOW - 1].tobytes()))
            key, row, at, string = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), batch.column(0).take(pa.array(row, pa.int64())), pa.array(at, pa.int32()),
                                              pa.array(string, pa.binary())], ["key", "id", "at", "string"])

    return texts.mapInArrow(pack, f"key bigint, id {texts.schema['id'].dataType.simpleString()}, at int, string binary")


def repeated_strings(strings: DataFrame) -> DataFrame:
    """Spans (id, at, n) of 400-byte strings that occur more than once in the bucket of their minimiser."""
    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for block in blocks(batch.column(3), limit=1 << 62):
            count = np.diff(block.offsets) - WINDOW + 1
            owner = np.repeat(np.arange(len(block)), count)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            marked = np.flatnonzero(repeated_starts(block.data, block.offsets[:-1][owner] + step, WINDOW))
            head = np.flatnonzero(np.append(True, (np.diff(marked) != 1) | (np.diff(owner[marked]) != 0))[:len(marked)])
            first = marked[head]
            found.append((owner[first], step[first], np.diff(head, append=len(marked))))
        owner, step, n = (np.concatenate(x) for x in zip(*found))
        at = batch.column(2).to_numpy()[owner] + step
        return pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], ["id", "at", "n"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            lengths = np.cumsum(np.asarray(pc.binary_length(batch.column(3)), np.int64))
            done, last = 0, held[-1].column(0)[-1].as_py() if held else None
            for cut in np.flatnonzero(np.append(keys[0] != last, keys[1:] != keys[:-1])).tolist():  # buckets stay whole
                here = int(lengths[cut - 1]) if cut else 0
                if size + here - (int(lengths[done - 1]) if done else 0) >= SORTED_BYTES:
                    yield settle(pa.concat_batches([*held, batch[done:cut]]))
                    held, size, done = [], 0, cut
            held.append(batch[done:])
            size += int(lengths[-1]) - (int(lengths[done - 1]) if done else 0)
        if held:
            yield settle(pa.concat_batches(held))

    ordered = strings.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(sort, f"id {strings.schema['id'].dataType.simpleString()}, at int, n int")


def repeated_hashes(texts: DataFrame) -> DataFrame:
    """Like ``repeated_strings``, from the spans of each text, by a hash of every single string."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                row, at, hashes = [], [], []
                for i in range(len(block)):
                    data = block.data[block.offsets[i]:block.offsets[i + 1]]
                    for span in batch.column(2)[block.first + i].as_py() or ():
                        string = data[span["at"]:span["at"] + span["n"] + WINDOW - 1]
                        row.append(np.full(span["n"], block.first + i))
                        at.append(np.arange(span["at"], span["at"] + span["n"], dtype=np.int32))
                        hashes.append([roll_windows(codes[string], WINDOW).view(np.int64) for codes in (BYTE_CODES, OTHER_CODES)])
                if row:
                    one, other = (np.concatenate(x) for x in zip(*hashes))
                    yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), batch.column(0).take(pa.array(np.concatenate(row))), pa.array(np.concatenate(at))],
                                                     ["one", "other", "id", "at"])

    strings = stage(texts.mapInArrow(cut, f"one bigint, other bigint, id {texts.schema['id'].dataType.simpleString()}, at int"), "strings")
    repeated = stage(strings.groupBy("one", "other").agg(F.count("*").alias("times")).filter("times > 1").select("one", "other"), "repeated-strings")
    return strings.join(repeated, ["one", "other"]).select("id", "at", F.lit(1).alias("n"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the bytes that stay.

    All occurrences of a repeated string go, within a text and across texts.
    Shorter texts stay whole; a null text is empty. Rows with the same id are
    taken to be copies of one row; a row without an id keeps all its bytes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = shared_runs(texts.filter("id is not null"), byte_symbols, WINDOW, GRAM, apart=True)
    contents = stage(found.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(F.struct("id", "at")).alias("first")), "contents")
    unequal = stage(contents.groupBy("key").agg(F.count("*").alias("contents")).filter("contents > 1"), "unequal")
    known = found.join(contents, ["key", "content"])

    def unsure(keys: DataFrame) -> DataFrame:
        spans = known.filter("id = first.id and at = first.at").join(keys, "key").groupBy("id").agg(F.collect_list(F.struct("key", "at", "n")).alias("spans"))
        return texts.join(spans, "id", "left")

    large = F.col("contents") > BUCKET_RUNS
    repeated = known.filter("times > 1").select("id", "at", "n").union(repeated_strings(packed(unsure(unequal.filter(~large)))))
    if not unequal.filter(large).isEmpty():
        repeated = repeated.union(repeated_hashes(unsure(unequal.filter(large))))
    gone = by_text(repeated)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                for i in range(len(block)):
                    data = block.data[block.offsets[i]:block.offsets[i + 1]]
                    away = covered(len(data), batch.column(2)[block.first + i], WINDOW)
                    spans = int((away & ~np.append(False, away[:-1])[:len(away)]).sum())
                    rows.append((len(data), int(away.sum()), spans, data[~away].tobytes()))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, [pa.int64()] * 3 + [pa.binary()])],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.join(gone, "id", "left").mapInArrow(cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary") \
        .withColumnRenamed("id", id_col)


def byte_removals(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many go in how many stretches, and a digest of those that stay."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
