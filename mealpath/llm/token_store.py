"""A corpus as token ids on disk: shards of wavelet matrices, in the order of the documents.

A shard is one row: the ids of its documents, where each ends, and the
bit-planes of their tokens. Each task writes its shards to one compressed file.
From it come the tokens of any document, the number of times a token occurs, and
where.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealpath.llm.pretokens import character_classes, hash_pretokens, split
from mealpath.llm.texts import Block, blocks
from mealpath.llm.wavelet import WaveletMatrix, bit_planes

#: A shard ends with the text that takes it to so many tokens.
SHARD_TOKENS = 1 << 18

#: Bytes of text that a task tokenizes at once.
BLOCK = 1 << 20

#: Distinct pre-tokens whose ids a worker remembers. Beyond it, all are forgotten and looked up again when needed.
REMEMBERED = 2_000_000


class Pieces:
    """The token ids of pre-tokens, by their hashes: a large sorted table, and a small one that new ones join first."""

    def __init__(self):
        self.tables = [(np.empty(0, np.uint64), np.empty(0, np.int64))] * 2
        self.bounds, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each pre-token, or -1."""
        out = np.full(len(keys), -1)
        for known, numbers in self.tables:
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                out = np.where(known[at] == keys, numbers[at], out)
        return out

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        new = keys, np.arange(len(keys)) + len(self.bounds) - 1
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, np.fromiter((i for one in ids for i in one), np.uint32, int(sizes.sum()))))
        large, small = self.tables[0], joined(self.tables[1], new)
        if 4 * len(small[0]) > len(large[0]):
            large, small = joined(large, small), (keys[:0], new[1][:0])
        self.tables = [large, small]


def joined(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, numbers = map(np.concatenate, zip(one, other))
    order = np.argsort(keys, kind="stable")
    return keys[order], numbers[order]


class BlockTokenizer:
    """Encodes blocks of texts with a byte-level tokenizer of the tokenizers library.

    Such a tokenizer encodes each pre-token by itself. So the library gets each
    distinct one once, and all others are looked up. Special tokens in a text
    are ordinary text.
    """

    def __init__(self, definition: str):
        self.definition, self.classes = definition, character_classes()
        self.start()

    def start(self) -> None:
        self.tokenizer, self.pieces = Tokenizer.from_str(self.definition), Pieces()
        self.tokenizer.encode_special_tokens = True

    def __getstate__(self):
        return self.definition, self.classes

    def __setstate__(self, state):
        self.definition, self.classes = state
        self.start()

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where those of each text begin and end."""
        starts = split(block, self.classes)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        keys, example, same = np.unique(hash_pretokens(block, starts), return_index=True, return_inverse=True)
        if len(self.pieces.bounds) > REMEMBERED:
            self.pieces = Pieces()
        missed = np.flatnonzero(self.pieces.find(keys) < 0)
        if len(missed):
            data, ends = block.data.tobytes(), np.append(starts[1:], len(block.data))
            places = zip(starts[example[missed]].tolist(), ends[example[missed]].tolist())
            found = self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in places], add_special_tokens=False)
            self.pieces.add(keys[missed], [one.ids for one in found])
        # The ids of the block's own pieces first, so that the gathering below stays within little memory.
        number = self.pieces.find(keys)
        first, sizes = self.pieces.bounds[number], self.pieces.bounds[number + 1] - self.pieces.bounds[number]
        own = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        ids = self.pieces.ids[np.arange(own[-1]) + np.repeat(first - own[:-1], sizes)]
        same = same.astype(np.int32)
        counts = np.diff(own)[same]
        place = np.concatenate(([0], np.cumsum(counts, dtype=np.int32)))
        source = np.repeat(own[:-1][same] - place[:-1], counts)
        source += np.arange(len(source), dtype=np.int32)
        return ids[source], place[np.searchsorted(starts, block.offsets)].astype(np.int64)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after those of each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the tokens of every whole text as shards, in ascending order of ids, each text followed by ``end_id``.

    Null and empty texts have only that token. Rows without an id come first,
    and rows that share one are ordered by their texts' hashes. ``path`` must
    not exist yet.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = BlockTokenizer(file.read())
    width = max(tokenizer.tokenizer.get_vocab_size() - 1, end_id).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # of the vocabulary's size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given this task one core
        part, shard, first, held = TaskContext.get().partitionId(), 0, 0, []

        def finish() -> pa.RecordBatch:
            nonlocal held, shard, first
            names, sizes, ids = zip(*held)
            tokens = np.concatenate(ids)
            row = {"part": part, "shard": shard, "first": first, "size": len(tokens), "ids": pa.concat_arrays(names).to_pylist(),
                   "ends": np.cumsum(np.concatenate(sizes)), "planes": bit_planes(tokens, width)}
            held, shard, first = [], shard + 1, first + len(tokens)
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("size", pa.int64()), ("ids", pa.list_(names[0].type)),
                ("ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for batch in batches:
            for block in blocks(batch.column(1), BLOCK):
                ids, bounds = with_end(*shared.value.encode(block), end_id)
                held.append((batch.column(0)[block.first:block.first + len(block)], np.diff(bounds), ids.astype(np.uint16 if width <= 16 else np.uint32)))
                if sum(len(one[2]) for one in held) >= SHARD_TOKENS:
                    yield finish()
        if held:
            yield finish()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    ordered = rows.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").select("id", "text")
    shards = ordered.mapInArrow(pack, f"part int, shard int, first bigint, size bigint, ids array<{kind}>, ends array<bigint>, planes array<binary>")
    shards.write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``id``, ``start``, the number of tokens of all documents before it, and ``tokens``, as little-endian 32-bit integers."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, size, ids, ends, planes = (column[row] for column in batch.columns)
                bounds = np.concatenate(([0], ends.values.to_numpy()))
                tokens = WaveletMatrix(planes.as_py(), size.as_py()).values().astype("<u4")
                lists = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lists), part.as_py()), pa.int32()), ids.values,
                                                  pa.array(first.as_py() + bounds[:-1]), lists.cast(pa.binary())], ["part", "id", "start", "tokens"])

    shards = spark.read.parquet(path)
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    documents = shards.select("part", "first", "size", "ids", "ends", "planes").mapInArrow(unpack, f"part int, id {kind}, start bigint, tokens binary")
    # One row for each task that wrote shards: few enough for one task to add up, and for all to hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return documents.join(F.broadcast(offsets), "part").select("id", (F.col("start") + F.col("offset")).alias("start"), "tokens")


def find_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Where the given tokens occur: ``id`` of the document, ``token``, and ``places`` within the document, from 0. Nothing else is decoded."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, ends, planes = (column[row] for column in batch.columns)
                matrix, ends = WaveletMatrix(planes.as_py(), size.as_py()), ends.values.to_numpy()
                starts = np.concatenate(([0], ends[:-1]))
                for token in tokens:
                    places = matrix.occurrences(token)
                    owner, first = np.unique(np.searchsorted(ends, places, side="right"), return_index=True)
                    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(places)), pa.int32()),
                                                     pa.array(places - np.repeat(starts[owner], np.diff(first, append=len(places)))))
                    yield pa.RecordBatch.from_arrays([ids.values.take(pa.array(owner)), pa.array(np.full(len(owner), token, np.int64)), lists], ["id", "token", "places"])

    shards = spark.read.parquet(path)
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    return shards.select("size", "ids", "ends", "planes").mapInArrow(search, f"id {kind}, token bigint, places array<bigint>")
