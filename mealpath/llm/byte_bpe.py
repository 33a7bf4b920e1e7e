"""Byte-level BPE in two tiers.

A pre-token that is a token itself, which frequent ones are, is looked up by
a minimal perfect hash of the vocabulary, for a whole block of text at once.
The others are merged byte by byte: the bytes are linked, and a heap yields
the pair with the lowest rank.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from mealpath.llm.pretokens import character_classes, hash_pretokens, read_ranks, split
from mealpath.llm.texts import BYTE_CODES, Block, blocks, hand_back, hash_runs, mix

#: Bytes of text that a task encodes at once.
BLOCK = 1 << 20

#: Merged pre-tokens that a task remembers. Beyond it, the older half is forgotten and merged again when needed.
REMEMBERED = 100_000


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1, without storing them.

    Keys that fall alone into a slot of the first level are settled there; the
    others go on to the next level. A key's number is the count of settled
    slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            slot = self.slot(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(slot, minlength=2 * len(keys)) == 1
            self.levels.append((alone, settled + np.cumsum(alone) - 1))
            settled += int(alone.sum())
            keys = keys[~alone[slot]]

    @staticmethod
    def slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that isn't in the set gets any number, or -1."""
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, number) in enumerate(self.levels):
            slot = self.slot(keys[rest], level, len(alone))
            hit = alone[slot]
            out[rest[hit]] = number[slot[hit]]
            rest = rest[~hit]
        return out


def merge(piece: bytes, ranks: dict[bytes, int]) -> array:
    """The tokens of one pre-token: again and again, the adjacent pair with the lowest rank, leftmost first, is joined."""
    size, rank_of = len(piece), ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size + 1))
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        middle = after[left]
        if not middle or middle >= size or after[middle] != end:  # one side has been joined to something else since
            continue
        after[middle], after[left], before[end] = 0, end, left
        if end < size and (rank := rank_of(piece[left:after[end]])) is not None:
            heappush(heap, (rank, left, after[end]))
        if left and (rank := rank_of(piece[before[left]:end])) is not None:
            heappush(heap, (rank, before[left], end))
    out, at = array("I"), 0
    while at < size:
        out.append(ranks[piece[at:after[at]]])
        at = after[at]
    return out


class Encoder:
    """Encodes blocks of texts by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.ranks, self.classes = ranks, classes
        tokens = list(ranks)
        sizes = np.array([len(t) for t in tokens])
        keys = hash_runs(BYTE_CODES[np.frombuffer(b"".join(tokens), np.uint8)], np.cumsum(sizes) - sizes)
        self.whole = PerfectHash(keys)
        number = self.whole.find(keys)
        self.keys, self.ids = np.empty_like(keys), np.empty(len(keys), np.uint32)
        self.keys[number], self.ids[number] = keys, list(ranks.values())
        self.known: dict[bytes, array] = {}

    def merged(self, piece: bytes) -> array:
        ids = self.known.get(piece)
        if ids is None:
            ids = merge(piece, self.ranks)
            if len(self.known) >= REMEMBERED:
                for old in list(self.known)[:REMEMBERED // 2]:
                    del self.known[old]
            if len(piece) <= 64:
                self.known[piece] = ids
        return ids

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where those of each text begin and end."""
        starts = split(block, self.classes)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        keys = hash_pretokens(block, starts)
        number = self.whole.find(keys)
        missed = np.flatnonzero((number < 0) | (self.keys[number] != keys))
        counts = np.ones(len(starts), np.int64)
        _, example, same = np.unique(keys[missed], return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(block.data))
        data = block.data.tobytes()
        pieces = [self.merged(data[a:b]) for a, b in zip(starts[missed[example]].tolist(), ends[missed[example]].tolist())]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        counts[missed] = sizes[same]
        place = np.concatenate(([0], np.cumsum(counts)))
        out = np.repeat(self.ids[number], counts)
        if len(missed):
            n = counts[missed]
            step = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            out[np.repeat(place[missed], n) + step] = flat[np.repeat((np.cumsum(sizes) - sizes)[same], n) + step]
        return out, place[np.searchsorted(starts, block.offsets)]


def load_encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path), character_classes())


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: one row per text with ``ids``, its tokens as little-endian 32-bit integers.

    A null or empty text has no tokens. Repeated rows and null ids come back
    as they are. The vocabulary, whose size is fixed, goes to every task.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_encoder(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hand_back()  # what earlier tasks of other kinds have left in this worker
        encoder = shared.value
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK):
                ids, bounds = encoder.encode(block)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(4 * bounds), data])
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.first:block.first + len(block)], column.cast(pa.binary())], ["id", "ids"])
        hand_back()

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {id_type}, ids binary").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """The same rows with ``decoded``, the bytes that the ids stand for."""
    ranks = read_ranks(ranks_path)
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = [b"".join(map(token, np.frombuffer(x.as_buffer(), "<u4").tolist())) if x.is_valid else None for x in ids]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, a digest of its ids, and one of what they decode to."""
    done = decode_texts(encode_texts(docs, ranks_path), ranks_path)
    return done.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
