"""Scores texts by a language model that is learned from the corpus.

Exact word counts are a table, which grows with the vocabulary and is joined.
Words that make up one in ``WORD_SHARE`` tokens or more, of which there can't
be more than ``WORD_SHARE``, are sent to every task besides.

The counts of all pairs of words lie in Bloom filters by their logarithm: a
pair is added once for each level up to its own, and probes level by level
until one is absent give it back. Pairs are dealt over as many filters as the
corpus needs, by their hash. The filters stay in the shared folder, from where
a task opens one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealpath.llm.staging import stage
from mealpath.llm.texts import BASE, Block, blocks, hand_back, hash_words, mix, words
from mealpath.session import run_dir

#: A word is frequent from one in so many tokens on.
WORD_SHARE = 1_000_000

#: Training tokens for each filter of pairs, which bounds the memory to build and to open one.
FILTER_TOKENS = 1 << 21

#: Blocks of text whose pairs are looked up together.
BLOCKS = 8

#: The weight of pairs against single words.
PAIR_WEIGHT = 0.6

#: The token that ends every text. Before the first word it stands for the beginning.
END = np.uint64(1)


class CountFilter:
    """Counts of 64-bit keys, rounded down to ``least * step ** level``; absent keys have none, but for rare false hits."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, least: float, step: float = 1.5, bits: int = 16, hashes: int = 4):
        self.least, self.step, self.hashes = least, step, hashes
        level = self.level(counts)
        entries = int(level.sum()) + len(keys)
        self.size = np.uint64(max(64, entries * bits))
        self.marks = np.zeros(int(self.size) // 8 + 1, np.uint8)
        for n in range(int(level.max(initial=-1)) + 1):
            for place in self.places(keys[level >= n], n):
                np.bitwise_or.at(self.marks, place >> 3, (1 << (place & 7)).astype(np.uint8))

    @classmethod
    def of(cls, size: int, marks: bytes) -> CountFilter:
        """A filter of whole counts from its stored marks."""
        out = cls(np.empty(0, np.uint64), np.empty(0, np.int64), 1)
        out.size, out.marks = np.uint64(size), np.frombuffer(marks, np.uint8)
        return out

    def level(self, counts: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(counts / self.least, 1)) / np.log(self.step) + 1e-9).astype(np.int64)

    def places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        base = mix(keys + np.full(1, level, np.uint64) * BASE)
        for i in range(self.hashes):
            yield (mix(base + np.uint64(i)) % self.size).astype(np.int64)

    def count(self, keys: np.ndarray) -> np.ndarray:
        out, rest, level = np.zeros(len(keys)), np.arange(len(keys)), 0
        while len(rest):
            present = np.ones(len(rest), dtype=bool)
            for place in self.places(keys[rest], level):
                present &= (self.marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
            rest = rest[present]
            out[rest] = self.least * self.step**level
            level += 1
        return out


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The words of the texts, each text closed by an end, and where each text's begin and end."""
    found = words(block)
    keys = np.insert(hash_words(block, found, lower=True), found.bounds[1:], END)
    return keys, found.bounds + np.arange(len(found.bounds))


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """A key for each token and the one before it."""
    return mix(np.concatenate(([END], keys[:-1])) * BASE + keys)


def number_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted array, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, place, -1)


def merged_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, same = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(same, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def count_keys(docs: DataFrame, text_col: str, keys_of) -> DataFrame:
    """How often each key occurs in all texts. Counts are merged within a batch before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(keys_of(tokens(block)[0]), return_counts=True) for block in blocks(batch.column(0))]
            if parts:
                keys, counts = merged_counts(parts)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])
            hand_back()

    return docs.select(text_col).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """What every task gets: sizes of the training text, frequent words and their counts."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray

    def single(self, counts: np.ndarray) -> np.ndarray:
        """A word's probability, with one added to every count and to that of words never seen."""
        return (counts + 1) / (self.total + self.distinct + 1)

    def mixed(self, before: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """A word's probability after another, from the counts of both and of the pair. After a word never seen, it is that of the word alone."""
        after = PAIR_WEIGHT * np.minimum(pairs / np.maximum(before, 1), 1)
        return np.where(before > 0, (1 - PAIR_WEIGHT) * self.single(counts) + after, self.single(counts))


def by_filter(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts the keys of each of ``n`` filters together, and where each filter's begin and end."""
    part = (keys % np.uint64(n)).astype(np.int32)
    return np.argsort(part, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(part, minlength=n))))


@dataclass
class PairFilters:
    """The counts of all pairs, in ``size`` filters that lie in a folder which every task can read."""

    path: str
    size: int

    def open(self, part: int) -> CountFilter:
        path = f"{self.path}/part={part}"
        files, path = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))
        row = dataset.dataset(path, filesystem=files, format="parquet").to_table(["size", "marks"])
        return CountFilter.of(row["size"][0].as_py(), row["marks"][0].as_buffer())

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The count of each pair. Filters are opened one after another, and none is kept."""
        order, bounds = by_filter(keys, self.size)
        out = np.zeros(len(keys), np.float32)
        for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                out[order[a:b]] = self.open(part).count(keys[order[a:b]])
        return out


def pair_filters(docs: DataFrame, text_col: str, total: int) -> PairFilters:
    """The counts of all pairs of the texts, in filters by the pairs' hash."""
    n = max(1, -(-total // FILTER_TOKENS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair_keys(tokens(block)[0]) for block in blocks(batch.column(0))]
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                order, bounds = by_filter(keys, n)
                keys, counts = keys[order], counts[order].astype(np.int32)
                cuts = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n)), pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary())], ["part", "keys", "counts"])
            hand_back()

    def fill(rows: pa.Table) -> pa.Table:
        keys, counts = merged_counts([(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.int32))
                                      for k, c in zip(rows["keys"], rows["counts"])])
        made = CountFilter(keys, counts, 1)
        hand_back()
        return pa.table({"part": rows["part"][:1], "size": pa.array([int(made.size)]), "marks": pa.array([made.marks.tobytes()], pa.binary())})

    counted = docs.select(text_col).mapInArrow(count, "part bigint, keys binary, counts binary")
    # Every filter is there, also one that no pair falls into.
    every = docs.sparkSession.range(n).select(F.col("id").alias("part"), F.lit(b"").alias("keys"), F.lit(b"").alias("counts"))
    made = PairFilters(f"{run_dir(docs.sparkSession, 'pair-filters')}/rows", n)
    counted.unionByName(every).groupBy("part").applyInArrow(fill, "part bigint, size bigint, marks binary").write.partitionBy("part").parquet(made.path)
    return made


def frequent(counted: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys counted at least so often, sorted. As their counts sum to no more than all tokens, they are few."""
    rows = counted.filter(F.col("n") >= least).toArrow()
    keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["n"].to_numpy().astype(np.int64)[order]


def learn(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, Model, PairFilters]:
    """Count the words and pairs of all given texts. Returns the table of all word counts, the model for the tasks, and the filters of pairs."""
    counted = stage(count_keys(docs, text_col, lambda keys: keys), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return counted, Model(total, distinct, *frequent(counted, max(1, total / WORD_SHARE))), pair_filters(docs, text_col, total)


def score_texts(docs: DataFrame, counted: DataFrame, model: Model, pairs: PairFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: tokens, known tokens, and log10 probabilities by single words (``base_score``) and with pairs (``score``).

    Pairs of frequent words are scored where the text is. A text's other words
    meet the table of counts in a join, and the pairs they stand in are scored
    after it, by the same rule. A null text counts as an empty one, which is a
    single end. Repeated rows and null ids come back as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def with_pairs(texts: pa.Array) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
        for some in batched(blocks(texts), BLOCKS):
            cut = [(block, *tokens(block)) for block in some]
            found = pairs.count(np.concatenate([pair_keys(keys) for _, keys, _ in cut]))
            for block, keys, bounds in cut:
                yield block, keys, bounds, found[:len(keys)]
                found = found[len(keys):]
            hand_back()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for block, keys, bounds, seen in with_pairs(batch.column(1)):
                rows = row + np.arange(len(block))
                row += len(block)
                owner = np.repeat(np.arange(len(block)), np.diff(bounds))
                place = number_in(model.words, keys)
                rare = np.flatnonzero(place < 0)
                # Each text's rare words are numbered from 0; frequent ones are named by their place, from -1 down.
                order = rare[np.lexsort((keys[rare], owner[rare]))]
                fresh = np.append(True, (np.diff(owner[order]) != 0) | (keys[order][1:] != keys[order][:-1]))[:len(order)]
                first = order[fresh]
                number = np.cumsum(fresh) - 1
                name = -1 - place
                name[order] = number - np.searchsorted(owner[first], owner[order])
                # Before its first word, a text has an end.
                before = np.concatenate((name[-1:], name[:-1]))
                late = (name >= 0) | (before >= 0)
                now = np.flatnonzero(~late)
                base, mixed = np.zeros(len(keys)), np.zeros(len(keys))
                counts = model.counts[-1 - name[now]]
                base[now] = np.log10(model.single(counts))
                mixed[now] = np.log10(model.mixed(model.counts[-1 - before[now]], counts, seen[now]))

                def total(values: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

                edges = np.concatenate(([0], np.cumsum(late)))[bounds].astype(np.int64)
                packed = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(4 * edges), pa.py_buffer(x[late].astype(kind).tobytes())])
                          .cast(pa.binary()) for x, kind in ((before, np.int32), (name, np.int32), (seen, np.float32))]
                text = pa.StructArray.from_arrays([batch.column(0)[block.first:block.first + len(block)], pa.array(np.diff(bounds)), pa.array(total(~late)),
                                                   pa.array(total(base)), pa.array(total(mixed)), *packed], TEXT_FIELDS)
                # One row for the text itself, spread by its number, and one for each of its rare words.
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(mix(rows.astype(np.uint64)).view(np.int64)), pa.nulls(len(rows), pa.int32()), text], ROW_FIELDS)
                yield pa.RecordBatch.from_arrays([pa.array(rows[owner[first]]), pa.array(keys[first].view(np.int64)), pa.array(name[first].astype(np.int32)),
                                                  pa.nulls(len(first), text.type)], ROW_FIELDS)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ids, sizes, known, base, mixed, *packed = batch.column(0).flatten()
            before, name, seen = (np.frombuffer(b"".join(x.to_pylist()), kind) for x, kind in zip(packed, (np.int32, np.int32, np.float32)))
            late = np.array([len(x) // 4 for x in packed[0].to_pylist()], np.int64)
            owner = np.repeat(np.arange(len(late)), late)
            rare = batch.column(1)
            starts = np.concatenate(([0], np.cumsum(rare.value_lengths().to_numpy())))[:-1].astype(np.int64)
            counts = np.concatenate((rare.flatten().field(1).to_numpy(), model.counts))

            def count(names: np.ndarray) -> np.ndarray:
                return counts[np.where(names < 0, len(counts) - len(model.counts) - 1 - names, starts[owner] + names)]

            own = count(name)
            more = (np.bincount(owner, x, len(late)) for x in (own > 0, np.log10(model.single(own)), np.log10(model.mixed(count(before), own, seen))))
            known, base, mixed = (x.to_numpy() + y for x, y in zip((known, base, mixed), more))
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(known.astype(np.int64)), pa.array(base), pa.array(mixed)],
                                             ["id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"row bigint, key bigint, name int, text struct<id: {id_type}, tokens: bigint, known: bigint, base: double, score: double, "
               "before: binary, word: binary, pair: binary>")
    rare = F.when(F.col("name").isNotNull(), F.struct("name", F.coalesce("n", F.lit(0)).alias("n")))
    texts = rows.join(counted, "key", "left").groupBy("row").agg(F.first("text", ignorenulls=True).alias("text"), F.sort_array(F.collect_list(rare)).alias("rare"))
    return texts.select("text", "rare").mapInArrow(finish, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double") \
        .withColumnRenamed("id", id_col)


TEXT_FIELDS = ["id", "tokens", "known", "base", "score", "before", "word", "pair"]
ROW_FIELDS = ["row", "key", "name", "text"]


def held_out(id_col: str = "doc_id") -> Column:
    """A seventh of the documents, by the checksum of their id. A null id isn't held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))


def corpus_scores(docs: DataFrame) -> DataFrame:
    """Score all documents by a model of those that aren't held out."""
    counted, model, pairs = learn(docs.filter(~held_out()))
    return score_texts(docs, counted, model, pairs).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")
