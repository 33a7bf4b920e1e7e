"""Ranked search by words, over an index that is built once and written.

The index lies in shards of documents with a posting list for each term. To
find the best documents of a shard for a query, the search works on intervals
of documents. The largest impact that a term has anywhere in an interval comes
from a sparse table of maxima over its posting list. The sum over the terms
bounds all scores in there. Intervals with the highest bounds come first. The
document with the largest single impact is scored and splits its interval in
two, with tighter bounds. Once none is left that can still reach the best
documents known, the rest needs no look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealpath.llm.staging import stage
from mealpath.llm.texts import Block, blocks, hash_words, words

#: Documents in a shard, and (document, term) pairs from which on it ends early.
SHARD_DOCS, SHARD_POSTINGS = 1 << 13, 1 << 21

#: Intervals that are split or scored in one go, and documents up to which one is scored whole.
STEP, LEAF = 32, 128

#: Query terms that meet the shards at once.
QUERY_TERMS = 1 << 18

#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
GAPS = np.ones(256, dtype=bool)
GAPS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

NO_ID = np.iinfo(np.int64).max


def block_terms(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct (term, text) of a block, sorted, with its number of occurrences; and the number of terms of each text."""
    found = words(block, GAPS)
    keys, lengths = hash_words(block, found, lower=True, blank=GAPS).view(np.int64), np.diff(found.bounds)
    owner = np.repeat(np.arange(len(block)), lengths)
    order = np.argsort(keys, kind="stable")  # texts stay in order within a term
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))))
    return keys[first], owner[first], np.diff(first, append=len(keys)), lengths


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index every whole text. Ids are integers; terms are known by 64-bit hashes. ``path`` must not exist yet."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, postings = [], 0, 0

        def finish() -> pa.RecordBatch:
            nonlocal held, size, postings
            ids, keys, owner, times, lengths = map(np.concatenate, zip(*held))
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            row = {"ids": ids, "lengths": lengths, "terms": keys, "sizes": np.diff(first, append=len(order)),
                   "owners": owner[order].astype("<u2").tobytes(), "times": times[order].astype("<u4").tobytes()}
            held, size, postings = [], 0, 0
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for block in blocks(batch.column(1)):
                keys, owner, times, lengths = block_terms(block)
                ids = batch.column(0)[block.first:block.first + len(block)].fill_null(NO_ID).to_numpy()
                for start in range(0, len(block), SHARD_DOCS):
                    part = (owner >= start) & (owner < start + SHARD_DOCS)
                    if size + len(ids[start:start + SHARD_DOCS]) > SHARD_DOCS:
                        yield finish()
                    held.append((ids[start:start + SHARD_DOCS], keys[part], owner[part] - start + size, times[part], lengths[start:start + SHARD_DOCS]))
                    size, postings = size + len(held[-1][0]), postings + len(held[-1][1])
                    if postings >= SHARD_POSTINGS:
                        yield finish()
        if held:
            yield finish()

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("owners", pa.binary()), ("times", pa.binary())])
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(index, "ids array<bigint>, lengths array<bigint>, terms array<bigint>, sizes array<bigint>, owners binary, times binary") \
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start to its end, one after the other."""
    sizes = ends - starts
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Postings:
    """The posting lists that a group of queries needs from a shard, with their sparse table of maxima."""

    def __init__(self, shard: dict, wanted: np.ndarray, weights: np.ndarray, texts: int, terms: int):
        """``wanted`` terms are sorted. ``texts`` and ``terms`` count those of the whole corpus."""
        at = np.minimum(np.searchsorted(wanted, shard["terms"]), len(wanted) - 1)
        found = np.flatnonzero(wanted[at] == shard["terms"])
        ends = np.cumsum(shard["sizes"])
        place = spans((ends - shard["sizes"])[found], ends[found])
        sizes = shard["sizes"][found]
        self.terms, self.bounds = shard["terms"][found], np.concatenate(([0], np.cumsum(sizes)))
        owner = np.frombuffer(shard["owners"], "<u2")[place].astype(np.int64)
        times = np.frombuffer(shard["times"], "<u4")[place].astype(np.int64)
        length = 50 + (50 * shard["lengths"] * texts) // max(terms, 1)
        impact = np.repeat(weights[at[found]], sizes) * ((1_000_000_000 * times) // (1000 * times + 20 * length[owner]))
        self.owner, self.impact, self.ids = owner, impact, shard["ids"]
        self.keys = np.repeat(np.arange(len(found)), sizes) << 16 | owner
        # An impact and its document in one number: the largest tells both.
        self.maxima = [impact << 16 | owner]
        while 2 << (len(self.maxima) - 1) <= sizes.max(initial=0):
            last, width = self.maxima[-1], 1 << (len(self.maxima) - 1)
            self.maxima.append(np.concatenate((np.maximum(last[:-width], last[width:]), last[-width:])))
        self.table = np.stack(self.maxima) if len(owner) else np.zeros((1, 1), np.int64)

    def largest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The largest entry from each start to its end; 0 where there is none."""
        sizes = ends - starts
        level = np.frexp(np.maximum(sizes, 1))[1] - 1
        some = sizes > 0
        starts, last = np.where(some, starts, 0), np.where(some, ends - (1 << level), 0)
        return np.where(some, np.maximum(self.table[level, starts], self.table[level, last]), 0)

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add the shard's best documents for one query to those known."""
        lists = np.searchsorted(self.terms, terms)
        lists = lists[(lists < len(self.terms)) & (self.terms[np.minimum(lists, len(self.terms) - 1)] == terms)] if len(self.terms) else lists[:0]
        if not len(lists):
            return
        # One row per interval, one column per list: where the interval's part of the list begins and ends.
        starts, ends = self.bounds[lists][None], self.bounds[lists + 1][None]
        low, high = np.zeros(1, np.int64), np.array([len(self.ids)])
        tops = self.largest(starts, ends)
        while True:
            bound = (tops >> 16).sum(axis=1)
            open_ = np.flatnonzero((bound >= best.least) & (bound > 0))
            if not len(open_):
                return
            open_ = open_[np.argsort(-bound[open_], kind="stable")]
            now, later = open_[:STEP], open_[STEP:]
            small = high[now] - low[now] <= LEAF
            leaves, split = now[small], now[~small]
            if len(leaves):
                place = spans(starts[leaves].ravel(), ends[leaves].ravel())
                score = np.bincount(self.owner[place], self.impact[place])  # sums far below 2 ** 53 are exact
                hit = np.flatnonzero(score)
                best.add(score[hit].astype(np.int64), self.ids[hit])
            middle = tops[split].max(axis=1) & 0xFFFF
            wanted = lists[None] << 16 | middle[:, None]
            at = np.searchsorted(self.keys, wanted)
            there = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            if len(split):
                best.add(np.where(there, self.impact[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1), self.ids[middle])
            new_starts = np.concatenate((starts[split], at + there))
            new_ends = np.concatenate((at, ends[split]))
            low = np.concatenate((low[later], low[split], middle + 1))
            high = np.concatenate((high[later], middle, high[split]))
            tops = np.concatenate((tops[later], self.largest(new_starts, new_ends)))
            starts, ends = np.concatenate((starts[later], new_starts)), np.concatenate((ends[later], new_ends))


class Best:
    """The ``size`` best documents that a task has found for one query: by score, then by id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids, self.least = size, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = max(int(self.scores[-1]), 1)


def query_terms(items: DataFrame, text_col: str) -> DataFrame:
    """(query, term) for each distinct term of each row's whole text; ``items`` has the row's number as ``query``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                keys, owner, _, _ = block_terms(block)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + block.first)), pa.array(keys)], ["query", "term"])

    return items.select("query", F.col(text_col).alias("text")).mapInArrow(split, "query bigint, term bigint")


def rank_documents(spark: SparkSession, path: str, items: DataFrame, size: int = 50, text_col: str = "text") -> DataFrame:
    """For each row of ``items``, its columns but the text, with ``rank``, ``doc_id`` and ``score`` of its best documents.

    A term counts more the fewer documents have it, and less the longer a
    document is. Documents that score 0 are left out. Equal scores go by id,
    those without one last. Rows without terms find nothing.
    """
    index = spark.read.parquet(path)
    texts, terms = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)"))).first()
    items = stage(items.withColumn("query", F.monotonically_increasing_id()), "queries")
    asked = stage(query_terms(items, text_col), "query-terms")
    known = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("one")).select(F.col("one.terms").alias("term"), F.col("one.sizes").alias("size"))
    known = known.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("size").alias("size"))
    weight = F.floor(1000 * F.log((2.0 * (texts or 0) + 2) / (2 * F.col("size") + 1)))
    weighted = stage(asked.join(known.select("term", weight.alias("weight")), "term"), "query-weights")
    # Queries meet the index in groups of a bounded number of terms, each of which searches every shard.
    groups = (weighted.count() + QUERY_TERMS - 1) // QUERY_TERMS
    packed = weighted.groupBy("query").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")) \
        .groupBy((F.hash("query") % max(groups, 1)).alias("group")).agg(F.collect_list(F.struct("query", "terms", "weights")).alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: (value.values.to_numpy() if isinstance(value, pa.ListScalar) else value.as_buffer())
                         for name, value in ((name, batch.column(name)[row]) for name in ("ids", "lengths", "terms", "sizes", "owners", "times"))}
                queries = batch.column("queries")[row].values
                numbers, lists, weights = (queries.field(name) for name in ("query", "terms", "weights"))
                wanted, first = np.unique(lists.flatten().to_numpy(), return_index=True)
                postings = Postings(shard, wanted, weights.flatten().to_numpy()[first], texts, terms)
                for number, asked_terms in zip(numbers.to_pylist(), lists):
                    postings.search(asked_terms.values.to_numpy(), best.setdefault(number, Best(size)))
        for number, found in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), number)), pa.array(found.ids, mask=found.ids == NO_ID), pa.array(found.scores)],
                                             ["query", "doc_id", "score"])

    found = index.crossJoin(packed.select("queries")).mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return items.drop(text_col).join(ranked, "query").drop("query")
