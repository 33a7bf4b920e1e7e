"""A quality score for documents, learned from labelled ones by boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mealpath.llm import boosted_trees
from mealpath.llm.staging import stage
from mealpath.llm.texts import Block, blocks, hash_words, words

#: Groups of bytes whose share of a text is a statistic.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "white": b" \t\n\r\v\f", "line": b"\n", "stop": b".,;:?", "shout": b"!", "bar": b"|", "symbol": b"#$%&*+<=>@^_~\\/{}[]",
    "quote": b"\"'()-", "wide": bytes(range(0x80, 0xC0)),
}
STATISTICS = ("bytes", "words", "word_size", "distinct", "repeated", "marked", *BYTE_GROUPS)

#: Labelled documents that a model is fitted on, at most; the choice follows a hash of their ids.
TRAINING_ROWS = 40_000

#: Documents scored at or above this are predicted to be good.
CUTOFF = 0.3


def statistics(block: Block) -> np.ndarray:
    """One row per text, in the order of ``STATISTICS``; all zero for an empty text."""
    found = words(block)
    keys, bounds = hash_words(block, found), found.bounds
    size, count = np.diff(block.offsets), np.diff(bounds)
    n_bytes, n_words = np.maximum(size, 1), np.maximum(count, 1)
    owner = np.repeat(np.arange(len(block)), count)

    def total(marks: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[cuts])

    order = np.lexsort((keys, owner))
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[order][1:] != keys[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
    table = np.zeros(256, dtype=bool)
    table[list(BYTE_GROUPS["symbol"] + BYTE_GROUPS["shout"] + BYTE_GROUPS["bar"])] = True
    marked = table[block.data[found.ends - 1]] if len(found.ends) else np.zeros(0, dtype=bool)
    columns = [np.log1p(size), np.log1p(count), total(found.ends - found.starts, bounds) / n_words,
               total(fresh, bounds) / n_words, total(again, bounds) / n_words, total(marked, bounds) / n_words]
    for group in BYTE_GROUPS.values():
        table = np.zeros(256, dtype=bool)
        table[list(group)] = True
        columns.append(total(table[block.data], block.offsets) / n_bytes)
    return np.column_stack(columns).astype(np.float32)


def with_statistics(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return np.concatenate([np.empty((0, len(STATISTICS)), np.float32), *map(statistics, blocks(batch.column(column)))])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every whole text, as an array of floats per row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = with_statistics(batch, 1)
            column = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, len(STATISTICS)), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "statistics"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, f"id {id_type}, statistics array<float>").withColumnRenamed("id", id_col)


def fit_quality(measured: DataFrame, labels: DataFrame, use: Column | None = None, id_col: str = "doc_id",
                label_col: str = "quality", most: int = TRAINING_ROWS) -> boosted_trees.Trees:
    """Fit on the labelled rows for which ``use`` holds, at most ``most`` of them. Null labels and ids are left out."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    rows = measured.select(F.col(id_col).alias("id"), "statistics", (F.lit(True) if use is None else use).alias("use"))
    chosen = rows.filter("use").join(marks, "id").orderBy(F.xxhash64("id"), "id", "label").limit(most) \
        .select("statistics", "label").toArrow()
    flat = chosen["statistics"].combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) and flat.num_chunks else flat
    table = np.asarray(flat.flatten(), dtype=np.float32).reshape(-1, len(STATISTICS))
    return boosted_trees.fit(table, chosen["label"].to_numpy())


def score_measured(measured: DataFrame, model: boosted_trees.Trees) -> DataFrame:
    """The same rows with ``score``, the probability that a document is good, in place of the statistics."""
    keep = [name for name in measured.columns if name != "statistics"]
    ordered = measured.select(*keep, "statistics")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column(len(keep)).flatten(), dtype=np.float32).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.predict(rows))], [*keep, "score"])

    return ordered.mapInArrow(score, StructType([*measured.select(*keep).schema.fields, StructField("score", DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its score and the prediction at the cut-off.

    A fifth of the documents, by their id's checksum, is held out: their
    labels aren't learned from. Null texts score as empty ones.
    """
    measured = stage(text_statistics(docs), "text-statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(measured, labels, ~held_out)
    return score_measured(measured, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= CUTOFF).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """The documents scored at or above the cut-off, with all their columns. Learns from every labelled one."""
    model = fit_quality(text_statistics(docs), labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            yield batch.filter(pa.array(model.predict(with_statistics(batch, at)) >= cutoff))

    return docs.mapInArrow(good, docs.schema)
