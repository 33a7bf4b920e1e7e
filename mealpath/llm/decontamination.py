"""Benchmark items that occur in documents, exactly or with a few edits.

An item may differ from a passage by a budget of edits. Cut into one piece
more than the budget, at least one piece must survive unchanged, so only
places where some piece occurs exactly are compared in full. An
Aho-Corasick automaton finds the pieces of all items in one pass over a text;
Myers' bit-parallel algorithm then gives the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mealpath.llm.texts import LOWER, blocks

#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 12

#: Items are sent to the tasks in groups of at most so many bytes, so that a larger benchmark takes more passes, not more memory.
GROUP_BYTES = 1 << 22


def myers(item: str, masks: dict[str, int], text: str, most: int) -> tuple[int, int]:
    """The least edit distance of the item to any part of the text, and where that part ends; ``most + 1`` if above ``most``."""
    size = len(item)
    high, full = 1 << (size - 1), (1 << size) - 1
    up, down, distance, best, end = full, 0, size, min(size, most + 1), 0
    for at, letter in enumerate(text):
        equal = masks.get(letter, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(across | up) & full, up & across
        if right & high:
            distance += 1
        elif left & high:
            distance -= 1
        if distance < best:
            best, end = distance, at + 1
            if not best:
                break
        right, left = right << 1 & full, left << 1 & full
        equal |= down
        up, down = left | ~(equal | right) & full, right & equal
    return best, end


class Matcher:
    """Looks for a group of items, given as (id, text). A to Z count as lower-case, all else as it is."""

    def __init__(self, items: list[tuple[object, bytes]], bytes_per_edit: int = BYTES_PER_EDIT):
        self.items = [(key, lowered(text)) for key, text in items]
        self.budgets = [len(text) // bytes_per_edit for _, text in self.items]
        self.places: dict[str, list[tuple[int, int]]] = {}
        for k, ((_, text), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                self.places.setdefault(text[a:b], []).append((k, a))

    def ready(self) -> Matcher:
        self.pieces = ahocorasick.Automaton()
        for piece, places in self.places.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()
        self.masks = []
        for _, text in self.items:
            masks: dict[str, int] = {}
            for i, letter in enumerate(text):
                masks[letter] = masks.get(letter, 0) | 1 << i
            self.masks.append(masks)
        return self

    def find(self, text: bytes) -> list[tuple[object, int]]:
        """The items in a text, each with its least distance."""
        if not self.places:
            return []
        text, found, tried = lowered(text), {}, {}
        for end, (size, places) in self.pieces.iter(text):
            for k, offset in places:
                budget, start = self.budgets[k], end + 1 - size - offset
                if found.get(k) == 0 or tried.get(k) == start:
                    continue
                tried[k] = start
                item = self.items[k][1]
                distance, _ = myers(item, self.masks[k], text[max(0, start - budget):start + len(item) + budget], budget)
                if distance <= budget:
                    found[k] = min(distance, found.get(k, distance))
        return [(self.items[k][0], distance) for k, distance in found.items()]


def lowered(text: bytes) -> str:
    """One character per byte, as both algorithms work on strings."""
    return text.translate(LOWER.tobytes()).decode("latin-1")


def matchers(items: DataFrame, id_col: str, text_col: str) -> Iterator[Matcher]:
    """The items in groups of bounded size. Null and empty ones, which would match anywhere, are left out."""
    group, size = [], 0
    for key, text in items.select(id_col, text_col).toLocalIterator():
        if text:
            group.append((key, text.encode()))
            size += len(group[-1][1])
        if size >= GROUP_BYTES:
            yield Matcher(group)
            group, size = [], 0
    yield Matcher(group)


def benchmark_matches(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Each pair of a document and a benchmark item that it contains, with the number of edits between them.

    Whole texts are searched. Null and empty texts match nothing. A repeated
    document or item gives repeated pairs.
    """
    spark = docs.sparkSession
    doc_type, item_type = (df.schema[c].dataType for df, c in ((docs, doc_id), (items, item_id)))
    item_arrow = to_arrow_type(item_type)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text_col).alias("text"))
    out = None
    for matcher in matchers(items, item_id, text_col):
        shared = spark.sparkContext.broadcast(matcher)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ready = shared.value.ready()
            for batch in batches:
                pairs = [(block.first + i, key, distance) for block in blocks(batch.column(1))
                         for i in range(len(block)) for key, distance in ready.find(block.text(i))]
                ids = batch.column(0).take(pa.array([p[0] for p in pairs], pa.int64()))
                columns = [ids, pa.array([p[1] for p in pairs], item_arrow), pa.array([p[2] for p in pairs], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "edits"])

        part = rows.mapInArrow(search, f"id {doc_type.simpleString()}, item {item_type.simpleString()}, edits int")
        out = part if out is None else out.unionByName(part)
    return out.toDF(doc_id, item_id, "edits")


def drop_contaminated(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for matcher in matchers(items, item_id, text_col):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ready = shared.value.ready()
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col))
                keep = [not ready.find(block.text(i)) for block in blocks(texts) for i in range(len(block))]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
