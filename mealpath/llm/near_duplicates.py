"""Near-duplicate documents: those whose sets of five-word shingles overlap by three quarters or more.

Candidates come from min-wise hashing with tensored banding. Two small
collections of bands are computed for each document, and every pair of a band
from the first and one from the second is the key of a table. So SIDE * SIDE
tables need the minima of only 2 * SIDE bands. Two documents at the least
similarity share a key but for about one case in ten thousand, more similar
ones but for far fewer. Every link is then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.components import components
from mealpath.llm.staging import stage
from mealpath.llm.texts import Block, blocks, hand_back, hash_windows, hash_words, mix, words

SHINGLE = 5

#: Bytes of text whose sets a task builds at once.
BLOCK = 1 << 19

#: Documents link from this overlap on, in hundredths of their union.
LEAST = 75

#: Bands in each of the two collections, and minima in a band.
SIDE, BAND = 12, 2

#: Rounds in which unconnected documents meet a member of the component they may belong to.
ROUNDS = 2

FACTORS = mix(np.arange(1, 2 * SIDE * BAND + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's begin and end.

    A text with fewer than five words has all of them as its only shingle; one without words has none.
    """
    found = words(block)
    keys, bounds = hash_words(block, found, lower=True), found.bounds
    count = np.diff(bounds)
    whole = hash_windows(keys, SHINGLE)
    number = np.where(count >= SHINGLE, count - SHINGLE + 1, 0)
    owner = np.repeat(np.arange(len(block)), number)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    shingles = whole[bounds[:-1][owner] + step]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        sizes = count[short]
        extra = np.array([hash_windows(keys[bounds[i]:bounds[i + 1]], n)[0] + np.uint64(n) for i, n in zip(short, sizes)], np.uint64)
        owner, shingles = np.concatenate((owner, short)), np.concatenate((shingles, extra))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[fresh], shingles[fresh]
    return shingles, np.searchsorted(owner, np.arange(len(block) + 1))


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text: the size of its set, two sums that identify the set, and the keys of its 2 * SIDE bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK):
                shingles, bounds = shingle_sets(block)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                sums, bands = np.zeros((2, len(block)), np.uint64), np.zeros((len(block), 2 * SIDE), np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    sums[0, full] = np.add.reduceat(mix(shingles), starts)
                    sums[1, full] = np.add.reduceat(mix(shingles ^ FACTORS[0]), starts)
                    for band in range(2 * SIDE):
                        key = np.full(len(full), band, np.uint64)
                        for factor in FACTORS[band * BAND:(band + 1) * BAND]:
                            key = mix(key + np.minimum.reduceat((shingles ^ (shingles >> np.uint64(31))) * factor, starts))
                        bands[full, band] = key
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, 2 * SIDE), pa.int32()), pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.first + len(block)], pa.array(size), *map(pa.array, sums.view(np.int64)), lists],
                    ["id", "n", "x", "y", "bands"])
        hand_back()

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sign, f"id {id_type}, n bigint, x bigint, y bigint, bands array<bigint>")


def table_keys(bands: DataFrame) -> DataFrame:
    """(key, id) for every table in which a document may meet another one.

    A key can only be shared where both of its bands are, so bands that no
    other document has are left out before they are combined.
    """
    single = bands.select("id", F.posexplode("bands").alias("band", "part"))
    common = single.groupBy("part").agg(F.count("*").alias("times")).filter("times > 1").select("part")
    kept = single.join(common, "part").groupBy("id").agg(F.collect_list(F.struct("band", "part")).alias("parts"))
    first, second = (F.filter("parts", lambda p, low=low: (p["band"] >= low) & (p["band"] < low + SIDE)) for low in (0, SIDE))
    return kept.select("id", F.explode(first).alias("one"), second.alias("others")) \
        .select("id", "one", F.explode("others").alias("other")) \
        .select(F.xxhash64("one.part", "other.part").alias("key"), "id")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= LEAST * (len(one) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
        hand_back()

    named = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    return named.mapInArrow(compare, pairs.select("a", "b").schema)


def full_sets(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The full sets of the chosen documents, as bytes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK):
                shingles, bounds = shingle_sets(block)
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(8 * bounds), pa.py_buffer(shingles)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.first:block.first + len(block)], column.cast(pa.binary())], ["id", "set"])
        hand_back()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id", "left_semi")
    return rows.mapInArrow(collect, f"id {docs.schema[id_col].dataType.simpleString()}, set binary")


def unsettled(keys: DataFrame, labels: DataFrame) -> DataFrame:
    """The tables' keys whose documents lie in several components, with the least component and its least member there."""
    labelled = keys.join(labels, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("label"))
    mixed = labelled.groupBy("key").agg(F.min(F.struct("label", "id")).alias("low"), F.max("label").alias("high"))
    return stage(labelled.join(mixed.filter("low.label < high"), "key"), "open-keys")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(id, label, n, left, shingle) for the rarest of each set's n shingles, a little over a quarter of them.

    Two sets that overlap enough can't differ in all of these. As all sets are
    in one order, from rare to frequent, two can share no more than what is
    ``left`` from their first common shingle on. Passages that very many
    documents share are frequent, and bring none of them together.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch[i:i + 500]
                found = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column(1)]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(2).take(owner), pa.array(np.concatenate(found))],
                                                 ["id", "label", "shingle"])
        hand_back()

    kind = sets.schema["id"].dataType.simpleString()
    single = sets.select("id", "set", "label").mapInArrow(unpack, f"id {kind}, label {kind}, shingle bigint")
    times = single.groupBy("shingle").agg(F.count("*").alias("times"), F.min("label").alias("low"), F.max("label").alias("high"))
    number = F.size("found") - F.ceil(F.size("found") * LEAST / 100).cast("int") + 1
    ranked = single.join(times, "shingle").groupBy("id", "label") \
        .agg(F.sort_array(F.collect_list(F.struct("times", "shingle", (F.col("low") < F.col("high")).alias("mixed")))).alias("found"))
    return ranked.select("id", "label", F.size("found").alias("n"), F.posexplode(F.slice("found", F.lit(1), number)).alias("place", "one")) \
        .filter("one.mixed").select("id", "label", "n", (F.col("n") - F.col("place")).alias("left"), "one.shingle")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_shingles``, ``component_id`` and whether the row is ``kept``, as the least id of its component.

    Documents are in one component if links lead from one to the other. Equal
    sets are one vertex, so copies cost nothing further. Texts without words
    link with nothing. Rows that share an id are one document. A row without
    an id has the component of its equals, if they have ids.
    """
    signed = stage(signatures(docs, id_col, text_col), "signatures")
    classes = signed.filter("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("first"))
    chosen = signed.join(classes, ["n", "x", "y"]).filter("id = first").select("id", "bands").dropDuplicates(["id"])
    keys = stage(table_keys(chosen), "table-keys")
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("times")).filter("times > 1")
    keys = stage(keys.join(hubs, "key").select("key", "id", "hub"), "shared-keys")

    # First, each document meets the one that leads most of its tables. In a group of copies that settles many.
    met = keys.filter("id > hub").groupBy("id", "hub").agg(F.count("*").alias("times"))
    best = met.groupBy("id").agg(F.max(F.struct("times", -F.col("hub"))).alias("best"))
    tried = stage(best.select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")), "candidates")
    sets = stage(full_sets(docs, keys.select("id").distinct(), id_col, text_col).dropDuplicates(["id"]), "shingle-sets")
    labels = components(confirmed(tried, sets))

    # Then, in each table, documents outside its least component meet one member of that component.
    for _ in range(ROUNDS):
        open_keys = unsettled(keys, labels)
        pairs = open_keys.filter("label > low.label").select(F.col("id").alias("a"), F.col("low.id").alias("b")).distinct()
        pairs = stage(pairs.join(tried, ["a", "b"], "left_anti"), "candidates")
        labels, tried = components(confirmed(pairs, sets).union(labels)), tried.union(pairs)

    # Last, those that still share a table without being connected are compared wherever they share a rare shingle.
    labelled = unsettled(keys, labels).select("id", "label").distinct()
    rare = stage(rare_shingles(sets.join(labelled, "id")), "rare-shingles")
    one, other = (rare.toDF(*[f"{name}_{side}" for name in ("id", "label", "n", "left")], "shingle") for side in "ab")
    enough = F.least("left_a", "left_b") * (100 + LEAST) >= (F.col("n_a") + F.col("n_b")) * LEAST
    rest = one.join(other, "shingle").filter(enough & F.expr("id_a > id_b and label_a <> label_b")) \
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    more = confirmed(stage(rest.join(tried, ["a", "b"], "left_anti"), "candidates"), sets)
    labels = components(more.union(labels))
    return signed.join(classes, ["n", "x", "y"], "left").join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "first", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
