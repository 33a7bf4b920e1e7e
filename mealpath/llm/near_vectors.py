"""Links between embeddings whose cosine is 0.95 or more.

Each vector is turned by random rotations, and the signs of the result are its
binary code. Bits of the codes are the keys of hash tables; only vectors that
share a key are compared. There the code, with the correction factor stored
beside it, gives an unbiased estimate of the inner product and a bound for its
error. A pair is computed exactly unless the bound rules it out.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.components import components
from mealpath.llm.staging import stage

LEAST = 0.95

#: Bits of a code, at least, and the width of the bound in standard errors.
BITS, WIDTH = 256, 4.0

#: Vectors that share a table's key by chance, about.
BUCKET = 200

#: Larger buckets are cut into parts of so many vectors, and every two parts are compared by a task of their own.
PART = 2048

#: The chance that two vectors at the least cosine share no key.
MISS = 1e-4


def rotated(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Coordinates under as many random rotations as it takes for so many bits. The same for every task."""
    size = vectors.shape[1]
    draw = np.random.default_rng(size)
    turns = [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(ceil(bits / size))]
    return vectors @ np.concatenate(turns, axis=1)


def table_plan(rows: int) -> tuple[int, int]:
    """Bits in a key and number of tables: longer keys for more vectors, and as many tables as make up for it."""
    width = max(4, ceil(log(max(rows / BUCKET, 1), 2)))
    same = (1 - np.arccos(LEAST) / np.pi) ** width
    return width, ceil(log(MISS) / log(1 - same))


def table_keys(vectors: DataFrame, width: int, tables: int) -> DataFrame:
    """For each vector its key in every table. ``vectors`` has columns id, vector and copies."""
    bits = max(BITS, width * tables)

    def key(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = np.asarray(lists.value_lengths())
            keys = np.zeros((len(lists), tables), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                table = np.asarray(lists.take(pa.array(rows)).flatten(), np.float64).reshape(-1, size)
                signs = (rotated(table, bits) > 0)[:, :width * tables].reshape(len(rows), tables, width)
                keys[rows] = signs @ (1 << np.arange(width))
            column = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables), pa.int32()), pa.array(keys.ravel()))
            yield batch.append_column("keys", column)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(key, f"{fields}, keys array<bigint>")


def link_part(rows: pa.Table) -> pa.Table:
    """Compare the vectors of one part, or of two parts with each other.

    Gives for each vector its number of links here that no earlier table has
    found, weighted by copies, and one link towards the least vector that it
    is connected to here.
    """
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    own, table = rows["own"].to_numpy(), int(rows["table"][0].as_py())
    keys = np.asarray(rows["keys"].combine_chunks().flatten()).reshape(len(ids), -1)[:, :table]
    vectors = np.asarray(rows["vector"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = rotated(vectors, BITS).astype(np.float32)
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    codes = np.where(turned > 0, 1, -1).astype(np.float32) / np.sqrt(turned.shape[1])
    factor = (codes * turned).sum(axis=1)
    margin = WIDTH * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / np.sqrt(max(turned.shape[1] - 1, 1))

    halves = np.unique(own)
    left = np.flatnonzero(own == halves[0])
    right = left if len(halves) == 1 else np.flatnonzero(own == halves[1])
    count, pairs = np.zeros(len(ids), np.int64), []
    for first in range(0, len(left), 256):
        some = left[first:first + 256]
        likely = codes[some] @ turned[right].T / factor[some, None] + margin[some, None] >= LEAST
        a, b = np.nonzero(likely)
        a, b = some[a], right[b]
        if len(halves) == 1:
            a, b = a[a < b], b[a < b]
        for cut in range(0, len(a), 1 << 16):
            x, y = a[cut:cut + (1 << 16)], b[cut:cut + (1 << 16)]
            near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= LEAST
            x, y = x[near], y[near]
            fresh = ~(keys[x] == keys[y]).any(axis=1)
            x, y = x[fresh], y[fresh]
            np.add.at(count, x, copies[y])
            np.add.at(count, y, copies[x])
            pairs.append(np.stack([x, y]).astype(np.int32))
    x, y = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int32)
    label = np.argsort(np.argsort(ids))  # labels are places in the order of ids
    while True:
        low = np.minimum(label[x], label[y])
        after = label.copy()
        np.minimum.at(after, x, low)
        np.minimum.at(after, y, low)
        if (after == label).all():
            break
        label = after
    found = np.flatnonzero(count)
    return pa.table({"id": ids[found], "n": count[found], "to": np.sort(ids)[label[found]]})


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: ``n_links`` to other vectors, ``component_id`` (the least id reachable by links) and whether it is that one.

    Vectors that are null, empty or all zero, or hold null or non-finite
    components, link with nothing; so do vectors of different lengths. Equal
    vectors are compared once and count each other.
    """
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda v: v != 0), F.lit(False))
    named = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    distinct = named.filter(usable & F.col("id").isNotNull()).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stage(distinct.select("id", "vector", "copies"), "vectors")
    width, tables = table_plan(distinct.count())
    keyed = table_keys(distinct, width, tables).select("*", F.posexplode("keys").alias("table", "key")) \
        .withColumn("size", F.size("vector"))
    place = ["table", "key", "size"]
    buckets = keyed.groupBy(place).agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / PART).cast("int")
    cut = keyed.join(buckets, place).withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    found = stage(cut.groupBy(*place, "low", "high").applyInArrow(link_part, "id bigint, n bigint, to bigint"), "vector-links")
    labels = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    totals = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = distinct.join(totals, "id", "left").join(labels, "id", "left") \
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = named.withColumn("vector", F.when(usable & F.col("id").isNotNull(), F.col("vector"))).join(known, "vector", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
