"""Typed scans of the raw tables.

Every scan applies the declared schema (no inference), so a changed export
fails loudly instead of silently retyping a column. ``table`` drops re-sent
copies; because copies share their key, one row per key is enough, and the
hash exchange this needs is on a single BIGINT.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mealpath.schemas import COPY_KEYS, PRIMARY_KEYS, RAW_SCHEMAS
from mealpath.sources.sinks import stored_bytes

#: Bytes of the largest stored table for each task. Ids pack so well that even these are some 100,000 rows.
TASK_BYTES = 4_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """The stored rows of one table, typed, optionally projected."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Count exactly repeated rows of a table once.

    Copies share their key, so a distinct over the key and the projected
    columns keeps one row per key. It plans as a hash aggregate on the
    grouping columns, with duplicates already dropped inside each map task.
    """
    if COPY_KEYS.get(name) is None:
        return df
    return df.distinct()


def table(spark: SparkSession, root: str, name: str,
          columns: Iterable[str] | None = None) -> DataFrame:
    """The deduplicated rows of one table.

    With ``columns`` the scan is pruned to them; the copy key is kept while
    deduplicating and dropped afterwards when it was not asked for.
    """
    key = COPY_KEYS.get(name)
    if columns is None:
        return drop_copies(scan_table(spark, root, name), name)
    cols = list(columns)
    need = cols + ([key] if key and key not in cols else [])
    df = drop_copies(scan_table(spark, root, name, need), name)
    return df.select(*cols)


class Tables:
    """Lazy access to the deduplicated tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return table(self.spark, self.root, name, columns)

    def raw(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return scan_table(self.spark, self.root, name, columns)


def task_count(spark: SparkSession, root: str) -> int:
    """How many tasks the tables under ``root`` are dealt over, so that the memory of one doesn't grow with them.

    It is the same for all tables, which lets them be joined without another shuffle.
    """
    largest = max(stored_bytes(spark, table_path(root, name)) for name in RAW_SCHEMAS)
    return max(spark.sparkContext.defaultParallelism, -(-largest // TASK_BYTES))


def table_by(spark: SparkSession, root: str, name: str, by: str,
             columns: Iterable[str] | None = None) -> DataFrame:
    """Deduplicated rows hash-partitioned on ``by``.

    Copies share their key and therefore also ``by``; a distinct after a
    shuffle on ``by`` needs no second exchange, and a later join or aggregate
    on ``by`` reuses the same partitioning instead of shuffling the table
    again.
    """
    key = COPY_KEYS.get(name, PRIMARY_KEYS[name])
    df = scan_table(spark, root, name)
    if columns is not None:
        cols = list(columns)
        df = df.select(*dict.fromkeys(cols + [by, key]))
    out = df.repartition(task_count(spark, root), by).distinct()
    if columns is not None:
        out = out.select(*columns)
    return out
