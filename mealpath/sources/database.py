"""Relational tables read over JDBC into partitioned frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of a numeric column, pushed to the database as one aggregate query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
                  properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Load ``table`` through JDBC, split into ``num_partitions`` range reads on ``partition_column``.

    Without bounds they are read from the database first. Each partition is
    one ranged query, so executors read in parallel and no single connection
    carries the whole table.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=props).where(F.lit(False))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)
