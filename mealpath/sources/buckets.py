"""Tables stored in buckets of one key, so that joins and groupings on it need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mealpath.session import run_dir


def write_buckets(spark: SparkSession, tables: dict[str, DataFrame], by: str, buckets: int | None = None, out: str | None = None) -> dict[str, str]:
    """Write every table in the same number of buckets of ``by``; returns the names under which the catalog has them.

    ``buckets`` is the session's number of shuffle partitions if not given.
    Tables can be joined bucket by bucket only if they have equally many. Each
    call writes new tables, so readers of earlier ones aren't disturbed.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out, run = (out or run_dir(spark, "buckets")).rstrip("/"), uuid.uuid4().hex
    names = {}
    for name, df in tables.items():
        names[name] = f"{name}_{run}"
        # Rows are dealt out as the buckets are, so that every bucket is one file.
        (df.repartition(n, by).write.bucketBy(n, by).sortBy(by).option("path", f"{out}/{name}_{run}").format("parquet").saveAsTable(names[name]))
    return names
