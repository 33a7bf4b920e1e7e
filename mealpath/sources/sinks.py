"""Writers: table snapshots, versioned multi-table publishing, text reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv", "json")

#: Text goes to CSV and comes back as it is, with its outer spaces, quotes and line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one dataset, replacing whatever was there."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; choose one of {FORMATS}")
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.save(path)


def read_back(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.options(**CSV_OPTIONS)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Snapshot every table under its own name; returns (table_name, row_count) of what was written."""
    counts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_table(df, path, fmt)
        schema = df.schema if fmt != "parquet" else None
        counts.append(read_back(spark, path, fmt, schema).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match, on whatever file system holds them. Only their absence gives none; other errors are raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or of all files in a folder; 0 if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(place).getLength() if files.exists(place) else 0


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str) -> dict[str, str]:
    """Write every table under ``root/v=<version>/`` and then a marker in that folder.

    Readers take the newest version that has its marker, so they see all of
    the tables of a version or none of them, and a writer that stops halfway
    leaves the version before in force. Paths being read are never
    overwritten because every version has its own folder.
    """
    base = f"{root.rstrip('/')}/v={version}"
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{base}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode("overwrite").json(f"{base}/published")
    return paths


def published_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest complete version, or the newest numbered below ``before``; None if there is none."""
    marks = matching_paths(spark, f"{root.rstrip('/')}/v=*/published/_SUCCESS")
    versions = [mark.split("/")[-3].removeprefix("v=") for mark in marks]
    return max((v for v in versions if before is None or int(v) < before), key=int, default=None)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}/{name}")
