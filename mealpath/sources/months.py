"""A table kept by month, each month of which can be read and replaced alone.

A month's rows lie in ``rows/month_start=<date>/version=<n>``. Each write adds
new folders and then publishes a list of the version that holds each month. So
readers never see half a write, and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealpath.sources.sinks import matching_paths, publish, published_version, read_published


def month_versions(spark: SparkSession, path: str) -> dict[str, int]:
    """The version that holds each month, by the month's first day."""
    if published_version(spark, path) is None:
        return {}
    return {row.month_start: row.version for row in read_published(spark, path, "months").collect()}


def write_months(df: DataFrame, path: str, months: Iterable[str] | None = None) -> None:
    """Replace the table, or only the given ``months`` (first days, ``yyyy-MM-dd``) if ``df`` holds the rows of these."""
    spark, path = df.sparkSession, path.rstrip("/")
    version = int(published_version(spark, path) or 0) + 1
    # Rebalancing splits a month with very many rows over several files, and gathers small ones.
    rows = df.withColumn("version", F.lit(version)).hint("rebalance", "month_start")
    rows.write.mode("append").partitionBy("month_start", "version").parquet(f"{path}/rows")
    found = matching_paths(spark, f"{path}/rows/month_start=*/version={version}")
    kept = {} if months is None else {month: v for month, v in month_versions(spark, path).items() if month not in set(months)}
    kept |= {place.split("/")[-2].removeprefix("month_start="): version for place in found}
    publish(spark, {"months": spark.createDataFrame(sorted(kept.items()), "month_start STRING, version INT").coalesce(1)}, path, str(version))


def read_months(spark: SparkSession, path: str, schema: StructType, months: Iterable[str] | None = None) -> DataFrame:
    """The table's current rows, or those of some months, whose folders alone are then read."""
    path, versions = path.rstrip("/"), month_versions(spark, path)
    chosen = versions if months is None else [month for month in months if month in versions]
    places = [f"{path}/rows/month_start={month}/version={versions[month]}" for month in chosen]
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*places).select(*schema.names)
