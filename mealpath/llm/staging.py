"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mealpath.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back, so that later steps neither repeat the work nor lose it with an executor."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
