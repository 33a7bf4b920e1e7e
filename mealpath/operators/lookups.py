"""Keyed lookups and light cleaning shared by reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealpath.functions.dates import strict_date


def lookup_rows(table: DataFrame, keys: DataFrame, on: str | Sequence[str], where: Column | None = None) -> DataFrame:
    """Rows of ``table`` whose key appears in ``keys`` (a semi join), optionally filtered.

    Answers many single-key lookups at once: users by id or email, orders by
    id, an agent's notifications, and so on.
    """
    out = table.join(keys, list(on) if not isinstance(on, str) else on, "left_semi")
    return out.where(where) if where is not None else out


def clean_dates(df: DataFrame, column: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, parse ``column`` strictly as yyyy-MM-dd and drop rows that do not parse."""
    out = df.withColumnsRenamed(renames) if renames else df
    return out.withColumn(column, strict_date(column)).where(F.col(column).isNotNull())
