"""Positions within groups that stay bounded when one group is huge.

A plain ``row_number`` over ``partitionBy(customer)`` sends every order of a
customer to one task; a corporate customer holding a large share of all
orders would then be sorted by a single task. Here the position is split into
three parts that are each computed over bounded windows:

1. orders of the group on earlier dates (a window over per-date counts; one
   row per date),
2. orders of the same date in earlier id blocks (a window over per-block
   counts; one row per block of ``block_size`` ids),
3. the rank within the id block (a window over at most ``block_size`` rows).

Only the last window touches the full rows, and its partitions are small by
construction. The counts are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def ordered_positions(df: DataFrame, group: Sequence[str], date_col: str, id_col: str,
                      out: str = "position", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = 1, 2, ... within ``group`` ordered by (``date_col``, ``id_col``) ascending.

    ``id_col`` must be a non-NULL integer unique within the group.
    """
    group = list(group)
    blk = "_pos_block"
    with_block = df.withColumn(blk, F.floor(F.col(id_col) / F.lit(block_size)))

    per_block = with_block.groupBy(*group, date_col, blk).agg(F.count(F.lit(1)).alias("_n"))
    per_date = per_block.groupBy(*group, date_col).agg(F.sum("_n").alias("_nd"))

    by_date = Window.partitionBy(*group).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    date_offsets = per_date.select(
        *group, date_col, F.coalesce(F.sum("_nd").over(by_date), F.lit(0)).alias("_date_off"))

    by_block = Window.partitionBy(*group, date_col).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = per_block.select(
        *group, date_col, blk, F.coalesce(F.sum("_n").over(by_block), F.lit(0)).alias("_block_off"))

    offsets = block_offsets.join(date_offsets, [*group, date_col], "inner").select(
        *group, date_col, blk, (F.col("_date_off") + F.col("_block_off")).alias("_off"))

    in_block = Window.partitionBy(*group, date_col, blk).orderBy(id_col)
    local = with_block.withColumn("_local", F.row_number().over(in_block))
    joined = local.join(offsets, [*group, date_col, blk], "inner")
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("int")).drop(
        blk, "_local", "_off")
