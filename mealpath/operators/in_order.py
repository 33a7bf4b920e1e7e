"""Replaying changes in order, however many of them concern one key.

Changes carry a unique ``seq``. A block is a range of ``BLOCK`` seq numbers, so
one key has at most ``BLOCK`` changes in it, and no task ever holds more of one
key than that. What happens between blocks passes through one row per key and
block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 13


def latest_before(rows: DataFrame, keys: Sequence[str], values: dict[str, Column], seq: str = "seq") -> DataFrame:
    """Add a column for each of ``values``: the last one that isn't NULL among the key's earlier rows.

    Rows with one ``seq`` don't see each other, as long as no other row has it.
    """
    place = [*keys, "_block"]
    named = rows.withColumns({f"_{name}": value for name, value in values.items()}).withColumn("_block", F.floor(F.col(seq) / BLOCK))
    ends = named.groupBy(*place).agg(*[F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), F.col(seq))).alias(f"_{name}")
                                       for name in values])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*place, *[F.last(f"_{name}", ignorenulls=True).over(earlier).alias(f"_{name}_carried") for name in values])
    within = Window.partitionBy(*place).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    found = named.join(carried, place, "left").withColumns(
        {name: F.coalesce(F.last(f"_{name}", ignorenulls=True).over(within), f"_{name}_carried") for name in values})
    return found.select(*rows.columns, *values)


def merged_changes(rows: DataFrame, keys: Sequence[str], change: Column, nothing: Column,
                   merge: Callable[[Column, Column], Column], seq: str = "seq") -> DataFrame:
    """One ``change`` per key: all of its changes, merged in ``seq`` order.

    ``merge(first, then)`` gives the change that does what both do one after
    the other, and ``nothing`` changes nothing. As it doesn't matter how the
    changes are grouped, each block is merged first, then blocks of blocks,
    until one row per key is left. ``seq`` isn't negative.
    """
    last = rows.agg(F.max(seq)).first()[0] or 0
    found = rows.select(*keys, F.col(seq).alias("_at"), change.alias("change"))
    while True:
        place = [F.floor(F.col("_at") / BLOCK).alias("_at")] if last >= BLOCK else []
        in_turn = F.sort_array(F.collect_list(F.struct("_at", "change")))
        found = found.groupBy(*keys, *place).agg(F.reduce(in_turn, nothing, lambda done, one: merge(done, one["change"])).alias("change"))
        if not place:
            return found
        last //= BLOCK
