"""First-come, first-served dispatch of unassigned deliveries to available agents.

The i-th oldest eligible delivery goes to the i-th available agent (by id);
the surplus waits. The backlog can be huge while the fleet is small, so the
backlog is first cut to the number of available agents with a top-k (each
task keeps its k oldest rows, one task merges them), and only those rows are
ranked. The ranked step therefore touches at most fleet-size rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealpath.functions.dates import strict_date, strict_timestamp
from mealpath.functions.status import status_key


def eligible_deliveries(deliveries: DataFrame, orders: DataFrame,
                        eligible: Sequence[str] = ("completed",)) -> DataFrame:
    """Unassigned deliveries without an agent whose order status is eligible, with their queue keys."""
    d = deliveries.where((status_key("status") == "unassigned") & F.col("agent_id").isNull())
    o = orders.where(status_key("order_status").isin([e.lower() for e in eligible])).select(
        "order_id", strict_date("order_date").alias("_day"), strict_timestamp("order_time").alias("_time"))
    return d.join(o, "order_id", "inner")


def queue_order() -> list:
    """Oldest first: order date, then order time (unreadable ones last), then delivery id."""
    return [F.col("_day").asc_nulls_last(), F.col("_time").asc_nulls_last(), F.col("delivery_id").asc()]


def dispatch_fifo(deliveries: DataFrame, orders: DataFrame, agents: DataFrame,
                  eligible: Sequence[str] = ("completed",)) -> DataFrame:
    """Pairs (pair_no, delivery_id, order_id, agent_id) of the oldest eligible deliveries and available agents."""
    available = agents.where(status_key("status") == "available").select("agent_id")
    n = available.count()
    if n == 0:
        return deliveries.sparkSession.createDataFrame(
            [], "pair_no BIGINT, delivery_id BIGINT, order_id BIGINT, agent_id BIGINT")
    queue = eligible_deliveries(deliveries, orders, eligible).orderBy(*queue_order()).limit(n)
    ranked_d = queue.select("delivery_id", "order_id", F.row_number().over(Window.orderBy(*queue_order())).alias("pair_no"))
    ranked_a = available.orderBy("agent_id").limit(n).select(
        "agent_id", F.row_number().over(Window.orderBy("agent_id")).alias("pair_no"))
    return ranked_d.join(ranked_a, "pair_no", "inner").select(
        F.col("pair_no").cast("bigint"), "delivery_id", "order_id", "agent_id")


# Pairs are broadcast to the deliveries only up to this many rows.
MAX_BROADCAST_PAIRS = 1_000_000


def apply_dispatch(deliveries: DataFrame, agents: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries with paired rows Assigned to their agent; paired agents on delivery.

    There are at most as many pairs as available agents. Their count is
    checked: under MAX_BROADCAST_PAIRS they are broadcast so the deliveries
    are not shuffled; beyond it the join is left to a shuffle.
    """
    small = pairs.limit(MAX_BROADCAST_PAIRS + 1).count() <= MAX_BROADCAST_PAIRS
    p = pairs.select("delivery_id", F.col("agent_id").alias("_a"))
    p = F.broadcast(p) if small else p
    d = deliveries.join(p, "delivery_id", "left").select(
        "delivery_id", "order_id", F.coalesce("_a", "agent_id").alias("agent_id"),
        F.when(F.col("_a").isNotNull(), F.lit("Assigned")).otherwise(F.col("status")).alias("status"),
        "pickup_time", "delivery_time")
    busy = pairs.select("agent_id", F.lit(True).alias("_busy"))
    busy = F.broadcast(busy) if small else busy
    a = agents.join(busy, "agent_id", "left").withColumn(
        "status", F.when(F.col("_busy"), "on delivery").otherwise(F.col("status"))).select(*agents.columns)
    return d, a
