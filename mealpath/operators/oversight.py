"""Checks of the order book against its parts, and the load on the delivery fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealpath.functions.status import DELIVERED, status_key
from mealpath.operators.menu import customer_bill

HOUR, SECOND = 3_600_000_000, 1_000_000


def _status(c: str) -> Column:
    key = F.coalesce(status_key(c), F.lit(""))
    return F.when(key == "canceled", "cancelled").otherwise(key)


def audit_orders(orders: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order and finding: where it doesn't agree with its lines, its bill or its latest delivery.

    A missing total differs from any bill, by an unknown amount.
    """
    bill = customer_bill(lines, "order_id").select("order_id", "total", F.lit(True).alias("_lines"))
    rows = deliveries.withColumn("_open", (_status("status") != "cancelled").cast("int"))
    trips = rows.groupBy("order_id").agg(
        F.max_by(F.struct("agent_id", _status("status").alias("status"), "pickup_time", "delivery_time", "_open"), "delivery_id").alias("d"),
        F.sum("_open").alias("_all_open"))
    done, cancelled = _status("order_status") == "completed", _status("order_status") == "cancelled"
    delivered, called_off = F.col("d.status").isin(*DELIVERED), F.col("d.status") == "cancelled"
    has_lines, has_delivery = F.col("_lines").isNotNull(), F.col("d").isNotNull()
    findings = {
        "no_lines": ~has_lines,
        "total_differs": has_lines & ~F.col("total_price").eqNullSafe(F.col("total")),
        "no_delivery": ~has_delivery,
        "status_differs": has_delivery & ((done != delivered) | (cancelled != called_off)),
        "agent_differs": F.col("assigned_agent_id") != F.col("d.agent_id"),
        "time_reversed": F.col("d.delivery_time") < F.col("d.pickup_time"),
        "extra_delivery": F.col("_all_open") > F.col("d._open"),
    }
    held = F.filter(F.array(*[F.when(holds, F.lit(name)) for name, holds in findings.items()]), lambda name: name.isNotNull())
    found = orders.join(bill, "order_id", "left").join(trips, "order_id", "left").select(
        "order_id", F.explode(held).alias("finding"), (F.col("total_price") - F.col("total")).cast("decimal(28,2)").alias("_gap"))
    return found.select("order_id", "finding", F.when(F.col("finding") == "total_differs", F.col("_gap")).alias("difference"))


def fleet_load_by_hour(deliveries: DataFrame) -> DataFrame:
    """Per clock hour with a trip on the road: trips, agents, the most trips at one moment, and minutes on the road.

    A trip counts from its pickup up to, but not including, its delivery. All
    data share the same hours, so an hour's moments are never ordered in one
    task: changes are added up per moment, then ordered within each second,
    and only the hour's seconds are ordered as a whole.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    trips = deliveries.where("delivery_time > pickup_time").select(
        "agent_id", F.timestamp_diff("MICROSECOND", epoch, "pickup_time").alias("start"),
        F.timestamp_diff("MICROSECOND", epoch, "delivery_time").alias("end"))
    pieces = (trips.withColumn("hour", F.explode(F.expr(f"sequence(start div {HOUR}, (end - 1) div {HOUR})")))
              .select("hour", "agent_id", F.greatest("start", F.col("hour") * HOUR).alias("start"),
                      F.least("end", (F.col("hour") + 1) * HOUR).alias("end")))
    totals = pieces.groupBy("hour").agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("agent_id").alias("agents"),
                                        (F.sum(F.col("end") - F.col("start")) / F.lit(60e6)).alias("road_minutes"))
    changes = (pieces.select("hour", F.explode(F.create_map(F.col("start"), F.lit(1), F.col("end"), F.lit(-1))).alias("at", "change"))
               .groupBy("hour", "at").agg(F.sum("change").alias("change")).withColumn("second", F.expr(f"at div {SECOND}")))
    within = Window.partitionBy("hour", "second").orderBy("at")
    seconds = (changes.withColumn("running", F.sum("change").over(within)).groupBy("hour", "second")
               .agg(F.sum("change").alias("change"), F.max("running").alias("high")))
    earlier = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (seconds.withColumn("high", F.col("high") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
             .groupBy("hour").agg(F.max("high").alias("peak")))
    return totals.join(peaks, "hour").select(F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour"),
                                             "trips", "agents", "peak", "road_minutes")
