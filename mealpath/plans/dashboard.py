"""One-row operations dashboard for a reporting day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealpath.functions.dates import strict_date
from mealpath.functions.status import is_status, status_key
from mealpath.sources.tables import table

TODAY = "2024-12-31"


def operations_summary(orders: DataFrame, deliveries: DataFrame, agents: DataFrame, today: str) -> DataFrame:
    """Order volume and status counts, dispatch backlog and fleet availability, as three one-row aggregates."""
    s = "order_status"
    o = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.count_if(strict_date("order_date") == F.to_date(F.lit(today))).alias("today"),
                   F.count_if(is_status(s, "Completed")).alias("completed"),
                   F.count_if(is_status(s, "Cancelled")).alias("cancelled"),
                   F.count_if(is_status(s, "Delayed")).alias("delayed"))
    k = status_key("status")
    d = deliveries.agg(F.count_if(k == "unassigned").alias("unassigned"),
                       F.count_if(k.isin("assigned", "out for delivery")).alias("active"))
    a = agents.agg(F.count_if(k == "available").alias("available_agents"))
    return o.crossJoin(d).crossJoin(a).select("total_orders", "today", "completed", "cancelled", "delayed",
                                              "unassigned", "available_agents", "active")


def daily_operations_summary(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Order volume, status counts and dispatch backlog for the reporting day."""
    return operations_summary(table(spark, root, "food_orders", ["order_id", "order_status", "order_date"]),
                              table(spark, root, "deliveries", ["delivery_id", "status"]),
                              table(spark, root, "agents"), today)


DAILY_OPERATIONS_SUMMARY_SQL = """WITH o AS (SELECT DISTINCT order_id, order_date, lower(trim(order_status)) AS s
                           FROM food_orders),
d AS (SELECT DISTINCT delivery_id, lower(trim(status)) AS s FROM deliveries)
SELECT (SELECT count(*) FROM o) AS total_orders,
       (SELECT count(*) FROM o WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(order_date, '%Y-%m-%d') = TIMESTAMP '2024-12-31') AS today,
       (SELECT count(*) FROM o WHERE s = 'completed') AS completed,
       (SELECT count(*) FROM o WHERE s IN ('cancelled', 'canceled')) AS cancelled,
       (SELECT count(*) FROM o WHERE s = 'delayed') AS delayed,
       (SELECT count(*) FROM d WHERE s = 'unassigned') AS unassigned,
       (SELECT count(*) FROM agents WHERE lower(trim(status)) = 'available') AS available_agents,
       (SELECT count(*) FROM d WHERE s IN ('assigned', 'out for delivery')) AS active"""
