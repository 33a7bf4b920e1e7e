"""Jobs of the operations team: an audit of the order book, and the fleet's load by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators import oversight as ops
from mealpath.sources.tables import table, table_by


def audit_orders(spark: SparkSession, root: str) -> DataFrame:
    """List every order that doesn't agree with its lines, its bill or its delivery."""
    return ops.audit_orders(
        table_by(spark, root, "food_orders", "order_id", ["order_id", "total_price", "order_status", "assigned_agent_id"]),
        table_by(spark, root, "order_lines", "order_id", ["order_item_id", "order_id", "quantity", "price"]),
        table_by(spark, root, "deliveries", "order_id"))


AUDIT_ORDERS_SQL = """WITH o AS (SELECT DISTINCT order_id, total_price, assigned_agent_id,
             replace(lower(trim(coalesce(order_status, ''))), 'canceled', 'cancelled') AS s FROM food_orders),
b AS (SELECT order_id, t + round_even(t * 0.02, 2) + round_even(t * 0.10, 2) + 5 AS bill
      FROM (SELECT order_id, sum(quantity * price) AS t FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)),
a AS (SELECT DISTINCT * REPLACE (replace(lower(trim(coalesce(status, ''))), 'canceled', 'cancelled') AS status) FROM deliveries),
d AS (SELECT * FROM a WHERE delivery_id IN (SELECT max(delivery_id) FROM a GROUP BY order_id)),
j AS (SELECT o.*, bill, b.order_id AS has_lines, d.* EXCLUDE (order_id), d.status LIKE 'delivered %' AS delivered
      FROM o LEFT JOIN b USING (order_id) LEFT JOIN d USING (order_id))
SELECT order_id, 'no_lines' AS finding, CAST(NULL AS DECIMAL(28,2)) AS difference FROM j WHERE has_lines IS NULL
UNION ALL SELECT order_id, 'total_differs', CAST(total_price - bill AS DECIMAL(28,2)) FROM j
          WHERE has_lines IS NOT NULL AND CAST(bill AS DECIMAL(28,2)) IS DISTINCT FROM total_price
UNION ALL SELECT order_id, 'no_delivery', NULL FROM j WHERE delivery_id IS NULL
UNION ALL SELECT order_id, 'status_differs', NULL FROM j WHERE (s = 'completed') <> delivered OR (s = 'cancelled') <> (status = 'cancelled')
UNION ALL SELECT order_id, 'agent_differs', NULL FROM j WHERE assigned_agent_id <> agent_id
UNION ALL SELECT order_id, 'time_reversed', NULL FROM j WHERE delivery_time < pickup_time
UNION ALL SELECT order_id, 'extra_delivery', NULL FROM j WHERE EXISTS
          (SELECT 1 FROM a WHERE a.order_id = j.order_id AND a.delivery_id <> j.delivery_id AND a.status <> 'cancelled')"""


def fleet_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Show for every hour how many trips and agents were on the road, and the peak."""
    return ops.fleet_load_by_hour(table(spark, root, "deliveries", ["delivery_id", "agent_id", "pickup_time", "delivery_time"]))


FLEET_LOAD_BY_HOUR_SQL = """WITH t AS (SELECT DISTINCT * FROM deliveries WHERE delivery_time > pickup_time),
p AS (SELECT hour, agent_id, greatest(pickup_time, hour) AS a, least(delivery_time, hour + INTERVAL 1 HOUR) AS b
      FROM (SELECT *, unnest(generate_series(date_trunc('hour', pickup_time), delivery_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM t)),
m AS (SELECT x.hour, x.a, count(*) AS n FROM (SELECT DISTINCT hour, a FROM p) x JOIN p ON p.hour = x.hour AND p.a <= x.a AND p.b > x.a GROUP BY 1, 2)
SELECT hour, count(*) AS trips, count(DISTINCT agent_id) AS agents, any_value(peak) AS peak, sum(epoch_us(b) - epoch_us(a)) / 60e6 AS road_minutes
FROM p JOIN (SELECT hour, max(n) AS peak FROM m GROUP BY 1) USING (hour) GROUP BY 1"""
