"""The job that builds the analysts' order table, whole or for some months."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealpath.operators import order_facts as ops
from mealpath.session import run_dir
from mealpath.sources.months import read_months, write_months
from mealpath.sources.tables import table_by


def build_order_facts(spark: SparkSession, root: str, out: str | None = None, months: Sequence[str] | None = None) -> DataFrame:
    """Write every dated order with its periods, basket, delivery time and feedback, by month; return the table.

    With ``months`` (first days, ``yyyy-MM-dd``), only these months are built
    anew. A later run with the same ``out`` replaces what it builds.
    """
    out = out or run_dir(spark, "build_order_facts")
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id", "customer_id", "order_status", "order_date", "total_price"])
    if months is not None:  # the dates are text as stored, so this reaches the scan
        orders = orders.where(reduce(lambda a, b: a | b, [F.col("order_date").startswith(month[:8]) for month in months], F.lit(False)))
    facts = ops.order_facts(
        orders, table_by(spark, root, "order_lines", "order_id", ["order_item_id", "order_id", "quantity", "price"]),
        table_by(spark, root, "deliveries", "order_id", ["delivery_id", "order_id", "pickup_time", "delivery_time"]),
        table_by(spark, root, "feedback", "order_id", ["feedback_id", "order_id", "rating"]))
    write_months(facts, out, months)
    return read_months(spark, out, facts.schema)


BUILD_ORDER_FACTS_SQL = """WITH o AS (SELECT DISTINCT * FROM food_orders),
dated AS (SELECT * EXCLUDE (order_date), CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date FROM o
          WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL),
l AS (SELECT order_id, count(*) AS line_count, sum(quantity) AS units, sum(quantity * price) AS goods_value
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
d AS (SELECT order_id, epoch_us(delivery_time - pickup_time) / 60000000.0 AS delivery_minutes FROM deliveries
      WHERE delivery_id IN (SELECT max(delivery_id) FROM deliveries GROUP BY order_id)),
f AS (SELECT order_id, count(*) AS feedback_count, avg(rating) AS avg_rating FROM (SELECT DISTINCT * FROM feedback) GROUP BY 1)
SELECT order_id, customer_id, order_status, order_date, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start, total_price, coalesce(line_count, 0) AS line_count,
       CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(goods_value, 0) AS DECIMAL(28,2)) AS goods_value,
       delivery_minutes, coalesce(feedback_count, 0) AS feedback_count, avg_rating
FROM dated LEFT JOIN l USING (order_id) LEFT JOIN (SELECT DISTINCT * FROM d) d USING (order_id) LEFT JOIN f USING (order_id)"""
