"""The analysts' order table: what is known about each dated order, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.functions.dates import strict_date, week_start
from mealpath.functions.delivery import delivery_minutes
from mealpath.operators.delivery import last_delivery


def order_facts(orders: DataFrame, lines: DataFrame, deliveries: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per order with a real ``yyyy-MM-dd`` date.

    Lines, deliveries and feedback are reduced to one row per order before
    they meet it, so that they never multiply each other.
    """
    basket = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
                                           F.sum(F.col("quantity") * F.col("price")).cast("decimal(28,2)").alias("goods_value"))
    trip = last_delivery(deliveries.select("delivery_id", "order_id", "pickup_time", "delivery_time")).select(
        "order_id", delivery_minutes().alias("delivery_minutes"))
    rated = feedback.groupBy("order_id").agg(F.count(F.lit(1)).alias("feedback_count"), F.avg("rating").alias("avg_rating"))
    dated = orders.withColumn("order_date", strict_date("order_date")).where(F.col("order_date").isNotNull())
    zero = F.lit(0).cast("bigint")
    return (dated.join(basket, "order_id", "left").join(trip, "order_id", "left").join(rated, "order_id", "left").select(
        "order_id", "customer_id", "order_status", "order_date", week_start("order_date").alias("week_start"),
        F.trunc("order_date", "month").alias("month_start"), "total_price", F.coalesce("line_count", zero).alias("line_count"),
        F.coalesce("units", zero).alias("units"), F.coalesce("goods_value", zero.cast("decimal(28,2)")).alias("goods_value"),
        "delivery_minutes", F.coalesce("feedback_count", zero).alias("feedback_count"), "avg_rating"))
