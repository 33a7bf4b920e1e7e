"""What promotions bring in: who claimed them, which orders followed, and what these were given off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _by_day(promotions: DataFrame) -> DataFrame:
    """One row for each day on which a promotion is valid, so that a date finds its promotions by equality."""
    return promotions.withColumn("day", F.explode(F.sequence("valid_from", "valid_until")))


def accepted_claims(promotions: DataFrame, requests: DataFrame) -> DataFrame:
    """Each user's earliest request for a promotion, of those made on a day when it was valid."""
    valid = _by_day(promotions).select("promotion_id", "day")
    asked = requests.where("user_id IS NOT NULL").withColumn("day", F.to_date("event_time"))
    return asked.join(valid, ["promotion_id", "day"]).groupBy("promotion_id", "user_id").agg(F.min("event_time").alias("claimed_at"))


def promotion_report(promotions: DataFrame, requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Claims, qualifying orders, their value and their discount for every promotion.

    A claim covers its user's orders from that moment to the end of the
    promotion's last day, if they come to ``least_total``; with ``first_only``
    just the first of them. ``orders`` has a parsed ``order_time``.

    An order is paired with the promotions of its day before it is shuffled.
    So a customer with very many orders is spread over all promotions, and
    each part is summed up where it lands.
    """
    terms = _by_day(promotions).select("promotion_id", "day", "discount_type", "discount_amount", "least_total", "first_only")
    placed = (orders.where("customer_id IS NOT NULL AND order_time IS NOT NULL").withColumn("day", F.to_date("order_time")).join(terms, "day")
              .where("least_total IS NULL OR total_price >= least_total"))
    off = F.when(F.col("discount_type") == "percentage", F.bround(F.col("total_price") * F.col("discount_amount") / 100, 2)) \
        .otherwise(F.col("discount_amount")).cast("decimal(18,2)")
    claims = accepted_claims(promotions, requests)
    covered = placed.select("promotion_id", F.col("customer_id").alias("user_id"), "order_time", "order_id", "total_price", off.alias("off"), "first_only") \
        .join(claims, ["promotion_id", "user_id"]).where(F.col("order_time") >= F.col("claimed_at"))
    by_user = covered.groupBy("promotion_id", "user_id", "first_only").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("value"), F.sum("off").alias("off"),
        F.min(F.struct("order_time", "order_id", "total_price", "off")).alias("first"))
    sums = by_user.groupBy("promotion_id").agg(
        F.sum(F.when(F.col("first_only"), 1).otherwise(F.col("n"))).alias("orders"),
        F.sum(F.when(F.col("first_only"), F.col("first.total_price")).otherwise(F.col("value"))).alias("order_value"),
        F.sum(F.when(F.col("first_only"), F.col("first.off")).otherwise(F.col("off"))).alias("discount"))
    claimed = claims.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("claims"))
    return promotions.join(claimed, "promotion_id", "left").join(sums, "promotion_id", "left").select(
        "title", "valid_from", *(F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in
                                 (("claims", "bigint"), ("orders", "bigint"), ("order_value", "decimal(28,2)"), ("discount", "decimal(28,2)"))))
