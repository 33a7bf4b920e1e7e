"""Order messages for an outbox table, one per confirmation, dispatch, delivery or cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event names that produce a message and the message kind they produce.
KINDS = {"order_confirmed": "confirmed", "out_for_delivery": "out_for_delivery",
         "Delivered": "delivered", "cancelled": "cancelled"}


def item_summaries(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Per order, its lines as ``2 x Name @ 120.00`` joined by ``; `` in line order."""
    named = lines.join(menu_items.select("item_id", "name"), "item_id", "left")
    per = named.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
        "order_item_id", "quantity", F.coalesce("name", F.lit("item")).alias("name"),
        F.col("price").cast("string").alias("price")))).alias("_l"))
    text = F.array_join(F.transform("_l", lambda x: F.format_string("%d x %s @ %s", x["quantity"], x["name"],
                                                                    x["price"])), "; ")
    return per.select("order_id", text.alias("items"))


def order_messages(events: DataFrame, orders: DataFrame, lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    pairs = []
    for k, v in KINDS.items():
        pairs += [F.lit(k), F.lit(v)]
    kind = F.try_element_at(F.create_map(*pairs), F.col("event"))
    ev = events.withColumn("kind", kind).where(F.col("kind").isNotNull())
    lines = lines.join(ev.select("order_id"), "order_id", "left_semi")  # items are listed only for orders that get a message
    j = (ev.join(orders.select("order_id", "total_price"), "order_id", "inner")
         .join(item_summaries(lines, menu_items), "order_id", "left"))
    items = F.coalesce(F.col("items"), F.lit("no items"))
    total = F.col("total_price").cast("string")
    oid = F.col("order_id").cast("string")
    reason = F.trim(F.coalesce(F.col("reason"), F.lit("")))
    msg = (F.when(F.col("kind") == "confirmed",
                  F.concat(F.lit("Your order #"), oid, F.lit(" is confirmed: "), items, F.lit(". Total "), total, F.lit(".")))
           .when(F.col("kind") == "out_for_delivery",
                 F.concat(F.lit("Your order #"), oid, F.lit(" is on its way: "), items, F.lit(". Total "), total,
                          F.lit(".")))
           .when(F.col("kind") == "delivered",
                 F.concat(F.lit("Your order #"), oid, F.lit(" has been delivered: "), items, F.lit(". Total "), total,
                          F.lit(". Enjoy your meal!")))
           .otherwise(F.concat(F.lit("Your order #"), oid, F.lit(" has been cancelled."),
                               F.when(reason != "", F.concat(F.lit(" Reason: "), reason, F.lit("."))).otherwise(F.lit("")))))
    return j.select("seq", "order_id", "kind", msg.alias("message"))
