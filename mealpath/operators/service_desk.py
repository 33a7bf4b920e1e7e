"""What the service desk sees of an order: customer, first lines, delivery, agent and note in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.operators.delivery import NO_NOTE, last_delivery
from mealpath.operators.orders import first_lines


def order_cards(orders: DataFrame, lines: DataFrame, deliveries: DataFrame, notes: DataFrame, menu_items: DataFrame,
                users: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per order; what isn't known of it is NULL.

    All joins on ``order_id`` come first. With the four order tables stored in
    buckets of that key, none of them is shuffled for it.
    """
    trip = last_delivery(deliveries.select("delivery_id", "order_id", "agent_id", F.col("status").alias("delivery_status"), "pickup_time", "delivery_time"))
    note = notes.groupBy("order_id").agg(F.min_by("description", "note_id").alias("order_note"))
    customer = users.select(F.col("user_id").alias("customer_id"), F.col("full_name").alias("customer"), "email", "phone_number")
    agent = agents.select("agent_id", F.col("name").alias("agent_name"))
    cards = orders.join(first_lines(lines, menu_items), "order_id", "left").join(trip, "order_id", "left").join(note, "order_id", "left")
    return cards.join(customer, "customer_id", "left").join(agent, "agent_id", "left").select(
        "order_id", "order_status", "total_price", "delivery_location", "customer", "email", "phone_number", "items",
        "delivery_status", "agent_id", "agent_name", "pickup_time", "delivery_time", F.coalesce("order_note", F.lit(NO_NOTE)).alias("order_note"))
