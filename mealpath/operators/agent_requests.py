"""Staff requests that assign, swap or re-status delivery agents.

The replay has two levels. Requests fold by order, which decides what is
accepted and whom each one replaces. Each accepted request then sends status
changes to its agents, and the last one that an agent gets counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.functions.status import status_key
from mealpath.operators.delivery import last_delivery
from mealpath.operators.in_order import latest_before


def judge_agent_requests(orders: DataFrame, deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests with ``accepted``, ``reason``, and the ``previous_agent_id`` that a reassignment replaces.

    ``delivery_id`` is the order's last delivery. 'assign' needs a known order
    whose delivery is absent or unassigned, 'reassign' one with a delivery.
    The first accepted assignment makes the delivery, or takes it, so all later
    ones are rejected. Neither the agent's existence nor its availability is
    checked.
    """
    # The orders concerned, each as a row before all requests, so that a much requested order needs no join.
    wanted = requests.where("action in ('assign', 'reassign')").select("order_id").distinct()
    known = orders.select("order_id").distinct().join(wanted, "order_id", "left_semi")
    last = last_delivery(deliveries.select("delivery_id", "order_id", "agent_id", "status").join(wanted, "order_id", "left_semi"))
    start = known.join(last, "order_id", "left").select(
        "order_id", F.lit(-1).cast("bigint").alias("seq"),
        F.struct("delivery_id", "agent_id", F.coalesce(status_key("status") == "unassigned", F.lit(True)).alias("free")).alias("_start"))
    moves = requests.where("order_id is not null").unionByName(start, allowMissingColumns=True)
    seen = latest_before(moves, ["order_id"], {"_stored": F.col("_start"), "_assigned": F.when(F.col("action") == "assign", True)})
    has_delivery = F.col("_stored.delivery_id").isNotNull() | F.col("_assigned").isNotNull()
    reason = (F.when(~F.coalesce(F.col("action").isin("assign", "reassign"), F.lit(False)), F.lit(None))
              .when(F.col("_stored").isNull(), "unknown_order")
              .when((F.col("action") == "assign") & (~F.col("_stored.free") | F.col("_assigned").isNotNull()), "already_assigned")
              .when((F.col("action") == "reassign") & ~has_delivery, "no_delivery"))
    moves = seen.withColumn("reason", reason)
    taken = F.when(F.col("action").isin("assign", "reassign") & F.col("reason").isNull(), F.col("agent_id"))
    moves = latest_before(moves, ["order_id"], {"_before": taken}).where("seq >= 0")
    previous = F.when((F.col("action") == "reassign") & F.col("reason").isNull(), F.coalesce("_before", "_stored.agent_id"))
    rest = requests.where("order_id is null").withColumn("reason", F.when(F.col("action").isin("assign", "reassign"), "unknown_order"))
    judged = moves.select(*requests.columns, "reason", F.col("_stored.delivery_id").alias("delivery_id"), previous.alias("previous_agent_id"))
    other = (F.when(F.col("action") == "set_status", F.when(F.col("status").isNull(), "no_status"))
             .when(~F.coalesce(F.col("action").isin("assign", "reassign"), F.lit(False)), "unknown_action").otherwise(F.col("reason")))
    return judged.unionByName(rest, allowMissingColumns=True).withColumn("reason", other).withColumn("accepted", F.col("reason").isNull())


def agent_totals(agents: DataFrame, judged: DataFrame) -> DataFrame:
    """Per agent: the final status, and how often accepted requests named it (``taken``) or replaced it (``released``)."""
    def change(agent, step, status, taken, released):
        return F.struct(F.col(agent).alias("agent_id"), F.lit(step).alias("step"), status.alias("status"),
                        F.lit(taken).alias("taken"), F.lit(released).alias("released"))

    changes = F.when(F.col("action") == "set_status", F.array(change("agent_id", 1, F.col("status"), 0, 0))).otherwise(F.array(
        change("previous_agent_id", 0, F.lit("available"), 0, 1), change("agent_id", 1, F.lit("on delivery"), 1, 0)))
    end = (judged.where("accepted").select("seq", F.inline(changes)).where("agent_id is not null").groupBy("agent_id")
           .agg(F.max_by("status", F.struct("seq", "step")).alias("_status"), F.sum("taken").alias("taken"), F.sum("released").alias("released")))
    zero = F.lit(0).cast("bigint")
    return agents.join(end, "agent_id", "left").select(
        "agent_id", "name", F.coalesce("_status", "status").alias("status"), F.coalesce("taken", zero).alias("taken"),
        F.coalesce("released", zero).alias("released"))


def changed_deliveries(deliveries: DataFrame, judged: DataFrame) -> DataFrame:
    """The deliveries with their final agents. An assignment also clears the times; one without a delivery adds it."""
    assigned = F.col("action") == "assign"
    end = (judged.where("accepted and action in ('assign', 'reassign')").groupBy("order_id", "delivery_id")
           .agg(F.max_by("agent_id", "seq").alias("_agent"), F.min(F.when(assigned, F.col("seq"))).alias("_assigned")))
    fresh = F.col("_assigned").isNotNull()
    known = deliveries.join(end.where("delivery_id is not null").drop("order_id"), "delivery_id", "left").withColumns({
        "agent_id": F.coalesce("_agent", "agent_id"), "status": F.when(fresh, "Assigned").otherwise(F.col("status")),
        "pickup_time": F.when(~fresh, F.col("pickup_time")), "delivery_time": F.when(~fresh, F.col("delivery_time"))})
    top = deliveries.agg(F.coalesce(F.max("delivery_id"), F.lit(0)).alias("_top"))
    # The top id is one row, so sending it everywhere is bounded by construction.
    added = end.where("delivery_id is null").crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_assigned") + 1).alias("delivery_id"), "order_id", F.col("_agent").alias("agent_id"), F.lit("Assigned").alias("status"))
    return known.select(*deliveries.columns).unionByName(added, allowMissingColumns=True)


def agent_switches(judged: DataFrame) -> DataFrame:
    """One row per accepted reassignment."""
    return judged.where("accepted and action = 'reassign'").select(
        "seq", "order_id", "previous_agent_id", F.col("agent_id").alias("new_agent_id"))
