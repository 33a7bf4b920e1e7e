"""Jobs that apply requests to tables: order events, cancellations, checkout,
dispatch, total recomputation and delay issues. Each writes its new tables
under a fresh folder and returns its per-request outcomes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealpath.operators import changes as ops
from mealpath.operators.delivery import last_delivery
from mealpath.operators.messages import order_messages as build
from mealpath.operators.dispatch import apply_dispatch
from mealpath.operators.dispatch import dispatch_fifo as fifo
from mealpath.session import run_dir
from mealpath.sources.sinks import matching_paths, publish
from mealpath.sources.tables import table, table_by


def _now() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def apply_order_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay staff status requests per order; write orders and deliveries with the final states."""
    orders = table_by(spark, root, "food_orders", "order_id")
    deliveries = table_by(spark, root, "deliveries", "order_id")
    events = table_by(spark, root, "order_events", "order_id")
    final = ops.replay_order_events(orders, last_delivery(deliveries), events)
    out = out or run_dir(spark, "apply_order_events")
    final.drop("log").write.mode("overwrite").parquet(f"{out}/final_states")
    final = spark.read.parquet(f"{out}/final_states")
    new_orders, new_deliveries = ops.apply_event_states(orders, deliveries, final)
    publish(spark, {"orders": new_orders, "deliveries": new_deliveries}, out, "1")
    return final.select("order_id", "order_status", "delivery_status", "pickup_time", "delivery_time",
                        "accepted", "rejected")


def order_event_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each status request with its outcome and the order status after it (the batch form of the stream)."""
    orders = table_by(spark, root, "food_orders", "order_id")
    deliveries = last_delivery(table_by(spark, root, "deliveries", "order_id"))
    return ops.event_transitions(orders, deliveries, table_by(spark, root, "order_events", "order_id"))


def cancel_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customer cancellations from the status requests; writes orders and deliveries."""
    orders = table_by(spark, root, "food_orders", "order_id")
    requests = (table(spark, root, "order_events", ["seq", "order_id", "event"])
                .where(F.col("event") == "cancelled").select("seq", "order_id"))
    outcomes = ops.cancel_orders(orders, requests)
    out = out or run_dir(spark, "cancel_orders")
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    new_orders, new_deliveries = ops.apply_cancellations(orders, table(spark, root, "deliveries"), outcomes)
    publish(spark, {"orders": new_orders, "deliveries": new_deliveries}, out, "1")
    return outcomes


CANCEL_ORDERS_SQL = """WITH o AS (SELECT DISTINCT order_id, lower(trim(order_status)) AS s FROM food_orders),
r AS (SELECT DISTINCT seq, order_id FROM order_events WHERE event = 'cancelled'),
f AS (SELECT order_id, min(seq) AS first FROM r GROUP BY 1)
SELECT r.seq, r.order_id,
       coalesce(o.order_id IS NOT NULL AND o.s NOT IN ('completed', 'cancelled', 'canceled') AND r.seq = f.first,
                false) AS accepted
FROM r LEFT JOIN o USING (order_id) LEFT JOIN f USING (order_id)"""


def _max_ids(spark, root):
    o = table(spark, root, "food_orders", ["order_id"]).agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("max_order_id"))
    li = table(spark, root, "order_lines", ["order_item_id"]).agg(
        F.coalesce(F.max("order_item_id"), F.lit(0)).alias("max_order_item_id"))
    d = table(spark, root, "deliveries", ["delivery_id"]).agg(
        F.coalesce(F.max("delivery_id"), F.lit(0)).alias("max_delivery_id"))
    return o.crossJoin(li).crossJoin(d)


def checkout_carts(spark: SparkSession, root: str, out: str | None = None, placed_at: str | None = None) -> DataFrame:
    """Turn every open cart into a Pending order or reject it; publish all outputs together."""
    parts = ops.checkout(table(spark, root, "cart_entries"), table(spark, root, "menu_items"),
                         table(spark, root, "app_users", ["user_id", "delivery_address"]), _max_ids(spark, root),
                         placed_at or _now())
    out = out or run_dir(spark, "checkout_carts")
    parts["outcomes"].write.mode("overwrite").parquet(f"{out}/staging/outcomes")
    outcomes = spark.read.parquet(f"{out}/staging/outcomes")
    publish(spark, {"outcomes": outcomes, "new_orders": parts["new_orders"], "new_lines": parts["new_lines"],
                    "new_deliveries": parts["new_deliveries"], "cart": parts["cart"]}, out, "1")
    return outcomes.select("customer_id", "outcome", "line_count", "subtotal", "total")


CHECKOUT_CARTS_SQL = """WITH l AS (SELECT c.*, m.available, m.item_id IS NOT NULL AS known FROM cart_entries c LEFT JOIN menu_items m USING (item_id)),
p AS (SELECT customer_id, count_if(NOT known OR available = false) AS ua, count_if(quantity <= 0) AS bq,
             count(*) AS n, sum(quantity * price) AS sub FROM l GROUP BY 1),
j AS (SELECT p.*, u.delivery_address AS addr,
             CASE WHEN ua > 0 THEN 'unavailable_items' WHEN bq > 0 THEN 'bad_quantity'
                  WHEN u.user_id IS NULL OR u.delivery_address IS NULL OR trim(u.delivery_address) = '' THEN 'no_address'
                  ELSE 'accepted' END AS outcome
      FROM p LEFT JOIN app_users u ON u.user_id = p.customer_id)
SELECT customer_id, outcome, CASE WHEN outcome = 'accepted' THEN n END AS line_count,
       CAST(CASE WHEN outcome = 'accepted' THEN sub END AS DECIMAL(28,2)) AS subtotal,
       CAST(CASE WHEN outcome = 'accepted' THEN sub + round_even(sub * 0.02, 2) + round_even(sub * 0.10, 2) + 5 END
            AS DECIMAL(28,2)) AS total
FROM j"""


def dispatch_fifo(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pair the oldest eligible unassigned deliveries with available agents; write both tables."""
    deliveries = table(spark, root, "deliveries")
    agents = table(spark, root, "agents")
    pairs = fifo(deliveries, table(spark, root, "food_orders"), agents)
    out = out or run_dir(spark, "dispatch_fifo")
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    new_d, new_a = apply_dispatch(deliveries, agents, pairs)
    publish(spark, {"deliveries": new_d, "agents": new_a}, out, "1")
    return pairs


DISPATCH_FIFO_SQL = """WITH d AS (SELECT DISTINCT * FROM deliveries), o AS (SELECT DISTINCT * FROM food_orders),
e AS (SELECT d.delivery_id, d.order_id,
             CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(o.order_date, '%Y-%m-%d') AS DATE) END AS od,
             CASE WHEN regexp_full_match(o.order_time,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                  THEN try_cast(replace(o.order_time, 'T', ' ') AS TIMESTAMP) END AS ot
      FROM d JOIN o USING (order_id)
      WHERE lower(trim(d.status)) = 'unassigned' AND d.agent_id IS NULL AND lower(trim(o.order_status)) = 'completed'),
re AS (SELECT *, row_number() OVER (ORDER BY od NULLS LAST, ot NULLS LAST, delivery_id) AS i FROM e),
ra AS (SELECT agent_id, row_number() OVER (ORDER BY agent_id) AS i FROM agents WHERE lower(trim(status)) = 'available')
SELECT CAST(re.i AS BIGINT) AS pair_no, re.delivery_id, re.order_id, ra.agent_id FROM re JOIN ra USING (i)"""


def recompute_order_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each order's total set to its line sum; writes the orders table with the new totals."""
    orders = table_by(spark, root, "food_orders", "order_id")
    lines = table_by(spark, root, "order_lines", "order_id", ["order_item_id", "order_id", "quantity", "price"])
    result = ops.recompute_order_totals(orders, lines)
    out = out or run_dir(spark, "recompute_order_totals")
    result.write.mode("overwrite").parquet(f"{out}/totals")
    result = spark.read.parquet(f"{out}/totals")
    new_orders = orders.join(result.select("order_id", F.col("total_price").alias("_t")), "order_id", "left").withColumn(
        "total_price", F.col("_t").cast("decimal(18,2)")).select(*orders.columns)
    publish(spark, {"orders": new_orders}, out, "1")
    return result


RECOMPUTE_ORDER_TOTALS_SQL = """WITH o AS (SELECT DISTINCT * FROM food_orders),
s AS (SELECT order_id, sum(quantity * price) AS t FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT o.order_id, o.total_price AS old_total, CAST(coalesce(s.t, o.total_price) AS DECIMAL(28,2)) AS total_price,
       CAST(coalesce(s.t, o.total_price) AS DECIMAL(28,2)) <> o.total_price AS changed
FROM o LEFT JOIN s USING (order_id)"""


ISSUES_COLUMNS = "delivery_id BIGINT, order_id BIGINT, issue_type STRING"


def derive_delay_issues(spark: SparkSession, root: str, issues_path: str | None = None) -> DataFrame:
    """Raise a 'Delivery Delay' issue per delayed delivery, appending only ones not yet raised."""
    path = issues_path or f"{run_dir(spark, 'derive_delay_issues')}/issues"
    existing = spark.read.parquet(path) if matching_paths(spark, path) else spark.createDataFrame([], ISSUES_COLUMNS)
    new = ops.derive_delay_issues(table(spark, root, "deliveries"), existing)
    # the new issues are staged in this run's own folder, so the append reads
    # a fixed set of rows and never the table it is appending to
    staged = f"{run_dir(spark, 'derive_delay_issues_staging')}/new_issues"
    new.write.parquet(staged)
    added = spark.read.parquet(staged)
    added.write.mode("append").parquet(path)
    return spark.read.parquet(staged)


DERIVE_DELAY_ISSUES_SQL = """SELECT delivery_id, order_id, 'Delivery Delay' AS issue_type
FROM (SELECT DISTINCT * FROM deliveries) WHERE lower(trim(status)) = 'delivered delayed'"""




def order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Outbox text for each confirmation, dispatch, delivery and cancellation that took effect."""
    accepted = order_event_transitions(spark, root).where("accepted").select("seq")
    events = table(spark, root, "order_events", ["seq", "order_id", "event", "reason"]).join(accepted, "seq", "left_semi")
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id", "total_price"])
    lines = table_by(spark, root, "order_lines", "order_id", ["order_item_id", "order_id", "item_id", "quantity", "price"])
    return build(events, orders, lines, table(spark, root, "menu_items", ["item_id", "name"]))
