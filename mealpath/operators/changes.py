"""Bulk table changes: requests in, new snapshots and per-request outcomes out.

Each request carries a unique ``seq``; the result equals applying the requests
one at a time in ``seq`` order. Where an earlier request can change whether a
later one is valid, the rule is resolved per key (the first accepted request
per key, or a fold over the key's few requests) rather than by "last row
wins". New ids are the table's current maximum plus the request's ``seq``:
repeatable, with no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealpath.functions.dates import minutes_between
from mealpath.functions.status import DELIVERED, status_key


def _max_id(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One-row frame with the table's maximum id (0 when empty)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias(alias))


# ----------------------------------------------------------- generic ----

def insert_if_absent(table: DataFrame, rows: DataFrame, key: str | Column, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Add rows whose key is unseen; among requests for one key the first wins.

    A request without a key (NULL) is rejected.

    ``key`` may be an expression (for example a normalised email). Returns
    (new table, outcomes with ``accepted`` and ``reason``).
    """
    k = F.col(key) if isinstance(key, str) else key
    req = rows.withColumn("_k", k)
    existing = table.select(k.alias("_k")).distinct()
    first = req.groupBy("_k").agg(F.min(seq).alias("_first"))
    outcome = (req.join(first, "_k", "left").join(existing.withColumn("_exists", F.lit(True)), "_k", "left")
               .withColumn("reason", F.when(F.col("_k").isNull(), "missing_key").when(F.col("_exists"), "exists")
                           .when(F.col(seq) != F.col("_first"), "duplicate_request"))
               .withColumn("accepted", F.col("reason").isNull()))
    added = outcome.where("accepted").select(*table.columns)
    return table.unionByName(added), outcome.drop("_k", "_first", "_exists")


def update_by_key(table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                  seq: str = "seq", stamp: str | None = None, stamp_col: str = "event_time") -> tuple[DataFrame, DataFrame]:
    """Apply keyed changes: the last change per key wins (NULLs included); unknown keys are rejected.

    With ``stamp`` the named column is set to the winning change's ``stamp_col``.
    """
    known = table.select(key).distinct().withColumn("_known", F.lit(True))
    outcome = changes.join(known, key, "left").withColumn("accepted", F.coalesce("_known", F.lit(False))).withColumn(
        "reason", F.when(~F.col("accepted"), "unknown_key")).drop("_known")
    payload = list(columns) + ([stamp_col] if stamp else [])
    last = (outcome.where("accepted").groupBy(key)
            .agg(F.max_by(F.struct(*payload), F.col(seq)).alias("_c")))
    j = table.join(last, key, "left")
    out_cols = []
    for c in table.columns:
        if c in columns:
            out_cols.append(F.when(F.col("_c").isNotNull(), F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c))
        elif stamp and c == stamp:
            out_cols.append(F.when(F.col("_c").isNotNull(), F.col(f"_c.{stamp_col}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return j.select(*out_cols), outcome


def delete_by_key(table: DataFrame, keys: DataFrame, key: str,
                  children: Sequence[tuple[DataFrame, str]] = ()) -> tuple[DataFrame, list[DataFrame]]:
    """Remove rows whose key is listed, and the child rows that refer to them."""
    k = keys.select(key).distinct()
    kept = table.join(k, key, "left_anti")
    kids = [child.join(k.withColumnRenamed(key, col), col, "left_anti") for child, col in children]
    return kept, kids


def append_rows(table: DataFrame, rows: DataFrame, id_col: str, required: Sequence[str],
                defaults: dict | None = None, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Check required fields, fill defaults and give new ids (current max + seq)."""
    defaults = defaults or {}
    filled = rows
    for c, v in defaults.items():
        if c in filled.columns:
            filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
        else:
            filled = filled.withColumn(c, F.lit(v))
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    filled = filled.withColumn("_missing", F.concat_ws(",", *missing) if missing else F.lit(""))
    outcome = filled.withColumn("accepted", F.col("_missing") == "").withColumn(
        "reason", F.when(F.col("_missing") != "", F.concat(F.lit("missing:"), F.col("_missing")))).drop("_missing")
    top = _max_id(table, id_col, "_max")
    new = outcome.where("accepted").crossJoin(F.broadcast(top)).withColumn(
        id_col, (F.col("_max") + F.col(seq)).cast("bigint"))
    cols = [F.col(c).cast(table.schema[c].dataType) if c in new.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
            for c in table.columns]
    added = new.select(*cols)
    outcome = outcome.crossJoin(F.broadcast(top)).withColumn(
        "new_id", F.when(F.col("accepted"), F.col("_max") + F.col(seq))).drop("_max")
    return table.unionByName(added), outcome


# --------------------------------------------------------------- menu ----

def add_menu_items(menu_items: DataFrame, item_diets: DataFrame, rows: DataFrame,
                   as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append items (available by default, stamped ``as_of``) with one link per listed preference.

    ``rows`` has the menu columns it knows, ``seq`` and ``preference_ids``.
    """
    ts = F.to_timestamp_ntz(F.lit(as_of))
    rows = rows.withColumn("created_at", ts).withColumn("modified_at", ts)
    new_menu, outcome = append_rows(menu_items, rows.drop("preference_ids"), "item_id", ["name", "price"],
                                    {"available": True})
    links = (outcome.where("accepted").join(rows.select("seq", "preference_ids"), "seq")
             .select(F.col("new_id").alias("item_id"), F.explode("preference_ids").alias("preference_id"))
             .distinct())
    return new_menu, item_diets.unionByName(links), outcome


# -------------------------------------------------------------- carts ----

def add_to_cart(cart: DataFrame, adds: DataFrame, menu_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add requests in ``seq`` order.

    A request needs a known item and a non-zero price; quantity defaults to 1.
    Lines are summed per (customer, item), keeping the earliest line's price
    and cart id. Existing cart lines come before every request.
    """
    menu = menu_items.select("item_id").distinct().withColumn("_on_menu", F.lit(True))
    req = adds.join(menu, "item_id", "left")
    reason = (F.when(F.col("item_id").isNull() | F.col("_on_menu").isNull(), "unknown_item")
              .when(F.col("price").isNull() | (F.col("price") == 0), "bad_price"))
    outcome = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_on_menu")
    acc = outcome.where("accepted").select(
        "customer_id", "item_id", F.coalesce("quantity", F.lit(1)).cast("bigint").alias("quantity"), "price",
        F.col("seq").alias("_order"), F.col("cart_id"))
    cur = cart.select("customer_id", "item_id", F.col("quantity").cast("bigint"), "price",
                      (F.col("cart_id") - F.lit(1 << 62)).alias("_order"), "cart_id")
    lines = cur.unionByName(acc).groupBy("customer_id", "item_id").agg(
        F.sum("quantity").alias("quantity"),
        F.min_by(F.struct("price", "cart_id"), F.col("_order")).alias("_first"))
    new_cart = lines.select("customer_id", "item_id", "quantity", F.col("_first.price").alias("price"),
                            F.col("_first.cart_id").alias("first_cart_id"))
    return new_cart, outcome


def set_cart_quantity(cart: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (customer, item): a positive quantity replaces, 0 deletes, a negative or NULL one is rejected.

    Changes never insert: a change for a line that is absent, or already
    deleted by an earlier change, is rejected. Where a customer has several
    lines of an item, a changed quantity is that of all together: the first
    line gets it, and the others go.
    """
    keys = ["customer_id", "item_id"]
    lines = cart.groupBy(*keys).agg(F.lit(True).alias("_exists"))
    ch = changes.join(lines, keys, "left")
    valid = F.coalesce(F.col("quantity") >= 0, F.lit(False))
    w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    deleted_before = F.coalesce(F.max(F.when(valid & (F.col("quantity") == 0), 1)).over(w), F.lit(0)) == 1
    outcome = ch.withColumn("reason", F.when(F.col("_exists").isNull(), "no_line")
                            .when(F.col("quantity").isNull(), "no_quantity").when(~valid, "negative_quantity").when(deleted_before, "line_deleted")).withColumn(
        "accepted", F.col("reason").isNull()).drop("_exists")
    final = outcome.where("accepted").groupBy(*keys).agg(F.max_by("quantity", F.col("seq")).alias("_q"))
    first = cart.groupBy(*keys).agg(F.min("cart_id").alias("_first"))
    j = cart.join(final.join(first, keys), keys, "left")
    new_cart = (j.where(F.col("_q").isNull() | ((F.col("_q") > 0) & (F.col("cart_id") == F.col("_first"))))
                .withColumn("quantity", F.coalesce(F.col("_q").cast("int"), F.col("quantity"))).drop("_q", "_first"))
    return new_cart, outcome


def checkout(cart: DataFrame, menu_items: DataFrame, users: DataFrame, ids: DataFrame,
             placed_at: str) -> dict[str, DataFrame]:
    """Turn each open cart into a Pending order, or reject it.

    Checks in order: unavailable_items (an unknown item, or one marked unavailable),
    bad_quantity (a quantity of 0 or less), no_address (no user row, or a
    NULL or blank delivery address). Accepted carts get an order at the
    customer bill total (2% and 10% taxes rounded separately, fee 5), their
    lines at cart price and an Unassigned delivery; their cart lines are
    removed. ``ids`` is a one-row frame of current maximum ids
    (max_order_id, max_order_item_id, max_delivery_id).
    """
    m = menu_items.select("item_id", "available", F.lit(True).alias("_known"))
    lines = cart.join(m, "item_id", "left")
    per = lines.groupBy("customer_id").agg(
        F.count_if(F.col("_known").isNull() | F.coalesce(~F.col("available"), F.lit(False))).alias("_unavail"),
        F.count_if(F.col("quantity") <= 0).alias("_badq"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("price")).alias("_sub"),
        F.min("cart_id").alias("_first_cart"))
    u = users.select(F.col("user_id").alias("customer_id"), "delivery_address")
    j = per.join(u, "customer_id", "left")
    outcome = (F.when(F.col("_unavail") > 0, "unavailable_items").when(F.col("_badq") > 0, "bad_quantity")
               .when(F.col("delivery_address").isNull() | (F.trim("delivery_address") == ""), "no_address")
               .otherwise("accepted"))
    money = "decimal(28,2)"
    sub = F.col("_sub")
    gst = F.bround(sub * F.lit("0.02").cast("decimal(4,2)"), 2)
    tax = F.bround(sub * F.lit("0.10").cast("decimal(4,2)"), 2)
    total = sub + gst + tax + F.lit(5).cast("decimal(6,2)")
    acc = F.col("outcome") == "accepted"
    res = (j.withColumn("outcome", outcome)
           .crossJoin(F.broadcast(ids))
           .withColumn("new_order_id", F.when(acc, F.col("max_order_id") + F.col("_first_cart")))
           .select("customer_id", "outcome", F.when(acc, F.col("line_count")).alias("line_count"),
                   F.when(acc, sub).cast(money).alias("subtotal"), F.when(acc, gst).cast(money).alias("gst"),
                   F.when(acc, tax).cast(money).alias("sales_tax"), F.when(acc, total).cast(money).alias("total"),
                   "new_order_id", "delivery_address", "_first_cart", "max_delivery_id"))
    accepted = res.where(F.col("outcome") == "accepted")
    ts = F.to_timestamp_ntz(F.lit(placed_at))
    new_orders = accepted.select(
        F.col("new_order_id").alias("order_id"), "customer_id", F.col("total").cast("decimal(18,2)").alias("total_price"),
        F.lit("Pending").alias("order_status"), F.col("delivery_address").alias("delivery_location"),
        F.date_format(ts, "yyyy-MM-dd").alias("order_date"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("order_time"), F.lit(None).cast("bigint").alias("assigned_agent_id"))
    new_lines = (cart.join(accepted.select("customer_id", "new_order_id"), "customer_id", "inner")
                 .crossJoin(F.broadcast(ids.select("max_order_item_id")))
                 .select((F.col("max_order_item_id") + F.col("cart_id")).alias("order_item_id"),
                         F.col("new_order_id").alias("order_id"), "item_id", "quantity", "price"))
    new_deliveries = accepted.select(
        (F.col("max_delivery_id") + F.col("_first_cart")).alias("delivery_id"), F.col("new_order_id").alias("order_id"),
        F.lit(None).cast("bigint").alias("agent_id"), F.lit("Unassigned").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("pickup_time"), F.lit(None).cast("timestamp_ntz").alias("delivery_time"))
    remaining_cart = cart.join(accepted.select("customer_id"), "customer_id", "left_anti")
    return {
        "outcomes": res.select("customer_id", "outcome", "line_count", "subtotal", "gst", "sales_tax", "total",
                               "new_order_id"),
        "new_orders": new_orders,
        "new_lines": new_lines,
        "new_deliveries": new_deliveries,
        "cart": remaining_cart,
    }


# ------------------------------------------------------------- orders ----

def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total set to its line sum; orders without lines keep their stored total."""
    sums = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("_sum"))
    j = orders.join(sums, "order_id", "left")
    new = F.coalesce(F.col("_sum"), F.col("total_price")).cast("decimal(28,2)")
    return j.select("order_id", F.col("total_price").alias("old_total"), new.alias("total_price"),
                    (new != F.col("total_price")).alias("changed"))


def cancel_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Customer cancellations in ``seq`` order, one outcome per request.

    Rejected for an unknown order or one already Completed or Cancelled; the
    first accepted request cancels the order, so later ones for it are rejected.
    """
    o = orders.select("order_id", F.col("order_status").alias("_status"), F.lit(True).alias("_known"))
    first = requests.groupBy("order_id").agg(F.min("seq").alias("_first"))
    j = requests.join(o, "order_id", "left").join(first, "order_id", "left")
    open_ = ~status_key("_status").isin("completed", "cancelled", "canceled")
    ok = F.coalesce(F.col("_known"), F.lit(False)) & open_ & (F.col("seq") == F.col("_first"))
    return j.select("seq", "order_id", F.coalesce(ok, F.lit(False)).alias("accepted"))


def apply_cancellations(orders: DataFrame, deliveries: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders and their deliveries with accepted cancellations set to Cancelled."""
    cancelled = outcomes.where("accepted").select("order_id").distinct().withColumn("_c", F.lit(True))
    o = orders.join(cancelled, "order_id", "left").withColumn(
        "order_status", F.when(F.col("_c"), "Cancelled").otherwise(F.col("order_status"))).drop("_c")
    d = deliveries.join(cancelled, "order_id", "left").withColumn(
        "status", F.when(F.col("_c"), "Cancelled").otherwise(F.col("status"))).drop("_c")
    return o.select(*orders.columns), d.select(*deliveries.columns)


def _event_step(s: Column, e: Column) -> Column:
    """One transition of the order state machine (see :func:`replay_order_events`)."""
    ev = e["event"]
    done = F.lower(F.trim(s["order_status"])) == "completed"
    has_d = s["has_delivery"]
    known = ev.isin("order_confirmed", "preparing", "out_for_delivery")
    can_deliver = (ev == "Delivered") & s["pickup_time"].isNotNull()
    can_cancel = (ev == "cancelled") & (F.trim(F.coalesce(e["reason"], F.lit(""))) != "")
    ok = ~done & (known | can_deliver | can_cancel)
    new_status = (F.when(ev == "order_confirmed", "Order Confirmed").when(ev == "preparing", "Preparing")
                  .when(ev == "out_for_delivery", "Out for Delivery").when(ev == "Delivered", "Completed")
                  .otherwise("Cancelled"))
    on_time = minutes_between(s["pickup_time"], e["event_time"]) <= 30
    new_d = (F.when(ev == "order_confirmed", "Unassigned")
             .when(ev == "preparing", F.when(s["agent_id"].isNotNull(), "Assigned").otherwise("Unassigned"))
             .when(ev == "out_for_delivery", "Out for Delivery")
             .when(ev == "Delivered", F.when(on_time, "Delivered on time").otherwise("Delivered delayed"))
             .otherwise("Cancelled"))
    touch = ok & has_d
    status = F.when(ok, new_status).otherwise(s["order_status"])
    return F.struct(
        status.alias("order_status"),
        has_d.alias("has_delivery"),
        F.when(touch, new_d).otherwise(s["delivery_status"]).alias("delivery_status"),
        s["agent_id"].alias("agent_id"),
        F.when(touch & (ev == "out_for_delivery"), e["event_time"]).otherwise(s["pickup_time"]).alias("pickup_time"),
        F.when(touch & (ev == "out_for_delivery"), F.lit(None).cast("timestamp_ntz"))
        .when(touch & (ev == "Delivered"), e["event_time"]).otherwise(s["delivery_time"]).alias("delivery_time"),
        (s["accepted"] + F.when(ok, 1).otherwise(0)).cast("bigint").alias("accepted"),
        (s["rejected"] + F.when(ok, 0).otherwise(1)).cast("bigint").alias("rejected"),
        F.concat(s["log"], F.array(F.struct(e["seq"].alias("seq"), e["event"].alias("event"), ok.alias("accepted"),
                                            status.alias("order_status")))).alias("log"))


def replay_order_events(orders: DataFrame, deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Fold each order's status requests in ``seq`` order through the state machine.

    A Completed order rejects every event (Cancelled is not final).
    order_confirmed -> Order Confirmed (delivery Unassigned, agent kept);
    preparing -> Preparing (delivery Assigned with an agent, else Unassigned);
    out_for_delivery -> Out for Delivery (pickup = event time);
    Delivered, with a pickup time -> Completed (on time within 30 minutes);
    cancelled, with a non-blank reason -> Cancelled; anything else is rejected.
    Without a delivery, delivery changes are skipped.

    One order's events are few, so they are folded as an array inside one
    row with ``aggregate``; there is no Python and no per-event shuffle.
    ``deliveries`` must hold at most one row per order.
    Returns one row per known order with events, with the final state and a
    ``log`` of (seq, event, accepted, order_status) per event.
    """
    ev = events.groupBy("order_id").agg(F.sort_array(F.collect_list(
        F.struct("seq", "event_time", "event", "reason"))).alias("_events"))
    d = deliveries.select("order_id", "agent_id", F.col("status").alias("delivery_status"), "pickup_time",
                          "delivery_time", F.lit(True).alias("_has_d"))
    base = orders.select("order_id", "order_status").join(ev, "order_id", "inner").join(d, "order_id", "left")
    log_type = "array<struct<seq:bigint,event:string,accepted:boolean,order_status:string>>"
    init = F.struct(
        F.col("order_status").alias("order_status"),
        F.coalesce(F.col("_has_d"), F.lit(False)).alias("has_delivery"),
        F.col("delivery_status").alias("delivery_status"),
        F.col("agent_id").alias("agent_id"),
        F.col("pickup_time").alias("pickup_time"),
        F.col("delivery_time").alias("delivery_time"),
        F.lit(0).cast("bigint").alias("accepted"),
        F.lit(0).cast("bigint").alias("rejected"),
        F.array().cast(log_type).alias("log"))
    final = base.select("order_id", F.aggregate("_events", init, _event_step).alias("_s"))
    return final.select("order_id", "_s.order_status", "_s.delivery_status", "_s.pickup_time", "_s.delivery_time",
                        "_s.accepted", "_s.rejected", "_s.log")


def event_transitions(orders: DataFrame, deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """One row per event: accepted and the order status after it (NULL for unknown orders)."""
    replayed = replay_order_events(orders, deliveries, events)
    per_event = replayed.select("order_id", F.inline("log"))
    unknown = events.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "seq", "event", F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("order_status"))
    return per_event.unionByName(unknown).select("seq", "order_id", "event", "accepted", "order_status")


def apply_event_states(orders: DataFrame, deliveries: DataFrame, final: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New orders and deliveries tables with the replayed final states.

    Only each order's latest delivery row (largest delivery_id) changes.
    """
    f = final.select("order_id", F.col("order_status").alias("_os"), F.col("delivery_status").alias("_ds"),
                     F.col("pickup_time").alias("_pt"), F.col("delivery_time").alias("_dt"))
    o = orders.join(f.select("order_id", "_os"), "order_id", "left").withColumn(
        "order_status", F.coalesce("_os", "order_status")).select(*orders.columns)
    latest = deliveries.groupBy("order_id").agg(F.max("delivery_id").alias("delivery_id"))
    touched = latest.join(f, "order_id", "inner").drop("order_id")
    d = deliveries.join(touched, "delivery_id", "left")
    hit = F.col("_ds").isNotNull() | F.col("_pt").isNotNull() | F.col("_dt").isNotNull()
    d = (d.withColumn("status", F.when(hit, F.col("_ds")).otherwise(F.col("status")))
         .withColumn("pickup_time", F.when(hit, F.col("_pt")).otherwise(F.col("pickup_time")))
         .withColumn("delivery_time", F.when(hit, F.col("_dt")).otherwise(F.col("delivery_time"))))
    return o, d.select(*deliveries.columns)


def apply_investigations(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Open (``open``) and complete (``approve`` or ``flag``) investigations per order.

    Opening gives Under Investigation; completing gives Investigation approved
    (the default) or Investigation flagged, with notes and time, and needs no
    prior opening. The latest event per order decides; events of unknown
    orders are left out. Returns one row per touched known order.
    """
    known = events.join(orders.select("order_id"), "order_id", "left_semi")
    last = known.groupBy("order_id").agg(F.max_by(F.struct("action", "notes", "event_time"), F.col("seq")).alias("_e"))
    status = (F.when(F.col("_e.action") == "open", "Under Investigation")
              .when(F.col("_e.action") == "flag", "Investigation flagged").otherwise("Investigation approved"))
    return last.select("order_id", status.alias("order_status"),
                       F.when(F.col("_e.action") != "open", F.col("_e.notes")).alias("notes"),
                       F.col("_e.event_time").alias("investigated_at"))


def derive_delay_issues(deliveries: DataFrame, issues: DataFrame) -> DataFrame:
    """One 'Delivery Delay' issue per delayed delivery not already raised."""
    delayed = deliveries.where(status_key("status") == "delivered delayed").select(
        "delivery_id", "order_id", F.lit("Delivery Delay").alias("issue_type"))
    return delayed.join(issues.select("delivery_id"), "delivery_id", "left_anti")


# ------------------------------------------------------------- agents ----

def assign_agents(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome per request: accepted when the order's delivery is absent or Unassigned.

    ``deliveries`` holds each order's latest delivery. The first request per
    order (by ``seq``) can be accepted; it makes the delivery Assigned, so the
    later ones are rejected. Agent availability is not checked.
    """
    d = deliveries.select("order_id", F.col("status").alias("_stored"), F.lit(True).alias("_has_d"))
    first = requests.groupBy("order_id").agg(F.min("seq").alias("_first"))
    j = requests.join(d, "order_id", "left").join(first, "order_id", "left")
    free = F.col("_has_d").isNull() | (status_key("_stored") == "unassigned")
    ok = free & (F.col("seq") == F.col("_first"))
    return j.select("seq", "order_id", "agent_id", ok.alias("accepted"),
                    F.when(ok, F.lit("Assigned")).when(F.col("seq") != F.col("_first"), F.when(
                        free, F.lit("Assigned")).otherwise(F.col("_stored"))).otherwise(F.col("_stored"))
                    .alias("delivery_status"))


def upsert_assignments(deliveries: DataFrame, agents: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries with accepted orders Assigned (NULL times), new rows where absent; agents on delivery."""
    acc = outcomes.where("accepted").select("order_id", F.col("agent_id").alias("_agent"), "seq")
    latest = deliveries.groupBy("order_id").agg(F.max("delivery_id").alias("delivery_id"))
    hit = latest.join(acc, "order_id", "inner").drop("order_id")
    upd = deliveries.join(hit, "delivery_id", "left")
    on = F.col("_agent").isNotNull()
    updated = upd.select(
        "delivery_id", "order_id", F.when(on, F.col("_agent")).otherwise(F.col("agent_id")).alias("agent_id"),
        F.when(on, F.lit("Assigned")).otherwise(F.col("status")).alias("status"),
        F.when(on, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("pickup_time")).alias("pickup_time"),
        F.when(on, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("delivery_time")).alias("delivery_time"))
    top = _max_id(deliveries, "delivery_id", "_max")
    fresh = (acc.join(latest, "order_id", "left_anti").crossJoin(F.broadcast(top))
             .select((F.col("_max") + F.col("seq")).alias("delivery_id"), "order_id", F.col("_agent").alias("agent_id"),
                     F.lit("Assigned").alias("status"), F.lit(None).cast("timestamp_ntz").alias("pickup_time"),
                     F.lit(None).cast("timestamp_ntz").alias("delivery_time")))
    busy = acc.select(F.col("_agent").alias("agent_id")).distinct().withColumn("_busy", F.lit(True))
    new_agents = agents.join(busy, "agent_id", "left").withColumn(
        "status", F.when(F.col("_busy"), "on delivery").otherwise(F.col("status"))).select(*agents.columns)
    return updated.unionByName(fresh), new_agents


def reassign_agents(deliveries: DataFrame, agents: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Swap deliveries' agents request by request.

    Each accepted request frees the delivery's previous agent (available) and
    puts the new one on delivery, in ``seq`` order; the final status of each
    agent is that of its last status change. Unknown deliveries are rejected.
    """
    d = deliveries.select("delivery_id", F.col("agent_id").alias("_stored"), F.lit(True).alias("_known"))
    r = requests.join(d, "delivery_id", "left")
    w = Window.partitionBy("delivery_id").orderBy("seq")
    outcome = r.withColumn("accepted", F.coalesce("_known", F.lit(False))).withColumn(
        "previous_agent_id", F.when(F.col("accepted"), F.coalesce(
            F.lag("new_agent_id").over(w), F.col("_stored"))))
    acc = outcome.where("accepted")
    changes = acc.select("seq", F.explode(F.array(
        F.struct(F.col("previous_agent_id").alias("agent_id"), F.lit(0).alias("_o"), F.lit("available").alias("s")),
        F.struct(F.col("new_agent_id").alias("agent_id"), F.lit(1).alias("_o"), F.lit("on delivery").alias("s")))).alias("c"))
    final_status = (changes.where(F.col("c.agent_id").isNotNull())
                    .groupBy(F.col("c.agent_id").alias("agent_id"))
                    .agg(F.max_by(F.col("c.s"), F.struct("seq", F.col("c._o"))).alias("_s")))
    new_agents = agents.join(final_status, "agent_id", "left").withColumn(
        "status", F.coalesce("_s", "status")).select(*agents.columns)
    last = acc.groupBy("delivery_id").agg(F.max_by("new_agent_id", F.col("seq")).alias("_a"))
    new_d = deliveries.join(last, "delivery_id", "left").withColumn(
        "agent_id", F.coalesce("_a", "agent_id")).select(*deliveries.columns)
    return new_d, new_agents, outcome.select("seq", "delivery_id", "new_agent_id", "previous_agent_id", "accepted")


def agent_switch_log(orders: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One (order, previous agent, new agent) row per switch, and each order's final agent.

    The previous agent of the first switch is the stored assigned_agent_id;
    requests for unknown orders are rejected.
    """
    o = orders.select("order_id", "assigned_agent_id", F.lit(True).alias("_known"))
    r = requests.join(o, "order_id", "left")
    w = Window.partitionBy("order_id").orderBy("seq")
    log = (r.where(F.col("_known")).select(
        "seq", "order_id", F.coalesce(F.lag("new_agent_id").over(w), F.col("assigned_agent_id")).alias("previous_agent_id"),
        "new_agent_id"))
    rejected = r.where(F.col("_known").isNull()).select("seq", "order_id", "new_agent_id",
                                                        F.lit("unknown_order").alias("reason"))
    last = log.groupBy("order_id").agg(F.max_by("new_agent_id", F.col("seq")).alias("_a"))
    final = orders.join(last, "order_id", "left").withColumn(
        "assigned_agent_id", F.coalesce("_a", "assigned_agent_id")).select(*orders.columns)
    return log, final, rejected


def onboard_agents(agents: DataFrame, users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make users agents when name, phone and email all match one user.

    Rejected when no user matches, when several do, or when the user is
    already an agent; the first request per user wins. New agents are available.
    """
    u = users.select("user_id", F.col("full_name").alias("name"), "phone_number", "email")
    m = requests.join(u, ["name", "phone_number", "email"], "left")
    per = m.groupBy("seq").agg(F.count("user_id").alias("_matches"), F.min("user_id").alias("user_id"))
    r = requests.join(per, "seq", "left").join(
        agents.select(F.col("agent_id").alias("user_id"), F.lit(True).alias("_agent")), "user_id", "left")
    first = r.where(F.col("_matches") == 1).groupBy("user_id").agg(F.min("seq").alias("_first"))
    r = r.join(first, "user_id", "left")
    reason = (F.when(F.col("_matches") == 0, "no_user").when(F.col("_matches") > 1, "ambiguous_user")
              .when(F.col("_agent"), "already_agent").when(F.col("seq") != F.col("_first"), "duplicate_request"))
    outcome = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    added = outcome.where("accepted").select(F.col("user_id").alias("agent_id"), "name",
                                             F.lit("available").alias("status"))
    return agents.unionByName(added), outcome.select("seq", "user_id", "name", "accepted", "reason")


def remove_agents(agents: DataFrame, deliveries: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requested known agents who have no open delivery (delivered or cancelled ones are closed)."""
    closed = status_key("status").isin(*DELIVERED, "cancelled")
    busy = deliveries.where(~closed & F.col("agent_id").isNotNull()).select("agent_id").distinct().withColumn(
        "_busy", F.lit(True))
    r = (requests.select("agent_id").distinct().join(agents.select("agent_id"), "agent_id", "left_semi")
         .join(busy, "agent_id", "left"))
    outcome = r.select("agent_id", F.col("_busy").isNull().alias("removed"))
    kept = agents.join(outcome.where("removed").select("agent_id"), "agent_id", "left_anti")
    return kept, outcome


# --------------------------------------------------------- promotions ----

def discount_label(kind, amount) -> Column:
    """``N% off`` for percentage offers, otherwise the amount off."""
    k = F.col(kind) if isinstance(kind, str) else kind
    a = F.col(amount) if isinstance(amount, str) else amount
    whole = F.regexp_replace(a.cast("string"), r"\.?0+$", "")
    return F.when(k == "percentage", F.concat(whole, F.lit("% off"))).otherwise(
        F.concat(F.lit("₹"), a.cast("string"), F.lit(" off")))


def active_promotions(users: DataFrame, promotions: DataFrame, claims: DataFrame, day: str) -> DataFrame:
    """Per user, offers valid on ``day`` with an is_claimed flag.

    Every user meets every offer valid that day (the result is users x
    offers by definition); Spark broadcasts the offers when their measured
    size is under its threshold, so the users are not shuffled.
    """
    d = F.to_date(F.lit(day))
    valid = promotions.where((F.col("valid_from") <= d) & (F.col("valid_until") >= d))
    c = claims.select("user_id", "promotion_id", F.lit(True).alias("_c"))
    return (users.select("user_id").crossJoin(valid)
            .join(c, ["user_id", "promotion_id"], "left")
            .select("user_id", "promotion_id", "title", "promo_code",
                    discount_label("discount_type", "discount_amount").alias("discount"),
                    F.coalesce("_c", F.lit(False)).alias("is_claimed")))


def claim_promotions(claims: DataFrame, promotions: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record claims: not_found, then already_claimed, then expired are rejected, in that order."""
    p = promotions.select("promotion_id", "valid_until", F.lit(True).alias("_p"))
    had = claims.select("user_id", "promotion_id", F.lit(True).alias("_had"))
    r = requests.join(p, "promotion_id", "left").join(had, ["user_id", "promotion_id"], "left")
    first_valid = F.min(F.when(F.col("_p") & F.col("_had").isNull()
                               & (F.to_date("event_time") <= F.col("valid_until")), F.col("seq"))).over(
        Window.partitionBy("user_id", "promotion_id"))
    r = r.withColumn("_first", first_valid)
    reason = (F.when(F.col("_p").isNull(), "not_found")
              .when(F.col("_had") | (F.col("_first").isNotNull() & (F.col("seq") > F.col("_first"))), "already_claimed")
              .when(F.to_date("event_time") > F.col("valid_until"), "expired"))
    outcome = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    added = outcome.where("accepted").select("user_id", "promotion_id", F.col("event_time").alias("claimed_at"),
                                             F.lit(False).alias("used"))
    return claims.unionByName(added), outcome.select("seq", "user_id", "promotion_id", "accepted", "reason")
