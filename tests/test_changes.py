import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mealpath.operators import changes as cops
from mealpath.plans import changes
from mealpath.sources.sinks import read_published
from tests.compare import assert_same_rows, norm


# ---- brute-force replay of the order state machine ----

def _replay(orders, deliveries, events):
    """Apply events one at a time in seq order, the obvious way."""
    state = {}
    for oid, status in orders.items():
        d = deliveries.get(oid)
        state[oid] = {"order_status": status, "d": dict(d) if d else None, "accepted": 0, "rejected": 0, "seen": False}
    for seq, t, oid, ev, reason in sorted(events):
        s = state.get(oid)
        if s is None:
            continue
        s["seen"] = True
        d = s["d"]
        ok = False
        if (s["order_status"] or "").strip().lower() != "completed":
            if ev == "order_confirmed":
                ok, s["order_status"] = True, "Order Confirmed"
                if d:
                    d["status"] = "Unassigned"
            elif ev == "preparing":
                ok, s["order_status"] = True, "Preparing"
                if d:
                    d["status"] = "Assigned" if d["agent_id"] is not None else "Unassigned"
            elif ev == "out_for_delivery":
                ok, s["order_status"] = True, "Out for Delivery"
                if d:
                    d.update(status="Out for Delivery", pickup_time=t, delivery_time=None)
            elif ev == "Delivered" and d and d["pickup_time"] is not None:
                ok, s["order_status"] = True, "Completed"
                late = (t - d["pickup_time"]) > datetime.timedelta(minutes=30)
                d.update(status="Delivered delayed" if late else "Delivered on time", delivery_time=t)
            elif ev == "cancelled" and (reason or "").strip():
                ok, s["order_status"] = True, "Cancelled"
                if d:
                    d["status"] = "Cancelled"
        s["accepted" if ok else "rejected"] += 1
    out = []
    for oid, s in state.items():
        if not s["seen"]:
            continue
        d = s["d"] or {}
        out.append(tuple(norm(v) for v in (oid, s["order_status"], d.get("status"), d.get("pickup_time"),
                                           d.get("delivery_time"), s["accepted"], s["rejected"])))
    return out


def _inputs(con):
    orders = dict(con.execute("SELECT DISTINCT order_id, order_status FROM food_orders").fetchall())
    deliveries = {}
    for did, oid, aid, st, pt, dt in con.execute(
            "SELECT DISTINCT delivery_id, order_id, agent_id, status, pickup_time, delivery_time FROM deliveries "
            "ORDER BY delivery_id").fetchall():
        deliveries[oid] = {"agent_id": aid, "status": st, "pickup_time": pt, "delivery_time": dt}
    events = con.execute("SELECT DISTINCT seq, event_time, order_id, event, reason FROM order_events").fetchall()
    return orders, deliveries, events


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_apply_order_events_equals_one_at_a_time(spark, request, which, tmp_path):
    path = request.getfixturevalue(which)
    from tests.conftest import duck_for
    con = duck_for(path)
    expected = _replay(*_inputs(con))
    got = changes.apply_order_events(spark, path, str(tmp_path / "ev"))
    cols = ["order_id", "order_status", "delivery_status", "pickup_time", "delivery_time", "accepted", "rejected"]
    actual = [tuple(norm(r[c]) for c in cols) for r in got.collect()]
    assert_same_rows(actual, expected, "apply_order_events")
    new_orders = read_published(spark, str(tmp_path / "ev"), "orders")
    assert new_orders.count() == con.execute("SELECT count(DISTINCT order_id) FROM food_orders").fetchall()[0][0]


def test_state_machine_worked_cases(spark):
    t0 = datetime.datetime(2024, 1, 1, 12, 0, 0)
    orders = spark.createDataFrame([(1, "Preparing"), (2, "Pending"), (3, " completed ")],
                                   "order_id BIGINT, order_status STRING")
    deliveries = spark.createDataFrame([(10, 1, 5, "Assigned", None, None), (20, 2, None, "Unassigned", None, None)],
                                       "delivery_id BIGINT, order_id BIGINT, agent_id BIGINT, status STRING, "
                                       "pickup_time TIMESTAMP_NTZ, delivery_time TIMESTAMP_NTZ")
    ev = [(1, t0, 1, "Delivered", None), (2, t0, 1, "out_for_delivery", None),
          (3, t0 + datetime.timedelta(minutes=30), 1, "Delivered", None), (4, t0, 1, "cancelled", "late"),
          (5, t0, 2, "cancelled", "changed my mind"), (6, t0, 2, "preparing", None), (7, t0, 3, "preparing", None),
          (8, t0, 2, "pending", None)]
    events = spark.createDataFrame(ev, "seq BIGINT, event_time TIMESTAMP_NTZ, order_id BIGINT, event STRING, reason STRING")
    got = {r["order_id"]: r for r in cops.replay_order_events(orders, deliveries, events).collect()}
    assert [x["accepted"] for x in got[1]["log"]] == [False, True, True, False]
    assert got[1]["delivery_status"] == "Delivered on time" and got[1]["order_status"] == "Completed"
    assert [x["accepted"] for x in got[2]["log"]] == [True, True, False]
    assert got[2]["order_status"] == "Preparing" and got[2]["delivery_status"] == "Unassigned"
    assert got[3]["rejected"] == 1 and got[3]["order_status"] == " completed "


def test_checkout_publishes_all_outputs(spark, root, tmp_path):
    out = str(tmp_path / "co")
    res = changes.checkout_carts(spark, root, out, placed_at="2025-01-01 10:00:00")
    accepted = res.where(F.col("outcome") == "accepted")
    n = accepted.count()
    new_orders = read_published(spark, out, "new_orders")
    assert new_orders.count() == n
    assert new_orders.select("order_id").distinct().count() == n
    assert read_published(spark, out, "new_deliveries").count() == n
    lines = read_published(spark, out, "new_lines")
    assert lines.count() == accepted.agg(F.sum("line_count")).first()[0]
    assert lines.select("order_item_id").distinct().count() == lines.count()
    cart = read_published(spark, out, "cart")
    assert cart.join(accepted.select("customer_id"), "customer_id", "left_semi").count() == 0
    existing = spark.read.parquet(f"{root}/food_orders.parquet").select("order_id")
    assert new_orders.join(existing, "order_id", "left_semi").count() == 0


def test_dispatch_laws(spark, root, tmp_path):
    pairs = changes.dispatch_fifo(spark, root, str(tmp_path / "dp")).collect()
    assert len({p["agent_id"] for p in pairs}) == len(pairs)
    assert len({p["delivery_id"] for p in pairs}) == len(pairs)
    agents = read_published(spark, str(tmp_path / "dp"), "agents")
    busy = {r["agent_id"] for r in agents.where(F.col("status") == "on delivery").collect()}
    assert {p["agent_id"] for p in pairs} <= busy


def test_derive_delay_issues_is_idempotent(spark, root, tmp_path):
    path = str(tmp_path / "issues")
    first = changes.derive_delay_issues(spark, root, path).count()
    assert first > 0
    assert changes.derive_delay_issues(spark, root, path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_dispatch_order_and_eligible_option(spark):
    from mealpath.operators.dispatch import dispatch_fifo
    orders = spark.createDataFrame([
        (1, "Completed", "2024-01-02", "2024-01-02 09:00:00"), (2, "Completed", "2024-01-01", "2024-01-01 23:00:00"),
        (3, "completed", "01/01/2024", "2024-01-01 08:00:00"), (4, "Pending", "2023-12-31", "2023-12-31 10:00:00"),
        (5, "Completed", "2024-01-02", "2024-01-02T08:00:00")],
        "order_id BIGINT, order_status STRING, order_date STRING, order_time STRING")
    deliveries = spark.createDataFrame([(10 * o, o, None, "Unassigned", None, None) for o in range(1, 6)],
                                       "delivery_id BIGINT, order_id BIGINT, agent_id BIGINT, status STRING, "
                                       "pickup_time TIMESTAMP_NTZ, delivery_time TIMESTAMP_NTZ")
    agents = spark.createDataFrame([(9, "Z", "available"), (7, "Y", " Available"), (8, "X", "off duty")],
                                   "agent_id BIGINT, name STRING, status STRING")
    got = [(r["pair_no"], r["order_id"], r["agent_id"]) for r in dispatch_fifo(deliveries, orders, agents).orderBy("pair_no").collect()]
    # oldest first (unreadable date last); two available agents, so two orders wait
    assert got == [(1, 2, 7), (2, 5, 9)]
    got = [(r["order_id"], r["agent_id"]) for r in dispatch_fifo(deliveries, orders, agents, eligible=("pending",)).collect()]
    assert got == [(4, 7)]
