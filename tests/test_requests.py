"""Bulk change operators against one-at-a-time models on small random inputs."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mealpath.operators import changes as ops

SEEDS = [1, 2, 3]


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("seed", SEEDS)
def test_set_cart_quantity_equals_sequential(spark, seed):
    rnd = random.Random(seed)
    cart = [(i, rnd.randint(1, 4), rnd.randint(1, 5), rnd.randint(1, 3), Decimal("10.00")) for i in range(1, 15)]
    changes = [(s, rnd.randint(1, 5), rnd.randint(1, 6), rnd.choice([-1, 0, 0, 1, 2, 5])) for s in rnd.sample(range(100), 30)]
    lines = {}
    for cid, cust, item, q, p in cart:
        lines.setdefault((cust, item), []).append(cid)
    qty = {k: None for k in lines}
    deleted = set()
    expected = {}
    for seq, cust, item, q in sorted(changes):
        k = (cust, item)
        if k not in lines:
            expected[seq] = "no_line"
        elif q < 0:
            expected[seq] = "negative_quantity"
        elif k in deleted:
            expected[seq] = "line_deleted"
        else:
            expected[seq] = None
            if q == 0:
                deleted.add(k)
            else:
                qty[k] = q
    cdf = _df(spark, cart, "cart_id BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT, price DECIMAL(18,2)")
    chdf = _df(spark, changes, "seq BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT")
    new_cart, outcome = ops.set_cart_quantity(cdf, chdf)
    assert {r["seq"]: r["reason"] for r in outcome.collect()} == expected
    got = {r["cart_id"]: r["quantity"] for r in new_cart.collect()}
    want = {}
    for cid, cust, item, q, p in cart:
        k = (cust, item)
        if k in deleted:
            continue
        if qty[k] is None:
            want[cid] = q
        elif cid == min(lines[k]):  # one line holds the new quantity
            want[cid] = qty[k]
    assert got == want


@pytest.mark.parametrize("seed", SEEDS)
def test_insert_if_absent_first_request_wins(spark, seed):
    rnd = random.Random(seed)
    table = [(1, "a@x.io"), (2, "B@x.io")]
    # made-up sign-up addresses for the test
    emails = ["a@x.io", " A@X.io", "b@x.io", "c@x.io", "C@x.io ", "d@x.io", None]
    reqs = [(s, 100 + s, rnd.choice(emails)) for s in rnd.sample(range(50), 12)]
    seen = {e.strip().lower() for _, e in table}
    expected = {}
    for seq, uid, e in sorted(reqs):
        k = e.strip().lower() if e is not None else None
        if k is None or k in seen:
            expected[seq] = False
        else:
            expected[seq] = True
            seen.add(k)
    t = _df(spark, table, "user_id BIGINT, email STRING")
    r = _df(spark, reqs, "seq BIGINT, user_id BIGINT, email STRING")
    new_table, outcome = ops.insert_if_absent(t, r, F.lower(F.trim(F.col("email"))))
    got = {row["seq"]: row["accepted"] for row in outcome.collect()}
    assert got == expected
    assert new_table.count() == len(table) + sum(expected.values())


@pytest.mark.parametrize("seed", SEEDS)
def test_update_by_key_last_change_wins(spark, seed):
    rnd = random.Random(seed)
    table = [(k, f"s{k}", k * 10) for k in range(1, 6)]
    changes = [(s, rnd.randint(1, 8), rnd.choice(["x", "y", None])) for s in rnd.sample(range(40), 15)]
    state = {k: (s, v) for k, s, v in table}
    accepted = {}
    for seq, k, status in sorted(changes):
        if k in state:
            state[k] = (status, state[k][1])
            accepted[seq] = True
        else:
            accepted[seq] = False
    t = _df(spark, table, "id BIGINT, status STRING, v BIGINT")
    ch = _df(spark, changes, "seq BIGINT, id BIGINT, status STRING")
    new, outcome = ops.update_by_key(t, ch, "id", ["status"])
    assert {r["seq"]: r["accepted"] for r in outcome.collect()} == accepted
    assert {r["id"]: (r["status"], r["v"]) for r in new.collect()} == state


@pytest.mark.parametrize("seed", SEEDS)
def test_claim_promotions_sequential(spark, seed):
    rnd = random.Random(seed)
    promos = _df(spark, [(1, datetime.date(2024, 6, 30)), (2, datetime.date(2024, 12, 31))],
                 "promotion_id BIGINT, valid_until DATE")
    had = [(1, 2)]
    reqs = []
    for s in rnd.sample(range(60), 20):
        day = rnd.choice([datetime.datetime(2024, 6, 1), datetime.datetime(2024, 7, 1), datetime.datetime(2025, 1, 1)])
        reqs.append((s, rnd.randint(1, 3), rnd.randint(1, 3), day))
    until = {1: datetime.date(2024, 6, 30), 2: datetime.date(2024, 12, 31)}
    claimed = set(had)
    expected = {}
    for seq, u, p, t in sorted(reqs):
        if p not in until:
            expected[seq] = "not_found"
        elif (u, p) in claimed:
            expected[seq] = "already_claimed"
        elif t.date() > until[p]:
            expected[seq] = "expired"
        else:
            expected[seq] = None
            claimed.add((u, p))
    claims = _df(spark, [(u, p, None, False) for u, p in had],
                 "user_id BIGINT, promotion_id BIGINT, claimed_at TIMESTAMP_NTZ, used BOOLEAN")
    r = _df(spark, reqs, "seq BIGINT, user_id BIGINT, promotion_id BIGINT, event_time TIMESTAMP_NTZ")
    new_claims, outcome = ops.claim_promotions(claims, promos, r)
    assert {row["seq"]: row["reason"] for row in outcome.collect()} == expected
    assert {(row["user_id"], row["promotion_id"]) for row in new_claims.collect()} == claimed


@pytest.mark.parametrize("seed", SEEDS)
def test_reassign_agents_sequential(spark, seed):
    rnd = random.Random(seed)
    deliveries = [(d, d * 10, rnd.choice([1, 2, None]), "Assigned", None, None) for d in range(1, 5)]
    agents = [(a, f"agent {a}", "available") for a in range(1, 6)]
    reqs = [(s, rnd.randint(1, 6), rnd.randint(1, 5)) for s in rnd.sample(range(50), 10)]
    cur = {d: a for d, _, a, *_ in deliveries}
    status = {a: s for a, _, s in agents}
    acc = {}
    for seq, d, new in sorted(reqs):
        if d not in cur:
            acc[seq] = False
            continue
        acc[seq] = True
        if cur[d] is not None and cur[d] in status:
            status[cur[d]] = "available"
        cur[d] = new
        status[new] = "on delivery"
    ddf = _df(spark, deliveries, "delivery_id BIGINT, order_id BIGINT, agent_id BIGINT, status STRING, "
                                 "pickup_time TIMESTAMP_NTZ, delivery_time TIMESTAMP_NTZ")
    adf = _df(spark, agents, "agent_id BIGINT, name STRING, status STRING")
    rdf = _df(spark, reqs, "seq BIGINT, delivery_id BIGINT, new_agent_id BIGINT")
    new_d, new_a, outcome = ops.reassign_agents(ddf, adf, rdf)
    assert {r["seq"]: r["accepted"] for r in outcome.collect()} == acc
    assert {r["delivery_id"]: r["agent_id"] for r in new_d.collect()} == cur
    assert {r["agent_id"]: r["status"] for r in new_a.collect()} == status


@pytest.mark.parametrize("seed", SEEDS)
def test_agent_switch_log_sequential(spark, seed):
    rnd = random.Random(seed)
    orders = [(o, rnd.choice([None, 7, 8])) for o in range(1, 5)]
    reqs = [(s, rnd.randint(1, 6), rnd.randint(1, 9)) for s in rnd.sample(range(50), 12)]
    cur = dict(orders)
    log = set()
    rejected = set()
    for seq, o, new in sorted(reqs):
        if o not in cur:
            rejected.add(seq)
            continue
        log.add((seq, o, cur[o], new))
        cur[o] = new
    odf = _df(spark, orders, "order_id BIGINT, assigned_agent_id BIGINT")
    rdf = _df(spark, reqs, "seq BIGINT, order_id BIGINT, new_agent_id BIGINT")
    got_log, final, rej = ops.agent_switch_log(odf, rdf)
    assert {(r["seq"], r["order_id"], r["previous_agent_id"], r["new_agent_id"]) for r in got_log.collect()} == log
    assert {r["order_id"]: r["assigned_agent_id"] for r in final.collect()} == cur
    assert {r["seq"] for r in rej.collect()} == rejected


def test_onboard_agents_rules(spark):
    # made-up people and contact details for the test
    users = _df(spark, [(1, "Asha Rao", "9000000001", "asha@x.io"), (2, "Ben Li", "9000000002", "ben@x.io"),
                        (3, "Ben Li", "9000000002", "ben@x.io"), (4, "Chen Wu", "9000000004", "chen@x.io")],
                "user_id BIGINT, full_name STRING, phone_number STRING, email STRING")
    agents = _df(spark, [(4, "Chen Wu", "available")], "agent_id BIGINT, name STRING, status STRING")
    reqs = _df(spark, [(1, "Asha Rao", "9000000001", "asha@x.io"), (2, "Asha Rao", "9000000001", "asha@x.io"),
                       (3, "Ben Li", "9000000002", "ben@x.io"), (4, "Chen Wu", "9000000004", "chen@x.io"),
                       (5, "Nobody", "0", "none@x.io"), (6, "Asha Rao", "9000000009", "asha@x.io")],
               "seq BIGINT, name STRING, phone_number STRING, email STRING")
    new_agents, outcome = ops.onboard_agents(agents, users, reqs)
    got = {r["seq"]: r["reason"] for r in outcome.collect()}
    assert got == {1: None, 2: "duplicate_request", 3: "ambiguous_user", 4: "already_agent", 5: "no_user",
                   6: "no_user"}
    assert sorted(r["agent_id"] for r in new_agents.collect()) == [1, 4]


@pytest.mark.parametrize("seed", SEEDS)
def test_cancel_and_assign_sequential(spark, seed):
    rnd = random.Random(seed)
    orders = [(o, rnd.choice(["Pending", "Completed", " cancelled", "Canceled", "Preparing"])) for o in range(1, 7)]
    reqs = [(s, rnd.randint(1, 8)) for s in rnd.sample(range(40), 12)]
    status = dict(orders)
    expected = {}
    for seq, o in sorted(reqs):
        ok = o in status and status[o].strip().lower() not in ("completed", "cancelled", "canceled")
        expected[seq] = ok
        if ok:
            status[o] = "Cancelled"
    odf = _df(spark, orders, "order_id BIGINT, order_status STRING")
    got = {r["seq"]: r["accepted"] for r in ops.cancel_orders(odf, _df(spark, reqs, "seq BIGINT, order_id BIGINT")).collect()}
    assert got == expected

    dels = [(o, rnd.choice(["Unassigned", "Assigned", " unassigned "])) for o in range(1, 5)]
    areqs = [(s, rnd.randint(1, 6), rnd.randint(1, 3)) for s in rnd.sample(range(40), 10)]
    dstat = dict(dels)
    want = {}
    for seq, o, a in sorted(areqs):
        ok = o not in dstat or dstat[o].strip().lower() == "unassigned"
        want[seq] = (ok, "Assigned" if ok else dstat[o])
        if ok:
            dstat[o] = "Assigned"
    ddf = _df(spark, dels, "order_id BIGINT, status STRING")
    out = ops.assign_agents(ddf, _df(spark, areqs, "seq BIGINT, order_id BIGINT, agent_id BIGINT")).collect()
    assert {r["seq"]: (r["accepted"], r["delivery_status"]) for r in out} == want


def test_add_to_cart_rules(spark):
    menu = _df(spark, [(1,), (2,)], "item_id BIGINT")
    cart = _df(spark, [(10, 7, 1, 2, Decimal("5.00"))],
               "cart_id BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT, price DECIMAL(18,2)")
    adds = _df(spark, [(1, 11, 7, 1, 3, Decimal("6.00")), (2, 12, 7, 2, None, Decimal("4.00")),
                       (3, 13, 7, 3, 1, Decimal("4.00")), (4, 14, 8, 2, 1, Decimal("0.00")),
                       (5, 15, 8, 2, 2, Decimal("4.50")), (6, 16, 8, None, 1, Decimal("1.00"))],
               "seq BIGINT, cart_id BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT, price DECIMAL(18,2)")
    new_cart, outcome = ops.add_to_cart(cart, adds, menu)
    assert {r["seq"]: r["reason"] for r in outcome.collect()} == {
        1: None, 2: None, 3: "unknown_item", 4: "bad_price", 5: None, 6: "unknown_item"}
    got = {(r["customer_id"], r["item_id"]): (r["quantity"], r["price"], r["first_cart_id"]) for r in new_cart.collect()}
    assert got == {(7, 1): (5, Decimal("5.00"), 10), (7, 2): (1, Decimal("4.00"), 12),
                   (8, 2): (2, Decimal("4.50"), 15)}


def test_investigations_latest_event_decides(spark):
    orders = _df(spark, [(1,), (2,), (3,)], "order_id BIGINT")
    t = datetime.datetime(2024, 5, 1, 10, 0)
    ev = _df(spark, [(1, 1, "open", "n1", t), (2, 1, "flag", "bad", t), (3, 2, "approve", "fine", t),
                     (4, 3, "open", None, t), (5, 9, "open", None, t)],
             "seq BIGINT, order_id BIGINT, action STRING, notes STRING, event_time TIMESTAMP_NTZ")
    got = {r["order_id"]: (r["order_status"], r["notes"]) for r in ops.apply_investigations(orders, ev).collect()}
    assert got == {1: ("Investigation flagged", "bad"), 2: ("Investigation approved", "fine"),
                   3: ("Under Investigation", None)}


def test_append_rows_checks_and_ids(spark):
    table = _df(spark, [(5, 50, "Assigned")], "delivery_id BIGINT, order_id BIGINT, status STRING")
    rows = _df(spark, [(1, 60, None), (2, None, "Assigned"), (3, 70, "Assigned")],
               "seq BIGINT, order_id BIGINT, status STRING")
    new, outcome = ops.append_rows(table, rows, "delivery_id", ["order_id"], {"status": "Unassigned"})
    got = {r["delivery_id"]: (r["order_id"], r["status"]) for r in new.collect()}
    assert got == {5: (50, "Assigned"), 6: (60, "Unassigned"), 8: (70, "Assigned")}
    assert {r["seq"]: r["reason"] for r in outcome.collect()} == {1: None, 2: "missing:order_id", 3: None}


def test_delete_by_key_removes_children(spark):
    menu = _df(spark, [(1, "a"), (2, "b")], "item_id BIGINT, name STRING")
    links = _df(spark, [(1, 1), (1, 2), (2, 1)], "item_id BIGINT, preference_id BIGINT")
    kept, (kept_links,) = ops.delete_by_key(menu, _df(spark, [(1,)], "item_id BIGINT"), "item_id",
                                            [(links, "item_id")])
    assert [r["item_id"] for r in kept.collect()] == [2]
    assert [(r["item_id"], r["preference_id"]) for r in kept_links.collect()] == [(2, 1)]


def test_update_by_key_stamps_modified_time(spark):
    t0 = datetime.datetime(2024, 1, 1)
    menu = _df(spark, [(1, "Tea", Decimal("20.00"), t0), (2, "Coffee", Decimal("30.00"), t0)],
               "item_id BIGINT, name STRING, price DECIMAL(18,2), modified_at TIMESTAMP_NTZ")
    t1, t2 = datetime.datetime(2024, 2, 1), datetime.datetime(2024, 3, 1)
    ch = _df(spark, [(1, 1, Decimal("22.00"), t1), (2, 1, Decimal("25.00"), t2), (3, 9, Decimal("1.00"), t1)],
             "seq BIGINT, item_id BIGINT, price DECIMAL(18,2), event_time TIMESTAMP_NTZ")
    new, outcome = ops.update_by_key(menu, ch, "item_id", ["price"], stamp="modified_at")
    got = {r["item_id"]: (r["price"], r["modified_at"]) for r in new.collect()}
    assert got == {1: (Decimal("25.00"), t2), 2: (Decimal("30.00"), t0)}
    assert {r["seq"]: r["reason"] for r in outcome.collect()} == {1: None, 2: None, 3: "unknown_key"}


def test_add_menu_items_links_each_preference(spark):
    schema = ("item_id BIGINT, name STRING, description STRING, price DECIMAL(18,2), category_id BIGINT, "
              "available BOOLEAN, image_url STRING, created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ")
    menu = _df(spark, [(5, "Tea", None, Decimal("20.00"), 1, True, None, None, None)], schema)
    links = _df(spark, [(5, 1)], "item_id BIGINT, preference_id BIGINT")
    rows = _df(spark, [(1, "Chai", Decimal("25.00"), [1, 2, 2]), (2, None, Decimal("9.00"), [3]),
                       (3, "Lassi", Decimal("40.00"), [])],
               "seq BIGINT, name STRING, price DECIMAL(18,2), preference_ids ARRAY<BIGINT>")
    new_menu, new_links, outcome = ops.add_menu_items(menu, links, rows, "2024-05-01 09:00:00")
    items = {r["item_id"]: (r["name"], r["available"]) for r in new_menu.collect()}
    assert items == {5: ("Tea", True), 6: ("Chai", True), 8: ("Lassi", True)}
    assert sorted((r["item_id"], r["preference_id"]) for r in new_links.collect()) == [(5, 1), (6, 1), (6, 2)]
    assert {r["seq"]: r["accepted"] for r in outcome.collect()} == {1: True, 2: False, 3: True}


def test_active_promotions_and_labels(spark):
    promos = _df(spark, [(1, "A", "P1", Decimal("10.00"), "percentage", datetime.date(2024, 12, 1), datetime.date(2024, 12, 31)),
                         (2, "B", "P2", Decimal("100.00"), "fixed", datetime.date(2024, 12, 31), datetime.date(2025, 1, 31)),
                         (3, "C", "P3", Decimal("5.00"), "fixed", datetime.date(2024, 1, 1), datetime.date(2024, 12, 30))],
                 "promotion_id BIGINT, title STRING, promo_code STRING, discount_amount DECIMAL(18,2), "
                 "discount_type STRING, valid_from DATE, valid_until DATE")
    users = _df(spark, [(1,), (2,)], "user_id BIGINT")
    claims = _df(spark, [(1, 2, None, False)], "user_id BIGINT, promotion_id BIGINT, claimed_at TIMESTAMP_NTZ, used BOOLEAN")
    got = {(r["user_id"], r["promotion_id"]): (r["discount"], r["is_claimed"])
           for r in ops.active_promotions(users, promos, claims, "2024-12-31").collect()}
    assert got == {(1, 1): ("10% off", False), (1, 2): ("₹100.00 off", True),
                   (2, 1): ("10% off", False), (2, 2): ("₹100.00 off", False)}
