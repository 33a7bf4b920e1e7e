"""Replays against a model that applies one request at a time, on random sequences and on the given tables."""

import random
from decimal import Decimal

import pytest

from mealpath.operators import accounts, agent_requests, cart_edits, in_order
from mealpath.schemas import RAW_SCHEMAS
from mealpath.sources.tables import table


@pytest.fixture(params=[4, in_order.BLOCK])
def block(request, monkeypatch):
    """Small blocks, so that few requests already span several levels of them."""
    monkeypatch.setattr(in_order, "BLOCK", request.param)


def rows(df):
    return [r.asDict() for r in df.collect()]


def same(found, expected):
    def key(row):
        return [(v is None, str(v)) for v in row]
    assert sorted(found, key=key) == sorted(expected, key=key)


# --- accounts ---

def replay_accounts(users, requests):
    """(id or None for new users, email, name, phone, role, active) of every user left, and the rejected seqs."""
    kept = [[u["user_id"], u["email"], u["full_name"], u["phone_number"], u["role_id"], u["is_active"]] for u in users]
    rejected = set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        mine = [u for u in kept if u[1] == r["email"]]
        if r["action"] == "sign_up" and not mine:
            kept.append([None, r["email"], r["full_name"], r["phone_number"], None, False])
        elif r["action"] == "delete" and mine:
            kept = [u for u in kept if u[1] != r["email"]]
        elif r["action"] in ("confirm", "deactivate", "edit", "set_role") and mine:
            for u in mine:
                if r["action"] == "edit":
                    u[2:4] = r["full_name"], r["phone_number"]
                elif r["action"] == "set_role":
                    u[4] = r["role_id"]
                else:
                    u[5] = r["action"] == "confirm"
        else:
            rejected.add(r["seq"])
    return [tuple(u) for u in kept], rejected


def check_accounts(users, requests):
    judged = accounts.judge_account_requests(users, requests)
    stored = {u["user_id"] for u in rows(users)}
    found = rows(accounts.changed_users(users, judged))
    kept, rejected = replay_accounts(rows(users), rows(requests))
    ids = [u["user_id"] for u in found]
    assert len(set(ids)) == len(ids)
    same([(u["user_id"] if u["user_id"] in stored else None, *(u[c] for c in ("email", "full_name", "phone_number", "role_id", "is_active")))
          for u in found], kept)
    assert {r["seq"] for r in rows(judged) if not r["accepted"]} == rejected
    assert all((r["reason"] is None) == r["accepted"] for r in rows(judged))


@pytest.mark.parametrize("seed", [1, 2])
def test_accounts_in_order(spark, block, seed):
    """Made-up requests for few emails, so that each is deleted and signs up again."""
    draw = random.Random(seed)
    actions = ["sign_up", "confirm", "deactivate", "edit", "set_role", "delete", "Delete"]
    users = [(i, f"{'ab'[i % 2]}{i}@x", f"n{i}", None, None, None, None, True, None, None, 2, None) for i in range(4)]
    asked = [(seq, None, draw.choice(actions), draw.choice(["a0@x", "b1@x", "A0@x", "new@x"]), draw.choice(["N", None]), str(seq), draw.choice([1, None]))
             for seq in draw.sample(range(200), 120)]
    check_accounts(spark.createDataFrame(users, RAW_SCHEMAS["app_users"]), spark.createDataFrame(asked, RAW_SCHEMAS["account_requests"]))


@pytest.mark.parametrize("place", ["root", "odd_root"])
def test_accounts_of_the_tables(spark, request, place):
    path = request.getfixturevalue(place)
    check_accounts(table(spark, path, "app_users"), table(spark, path, "account_requests"))


# --- carts ---

def replay_cart(cart, edits):
    lines, rejected = {}, set()
    for c in sorted(cart, key=lambda c: c["cart_id"]):
        key = c["customer_id"], c["item_id"]
        if None not in key:
            quantity, price = lines.get(key, (0, c["price"]))
            lines[key] = quantity + c["quantity"], price
    for e in sorted(edits, key=lambda e: e["seq"]):
        key, n = (e["customer_id"], e["item_id"]), e["quantity"]
        if None not in key and e["action"] == "add" and e["price"]:
            n = 1 if n is None else n
            lines[key] = (lines[key][0] + n, lines[key][1]) if key in lines else (n, e["price"])
        elif None not in key and e["action"] == "set" and n is not None and n >= 0:
            if key in lines:
                lines[key] = n, lines[key][1]
                if not n:
                    del lines[key]
        else:
            rejected.add(e["seq"])
    return lines, rejected


def as_lines(cart):
    found = rows(cart)
    assert len({c["cart_id"] for c in found}) == len(found)
    return {(c["customer_id"], c["item_id"]): (c["quantity"], c["price"]) for c in found}


def check_cart(cart, edits):
    judged = cart_edits.judge_cart_edits(edits)
    lines, rejected = replay_cart(rows(cart), rows(edits))
    assert as_lines(cart_edits.changed_cart(cart, judged)) == lines
    assert {r["seq"] for r in rows(judged) if not r["accepted"]} == rejected


def made_up_edits(spark, seed):
    draw = random.Random(seed)
    cart = [(i, draw.randint(1, 3), draw.choice([1, 2, None]), draw.randint(-1, 3), Decimal(10 + i)) for i in range(8)]
    edits = [(seq, None, draw.randint(1, 4), draw.choice([1, 2, 3, None]), draw.choice(["add", "set", "add", "set", "SET"]),
              draw.choice([0, 1, 2, 3, -1, None]), draw.choice([Decimal(seq), Decimal(5), Decimal(0), None])) for seq in draw.sample(range(300), 150)]
    return spark.createDataFrame(cart, RAW_SCHEMAS["cart_entries"]), spark.createDataFrame(edits, RAW_SCHEMAS["cart_edits"])


@pytest.mark.parametrize("seed", [1, 2])
def test_cart_edits_in_order(spark, block, seed):
    check_cart(*made_up_edits(spark, seed))


def test_two_runs_of_edits_equal_one(spark):
    cart, edits = made_up_edits(spark, 3)
    judged = cart_edits.judge_cart_edits(edits)
    half = cart_edits.changed_cart(cart, judged.where("seq < 150"))
    assert as_lines(cart_edits.changed_cart(half, judged.where("seq >= 150"))) == as_lines(cart_edits.changed_cart(cart, judged))


@pytest.mark.parametrize("place", ["root", "odd_root"])
def test_cart_edits_of_the_tables(spark, request, place):
    path = request.getfixturevalue(place)
    check_cart(table(spark, path, "cart_entries"), table(spark, path, "cart_edits"))


# --- agents ---

def replay_agents(agents, orders, deliveries, requests):
    known, last = {o["order_id"] for o in orders}, {}
    for d in sorted(deliveries, key=lambda d: d["delivery_id"]):
        last[d["order_id"]] = [d["status"], d["agent_id"]]
    state = {a["agent_id"]: [a["name"], a["status"], 0, 0] for a in agents}
    status, taken, released, switches, rejected = {}, {}, {}, [], set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        order, agent, d = r["order_id"], r["agent_id"], last.get(r["order_id"])
        if r["action"] == "assign" and order in known and (d is None or d[0].strip().lower() == "unassigned"):
            last[order] = ["Assigned", agent]
        elif r["action"] == "reassign" and order in known and d is not None:
            switches.append((r["seq"], order, d[1], agent))
            if d[1] is not None:
                status[d[1]] = "available"
                released[d[1]] = released.get(d[1], 0) + 1
            d[1] = agent
        elif r["action"] == "set_status" and r["status"] is not None:
            status[agent] = r["status"]
            continue
        else:
            rejected.add(r["seq"])
            continue
        status[agent] = "on delivery"
        taken[agent] = taken.get(agent, 0) + 1
    return ([(a, s[0], status.get(a, s[1]), taken.get(a, 0), released.get(a, 0)) for a, s in state.items()],
            {o: tuple(d) for o, d in last.items()}, switches, rejected)


def check_agents(agents, orders, deliveries, requests):
    judged = agent_requests.judge_agent_requests(orders, deliveries, requests)
    totals, last, switches, rejected = replay_agents(*map(rows, (agents, orders, deliveries, requests)))
    same([tuple(r.values()) for r in rows(agent_requests.agent_totals(agents, judged))], totals)
    same([tuple(r.values()) for r in rows(agent_requests.agent_switches(judged))], switches)
    assert {r["seq"] for r in rows(judged) if not r["accepted"]} == rejected
    found = {}
    changed = rows(agent_requests.changed_deliveries(deliveries, judged))
    assert len({d["delivery_id"] for d in changed}) == len(changed)
    for d in sorted(changed, key=lambda d: d["delivery_id"]):
        found[d["order_id"]] = (d["status"], d["agent_id"])
    assert found == last


@pytest.mark.parametrize("seed", [1, 2])
def test_agent_requests_in_order(spark, block, seed):
    draw = random.Random(seed)
    agents = [(i, f"agent {i}", "available") for i in range(5)]
    deliveries = [(i, draw.randint(1, 12), draw.choice([None, 1, 2]), draw.choice(["Unassigned", " unassigned", "Cancelled", "Assigned"]), None, None)
                  for i in range(12)]
    asked = [(seq, None, action := draw.choice(["assign", "reassign", "reassign", "set_status", "release"]),
              None if action == "set_status" else draw.choice([*range(1, 15), None]), draw.randint(0, 6), draw.choice(["off duty", None]))
             for seq in draw.sample(range(300), 150)]
    orders = spark.createDataFrame([(i,) for i in range(1, 13)], "order_id BIGINT")
    check_agents(spark.createDataFrame(agents, RAW_SCHEMAS["agents"]), orders, spark.createDataFrame(deliveries, RAW_SCHEMAS["deliveries"]),
                 spark.createDataFrame(asked, RAW_SCHEMAS["agent_requests"]))


@pytest.mark.parametrize("place", ["root", "odd_root"])
def test_agent_requests_of_the_tables(spark, request, place):
    path = request.getfixturevalue(place)
    check_agents(*(table(spark, path, name) for name in ("agents", "food_orders", "deliveries", "agent_requests")))


# --- jobs ---
