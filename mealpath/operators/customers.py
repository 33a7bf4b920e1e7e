"""What is known about each customer, and what to offer them next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealpath.functions.dates import strict_date

MONEY = "decimal(28,2)"
TERM = 1_000_000

#: Item pairs that a task holds when it scores customers.
PAIRS = 2_000_000

#: Terms, and sums of them, that a task works on at once.
CELLS = 4_000_000


def customer_profiles(users: DataFrame, orders: DataFrame, lines: DataFrame, feedback: DataFrame, carts: DataFrame) -> DataFrame:
    """One row per user: orders, spend, favourite item, ratings and open cart.

    Feedback is reduced to one row per order before it meets the orders, and
    lines never meet the totals, so that nothing is counted twice. A customer
    with very many orders is summed up in every map task first.
    """
    rated = feedback.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"), F.sum("rating").alias("_sum"))
    day = strict_date("order_date")
    history = orders.join(rated, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("spend"), F.min(day).alias("first_order"),
        F.max(day).alias("last_order"), F.sum("_n").alias("feedback_count"),
        F.try_divide(F.sum("_sum"), F.sum("_rated")).cast("double").alias("avg_rating"))
    bought = (lines.where("item_id IS NOT NULL").join(orders.select("order_id", "customer_id"), "order_id")
              .groupBy("customer_id", "item_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units")))
    favourite = bought.groupBy("customer_id").agg(
        F.max_by("item_id", F.struct("_units", -F.col("item_id"))).alias("favourite_item"))
    cart = carts.groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("cart_value"))
    found = users.select("user_id", F.col("user_id").alias("customer_id"))
    for part in (history, favourite, cart):
        found = found.join(part, "customer_id", "left")
    count, money = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    return found.select(
        "user_id", F.coalesce("orders", count).alias("orders"), F.coalesce(F.col("spend").cast(MONEY), money).alias("spend"),
        "first_order", "last_order", "favourite_item", F.coalesce("feedback_count", count).alias("feedback_count"), "avg_rating",
        F.coalesce(F.col("cart_value").cast(MONEY), money).alias("cart_value"))


def item_pairs(lines: DataFrame) -> DataFrame:
    """(item_id, other_id, orders): how many orders hold both items; an item paired with itself gives its own orders.

    Equal baskets are counted before their pairs are made, so the pairs grow
    with the different baskets and not with the orders.
    """
    held = lines.where("quantity > 0 AND order_id IS NOT NULL AND item_id IS NOT NULL")
    baskets = (held.groupBy("order_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    return (baskets.select("items", "n", F.explode("items").alias("item_id"))
            .select("item_id", F.explode("items").alias("other_id"), "n")
            .groupBy("item_id", "other_id").agg(F.sum("n").alias("orders")))


def best_offers(bought: pa.Table, terms: pa.Table, top: int) -> pa.Table:
    """Per customer, the ``top`` best sums of the terms of their items, leaving out the items themselves.

    ``bought`` has (customer_id, item_id), ``terms`` a row per item with the lists ``others`` and ``terms``.
    """
    items, lists = terms["item_id"].to_numpy(), [terms[c].combine_chunks() for c in ("others", "terms")]
    sizes = lists[0].value_lengths().to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    others, code = np.unique(lists[0].flatten().to_numpy(), return_inverse=True)
    worth = lists[1].flatten().to_numpy()
    order = np.argsort(items)
    customer, item = bought["customer_id"].to_numpy(), bought["item_id"].to_numpy()
    known = np.isin(item, items)
    customer, item = customer[known], item[known]
    by = np.argsort(customer, kind="stable")
    customer, item = customer[by], item[by]
    row = order[np.searchsorted(items, item, sorter=order)]
    ids, first = np.unique(customer, return_index=True)
    first = np.append(first, len(customer))
    work = np.concatenate(([0], np.cumsum(sizes[row])))[first]
    found, a = [], 0
    while a < len(ids):
        b = min(int(np.searchsorted(work, work[a] + CELLS, side="right")) - 1, a + CELLS // len(others))
        b = min(max(b, a + 1), len(ids))
        part = slice(first[a], first[b])
        who = np.repeat(np.arange(b - a), np.diff(first[a:b + 1]))
        size = sizes[row[part]]
        place = np.arange(size.sum()) + np.repeat(begins[row[part]] - np.cumsum(size) + size, size)
        used = np.zeros(len(others), dtype=bool)
        used[code[place]] = True
        column, offered = np.cumsum(used) - 1, others[used]
        score = np.bincount(np.repeat(who, size) * len(offered) + column[code[place]], worth[place], (b - a) * len(offered))
        score = score.astype(np.int64).reshape(b - a, -1)
        own = np.minimum(np.searchsorted(offered, item[part]), len(offered) - 1)
        has = offered[own] == item[part]
        score[who[has], own[has]] = 0
        # The larger score comes first, then the smaller item.
        rank = score * len(offered) + np.arange(len(offered))[::-1]
        best = np.argpartition(-rank, top - 1)[:, :top] if len(offered) > top else np.tile(np.arange(len(offered)), (b - a, 1))
        best_score = np.take_along_axis(score, best, 1)
        who, at = np.nonzero(best_score)
        found.append((ids[a:b][who], offered[best[who, at]], best_score[who, at]))
        a = b
    columns = [np.concatenate([part[i] for part in found]) if found else np.empty(0, np.int64) for i in range(3)]
    return pa.table(columns, ["customer_id", "other_id", "score"])


def recommendations(pairs: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame, top: int = 5, groups: int = 8) -> DataFrame:
    """Per customer, the ``top`` available items most often ordered together with items they have ordered.

    An item the customer has scores, for every other item, the share of its
    orders that hold the other one too, in millionths and rounded down.

    That is a product of two matrices, customers by items and items by items.
    It is made in blocks: each of the ``groups`` of customers meets each part
    of the menu in one task, which passes on only its best offers.
    """
    own = pairs.where("item_id = other_id").select("item_id", F.col("orders").alias("_all"))
    offered = menu.where("available").select(F.col("item_id").alias("other_id")).distinct()
    parts = -(-pairs.count() // PAIRS) or 1
    terms = (pairs.join(own, "item_id").join(offered, "other_id", "left_semi")
             .select("item_id", F.pmod(F.hash("other_id"), F.lit(parts)).alias("part"), F.struct("other_id", F.expr(f"({TERM} * orders) div _all").alias("term")).alias("one"))
             .groupBy("item_id", "part").agg(F.collect_list("one").alias("all"))
             .select("item_id", "part", F.col("all.other_id").alias("others"), F.col("all.term").alias("terms"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    bought = (lines.where("quantity > 0 AND item_id IS NOT NULL").select("order_id", "item_id")
              .join(orders.where("customer_id IS NOT NULL").select("order_id", "customer_id"), "order_id")
              .select("customer_id", "item_id").distinct()
              .select("customer_id", "item_id", F.pmod(F.hash("customer_id"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))

    def offers(bought: pa.Table, terms: pa.Table) -> pa.Table:
        return best_offers(bought, terms, top) if len(bought) and len(terms) else NO_OFFERS

    scores = bought.groupBy("group", "part").cogroup(terms.groupBy("group", "part")).applyInArrow(offers, "customer_id bigint, other_id bigint, score bigint")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other_id")
    return (scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
            .select("customer_id", "position", F.col("other_id").alias("item_id"), "score"))


NO_OFFERS = pa.table([pa.array([], pa.int64())] * 3, ["customer_id", "other_id", "score"])
