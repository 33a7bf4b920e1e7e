"""Cart edits as functions of a cart line that can be merged before they meet it.

A line's edits do one of few things, whatever their number. To a line that was
there before, they set or raise its quantity, or they remove it. Where there
was none, or it has been removed, they may leave a new line. So two edits, or
two runs of edits, merge into one value of the same form (see ``merge``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealpath.operators.in_order import merged_changes

KEYS = ["customer_id", "item_id"]

#: ``fresh``: the line that the edits leave where there was none. ``kept``: an earlier line is still there,
#: with its price and a quantity of ``quantity`` (its own if NULL) plus ``more``.
EDIT = "struct<fresh:struct<quantity:bigint,price:decimal(18,2),seq:bigint>,kept:boolean,quantity:bigint,more:bigint>"


def nothing() -> Column:
    return F.from_json(F.lit('{"kept":true,"more":0}'), EDIT)


def edit_function() -> Column:
    """What one valid edit does."""
    n = F.col("quantity").cast("bigint")
    added = F.coalesce(n, F.lit(1).cast("bigint"))
    add = F.struct(F.struct(added.alias("quantity"), F.col("price").cast("decimal(18,2)").alias("price"), F.col("seq").alias("seq")).alias("fresh"),
                   F.lit(True).alias("kept"), F.lit(None).cast("bigint").alias("quantity"), added.alias("more"))
    change = F.struct(F.lit(None).alias("fresh"), (n > 0).alias("kept"), n.alias("quantity"), F.lit(0).alias("more"))
    return F.when(F.col("action") == "add", add.cast(EDIT)).otherwise(change.cast(EDIT))


def changed_quantity(edit: Column, quantity: Column) -> Column:
    return F.coalesce(edit["quantity"], quantity) + edit["more"]


def merge(first: Column, then: Column) -> Column:
    """One edit that does what ``first`` does, and ``then`` what comes after it."""
    line = first["fresh"]
    changed = F.struct(changed_quantity(then, line["quantity"]).alias("quantity"), line["price"].alias("price"), line["seq"].alias("seq"))
    return F.struct(
        F.when(line.isNotNull() & then["kept"], changed).otherwise(then["fresh"]).alias("fresh"),
        (first["kept"] & then["kept"]).alias("kept"),
        F.coalesce(then["quantity"], first["quantity"]).alias("quantity"),
        F.when(then["quantity"].isNotNull(), then["more"]).otherwise(first["more"] + then["more"]).alias("more")).cast(EDIT)


def judge_cart_edits(edits: DataFrame) -> DataFrame:
    """The edits with ``accepted`` and ``reason``; whether one is valid doesn't depend on the cart."""
    reason = (F.when(F.col("customer_id").isNull() | F.col("item_id").isNull(), "no_line")
              .when(F.col("action") == "add", F.when(F.coalesce(F.col("price") == 0, F.lit(True)), "no_price"))
              .when(F.col("action") == "set", F.when(F.coalesce(F.col("quantity") < 0, F.lit(True)), "bad_quantity"))
              .otherwise("unknown_action"))
    return edits.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def changed_cart(cart: DataFrame, judged: DataFrame) -> DataFrame:
    """The cart after all accepted edits: one line per customer and item.

    Stored lines of one customer and item are merged first, at the price and
    with the id of the first. New lines get ids above all stored ones. Lines
    without a customer or an item are left out.
    """
    lines = cart.where("customer_id is not null and item_id is not null").groupBy(*KEYS).agg(
        F.sum("quantity").cast("bigint").alias("_quantity"), F.min_by("price", "cart_id").alias("_price"), F.min("cart_id").alias("_id"))
    changes = merged_changes(judged.where("accepted"), KEYS, edit_function(), nothing(), merge)
    top = cart.agg(F.coalesce(F.max("cart_id"), F.lit(0)).alias("_top"))
    stays = F.col("_id").isNotNull() & F.coalesce(F.col("change.kept"), F.lit(True))
    quantity = F.when(F.col("change").isNull(), F.col("_quantity")).otherwise(changed_quantity(F.col("change"), F.col("_quantity")))
    # The top id is one row, so sending it everywhere is bounded by construction.
    return (lines.join(changes, KEYS, "full").crossJoin(F.broadcast(top)).where(stays | F.col("change.fresh").isNotNull())
            .select(F.when(stays, F.col("_id")).otherwise(F.col("_top") + F.col("change.fresh.seq") + 1).alias("cart_id"), *KEYS,
                    F.when(stays, quantity).otherwise(F.col("change.fresh.quantity")).alias("quantity"),
                    F.when(stays, F.col("_price")).otherwise(F.col("change.fresh.price")).alias("price")))
