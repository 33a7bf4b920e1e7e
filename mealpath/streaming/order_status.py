"""Order status requests applied as a stream, one output row per request.

The state of every order (stored status, latest delivery, whether it was picked
up) is loaded once, when the stream first starts, and then kept by the stream.
So a batch costs what its own rows cost, whatever the number of stored orders.
Orders and deliveries exported later can be streamed in beside the requests.

State never expires: completed orders must keep rejecting requests. It is held
in blocks of neighbouring order ids, because reading and writing a state costs
far more than applying a request. Within a micro-batch an order's requests are
applied in ``seq`` order; a late request applies when it arrives. The Parquet
sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from mealpath.operators.delivery import last_delivery
from mealpath.session import run_dir
from mealpath.sources.tables import table_by
from mealpath.streaming.sources import stream_folder, stream_table

OUTPUT_SCHEMA = "seq LONG, order_id LONG, event STRING, accepted BOOLEAN, order_status STRING"
STATE_SCHEMA = ("order_id ARRAY<LONG>, known ARRAY<BOOLEAN>, order_status ARRAY<STRING>, delivery_id ARRAY<LONG>, "
                "picked_up ARRAY<BOOLEAN>")
BLOCK_IDS = 256
NO_DELIVERY = -1
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# What a row of the stream tells, in the order in which a batch applies them.
ORDER, DELIVERY, REQUEST = 0, 1, 2

ORDER_LABELS = {"order_confirmed": "Order Confirmed", "preparing": "Preparing",
                "out_for_delivery": "Out for Delivery", "Delivered": "Completed", "cancelled": "Cancelled"}


@dataclass
class OrderState:
    """What the stream knows of an order; ``known`` is False while only its delivery has arrived."""

    known: bool = False
    order_status: str | None = None
    delivery_id: int = NO_DELIVERY
    picked_up: bool = False

    def request(self, event: str, has_reason: bool, has_time: bool) -> bool:
        """Apply one status request; True when accepted."""
        if not self.known or (self.order_status or "").strip().lower() == "completed" or event not in ORDER_LABELS:
            return False
        if (event == "Delivered" and not self.picked_up) or (event == "cancelled" and not has_reason):
            return False
        if event == "out_for_delivery" and self.delivery_id != NO_DELIVERY:
            self.picked_up = has_time
        self.order_status = ORDER_LABELS[event]
        return True

    def deliver(self, delivery_id: int, picked_up: bool) -> None:
        """Follow a delivery that arrived, unless a newer one is known."""
        if delivery_id > self.delivery_id:
            self.delivery_id, self.picked_up = delivery_id, picked_up


class OrderBlocks(StatefulProcessor):
    """Applies the rows of a block of orders to the states of these orders."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("orders", STATE_SCHEMA)

    def read(self) -> dict[int, OrderState]:
        held = self.held.get() if self.held.exists() else None
        return {order_id: OrderState(*state) for order_id, *state in zip(*held)} if held else {}

    def write(self, orders: dict[int, OrderState]) -> None:
        if orders:
            self.held.update(tuple(map(list, zip(*((order_id, *astuple(state)) for order_id, state in orders.items())))))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        orders = self.read()
        for order_id, *state in initialState[["order_id", "order_status", "delivery_id", "picked_up"]].itertuples(index=False):
            orders[int(order_id)] = OrderState(True, *state)
        self.write(orders)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        orders, named, out = self.read(), key[1], []
        for row in pd.concat(rows).sort_values(["kind", "seq"]).itertuples():
            # Requests without an order id have blocks of their own, which hold no orders.
            state = orders.get(row.order_id) if named else None
            if row.kind == REQUEST:
                accepted = state is not None and state.request(row.event, row.has_reason, row.has_time)
                out.append((row.seq, row.order_id if named else None, row.event, accepted, state.order_status if state else None))
                continue
            state = orders.setdefault(int(row.order_id), OrderState())
            if row.kind == DELIVERY:
                state.deliver(int(row.seq), row.has_time)
            elif not state.known:  # of a known order, the requests tell the status
                state.known, state.order_status = True, row.event
        self.write(orders)
        if out:
            yield pd.DataFrame(out, columns=["seq", "order_id", "event", "accepted", "order_status"])

    def close(self) -> None:
        pass


def start_state(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Start state per order: stored status, latest delivery and whether that was picked up."""
    latest = last_delivery(deliveries.select("delivery_id", "order_id", "pickup_time"))
    return (orders.where(F.col("order_id").isNotNull()).join(latest, "order_id", "left")
            .select("order_id", "order_status", F.coalesce("delivery_id", F.lit(NO_DELIVERY).cast("bigint")).alias("delivery_id"),
                    F.col("pickup_time").isNotNull().alias("picked_up")))


def _rows(df: DataFrame, kind: int, seq: str, text: str | None, time: str | None) -> DataFrame:
    reason = F.coalesce(F.trim("reason") != "", F.lit(False)) if kind == REQUEST else F.lit(False)
    return df.select(F.lit(kind).alias("kind"), F.col(seq).alias("seq"), "order_id",
                     (F.col(text) if text else F.lit(None).cast("string")).alias("event"), reason.alias("has_reason"),
                     (F.col(time).isNotNull() if time else F.lit(False)).alias("has_time"))


def _by_block(df: DataFrame, spread: str):
    """Group by blocks of order ids; rows without one are spread by another column."""
    named = F.col("order_id").isNotNull()
    return (df.withColumn("block", F.when(named, F.floor(F.col("order_id") / BLOCK_IDS)).otherwise(F.pmod(F.col(spread), F.lit(1024))))
            .withColumn("named", named).groupBy("block", "named"))


def start_status_stream(spark: SparkSession, events: DataFrame, start: DataFrame, out: str, trigger: dict | None = None,
                        new_orders: DataFrame | None = None, new_deliveries: DataFrame | None = None):
    """Start the stream, or resume it from its checkpoint under ``out``.

    ``start`` (see :func:`start_state`) is read only when the stream first
    starts. ``new_orders`` and ``new_deliveries`` are streams of rows exported
    since; within a batch they count before the requests. A resumed stream
    must be given the same streams as before.
    """
    parts = [_rows(events.dropDuplicates(["seq"]), REQUEST, "seq", "event", "event_time")]
    if new_orders is not None:
        parts.append(_rows(new_orders.where("order_id IS NOT NULL"), ORDER, "order_id", "order_status", None))
    if new_deliveries is not None:
        parts.append(_rows(new_deliveries.where("order_id IS NOT NULL"), DELIVERY, "delivery_id", None, "pickup_time"))
    result = _by_block(reduce(DataFrame.unionByName, parts), "seq").transformWithStateInPandas(
        OrderBlocks(), OUTPUT_SCHEMA, "Append", "None", initialState=_by_block(start, "order_id"))
    writer = (result.writeStream.format("parquet").option("path", f"{out}/transitions")
              .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append"))
    # A query keeps the settings that it started with, so the session's own choice can be put back at once.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_order_status(spark: SparkSession, root: str, out: str | None = None,
                        events_folder: str | None = None) -> DataFrame:
    """Apply order_events as a stream; returns every request with its outcome."""
    out = out or run_dir(spark, "stream_order_status")
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id", "order_status"])
    deliveries = table_by(spark, root, "deliveries", "order_id", ["delivery_id", "order_id", "pickup_time"])
    events = (stream_folder(spark, events_folder, "order_events") if events_folder
              else stream_table(spark, root, "order_events"))
    q = start_status_stream(spark, events, start_state(orders, deliveries), out)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/transitions")
