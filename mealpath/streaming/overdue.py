"""A list of overdue deliveries, kept up to date from the stream of staff's status requests.

A pickup is closed by the order's next pickup, delivery or cancellation. It is
overdue if that comes too late, or hasn't come while the events have moved on
past the time allowed. An event may arrive late by any delay and change what
was listed, so the stream keeps every such event of an order, in blocks of
neighbouring order ids. A batch reworks only the orders that it names.

Each batch publishes the new list as a version of its own. It is merged from
the version before and the pickups that changed, so a batch that runs again
after a failure gives the same version.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from mealpath.session import run_dir
from mealpath.sources.sinks import publish, published_version, read_published
from mealpath.streaming.order_status import BLOCK_IDS, ROCKSDB, STATE_STORE
from mealpath.streaming.sources import stream_folder, stream_table

PICKUP = "out_for_delivery"
CLOSING = [PICKUP, "Delivered", "cancelled"]
ALLOWED = "INTERVAL 30 MINUTES"

EVENT_COLUMNS = ["seq", "order_id", "at", "pickup"]
STATE_SCHEMA = "seq ARRAY<LONG>, order_id ARRAY<LONG>, at ARRAY<LONG>, pickup ARRAY<BOOLEAN>"
CHANGE_SCHEMA = "seq LONG, order_id LONG, picked_up LONG, closed LONG, latest LONG"
OVERDUE_SCHEMA = "seq BIGINT, order_id BIGINT, picked_up_at TIMESTAMP_NTZ, due_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def closed_pickups(events: pd.DataFrame) -> pd.DataFrame:
    """The pickups among the events of some orders, each with the time of the order's next event, if any."""
    events = events.sort_values(["order_id", "at", "seq"])
    events["closed"] = events.groupby("order_id")["at"].shift(-1).astype("Int64") if len(events) else pd.Series(dtype="Int64")
    return events[events["pickup"]]


class PickupBlocks(StatefulProcessor):
    """Keeps the events of a block of orders, and yields the pickups of each order that a batch names."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("events", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(rows)
        latest = int(rows["at"].max())
        new = rows.loc[rows["counts"], EVENT_COLUMNS]
        changed = pd.DataFrame({"seq": [None], "order_id": [None], "at": [None], "closed": [None]}, dtype="Int64")
        if len(new):
            known = pd.DataFrame(dict(zip(EVENT_COLUMNS, self.held.get()))) if self.held.exists() else new[:0]
            events = pd.concat([known, new]).drop_duplicates("seq") if len(known) else new.drop_duplicates("seq")
            self.held.update(tuple(events[c].tolist() for c in EVENT_COLUMNS))
            found = closed_pickups(events[events["order_id"].isin(new["order_id"])])
            changed = pd.concat([changed, found[changed.columns].astype("Int64")])
        yield changed.rename(columns={"at": "picked_up"}).assign(latest=latest)

    def close(self) -> None:
        pass


def _time(micros: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {EPOCH})")


def start_overdue_stream(spark: SparkSession, events: DataFrame, out: str, trigger: dict | None = None):
    """Start the stream, or resume it from its checkpoint under ``out``. The list is published there as ``overdue``."""
    counts = F.col("event").isin(CLOSING) & F.col("order_id").isNotNull()
    rows = events.select("seq", F.coalesce("order_id", F.lit(0)).alias("order_id"), counts.alias("counts"), (F.col("event") == PICKUP).alias("pickup"),
                         F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, event_time)").alias("at"))
    changes = rows.withColumn("block", F.floor(F.col("order_id") / BLOCK_IDS)).groupBy("block").transformWithStateInPandas(
        PickupBlocks(), CHANGE_SCHEMA, "Update", "None")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session, path = batch.sparkSession, f"{out}/changes/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)  # once, as the rows come from the stream's state
        changed = session.read.schema(CHANGE_SCHEMA).parquet(path)
        clock = changed.agg(F.max("latest").alias("latest"))
        pickups = changed.where("seq IS NOT NULL").select("seq", "order_id", _time("picked_up").alias("picked_up_at"), _time("closed").alias("closed_at")) \
            .withColumn("due_at", F.expr(f"picked_up_at + {ALLOWED}"))
        before = published_version(session, out, batch_id)
        if before is not None:
            old = session.read.parquet(f"{out}/v={before}/pickups")
            pickups = pickups.unionByName(old.join(pickups.select("seq"), "seq", "left_anti"))
            clock = clock.unionByName(session.read.parquet(f"{out}/v={before}/clock")).agg(F.max("latest").alias("latest"))
        latest = clock.first().latest
        if latest is None:  # a batch without events changes nothing
            return
        pickups = pickups.where("closed_at IS NULL OR closed_at > due_at")
        overdue = pickups.where(F.col("closed_at").isNotNull() | (F.col("due_at") < _time(f"{latest}L")))
        publish(session, {"pickups": pickups, "clock": clock, "overdue": overdue.select("seq", "order_id", "picked_up_at", "due_at", "closed_at")},
                out, str(batch_id))

    writer = changes.writeStream.foreachBatch(merge).outputMode("update").option("checkpointLocation", f"{out}/_checkpoint")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_overdue_deliveries(spark: SparkSession, root: str, out: str | None = None, events_folder: str | None = None) -> DataFrame:
    """Watch order_events as a stream, and list every pickup that wasn't delivered in time."""
    out = out or run_dir(spark, "stream_overdue_deliveries")
    events = stream_folder(spark, events_folder, "order_events", 1) if events_folder else stream_table(spark, root, "order_events")
    start_overdue_stream(spark, events, out).awaitTermination()
    if published_version(spark, out) is None:  # no event has come yet
        return spark.createDataFrame([], OVERDUE_SCHEMA)
    return read_published(spark, out, "overdue")


STREAM_OVERDUE_DELIVERIES_SQL = """WITH e AS (SELECT DISTINCT seq, order_id, event, event_time FROM order_events),
c AS (SELECT *, lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time, seq) AS closed_at
      FROM e WHERE event IN ('out_for_delivery', 'Delivered', 'cancelled') AND order_id IS NOT NULL)
SELECT seq, order_id, event_time AS picked_up_at, event_time + INTERVAL 30 MINUTE AS due_at, closed_at FROM c
WHERE event = 'out_for_delivery' AND (closed_at > event_time + INTERVAL 30 MINUTE
      OR closed_at IS NULL AND event_time + INTERVAL 30 MINUTE < (SELECT max(event_time) FROM order_events))"""
