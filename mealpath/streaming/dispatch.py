"""First-come dispatch run on a timer over a stream of delivery and agent changes.

Each micro-batch carries upserts of deliveries and agents (whole rows keyed
by their id). The state carried between batches is only what dispatch needs:
the backlog (unassigned deliveries without an agent) and the agents. The
batch function loads the state published by the previous batch, applies the
changes (a delivery that is no longer waiting leaves the backlog), runs FIFO
dispatch, and publishes the new state under a version named by the batch id;
unmatched deliveries and agents are carried forward. A replayed batch
rewrites the same version. Agent changes are part of the stream so that a
freed agent triggers a batch. The backlog and the fleet bound the state, not
the size of the deliveries table.

Changes may carry a sequence number. Then a late one never undoes a later one
of the same agent or waiting delivery, and a delivery that is opened again
after it was paired is dispatched once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealpath.operators.dispatch import apply_dispatch, dispatch_fifo
from mealpath.functions.status import status_key
from mealpath.schemas import RAW_SCHEMAS
from mealpath.session import run_dir
from mealpath.sources.sinks import publish, published_version
from mealpath.sources.tables import table
from mealpath.streaming.sources import stream_table

DEFAULT_INTERVAL = "300 seconds"


def _schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def change_stream(deliveries: DataFrame, agents: DataFrame) -> DataFrame:
    """Deliveries and agents as one stream of tagged upserts.

    Where both have a ``seq``, it numbers the changes in the order in which
    they were made. Without it, changes count in the order of the batches.
    """
    ordered = "seq" in deliveries.columns and "seq" in agents.columns
    seq = (F.col("seq") if ordered else F.lit(None)).cast("bigint").alias("seq")
    kinds = {name: _schema(name).simpleString() for name in ("deliveries", "agents")}
    d = deliveries.select(F.lit("delivery").alias("kind"), seq, F.struct(*_schema("deliveries").names).alias("d"),
                          F.lit(None).cast(kinds["agents"]).alias("a"))
    a = agents.select(F.lit("agent").alias("kind"), seq, F.lit(None).cast(kinds["deliveries"]).alias("d"),
                      F.struct(*_schema("agents").names).alias("a"))
    return d.unionByName(a)


def _upsert(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The current rows with each key's last change, unless a later one has come before.

    Of several changes in one batch without an order, a busy version counts,
    so that nobody is sent out twice.
    """
    busy = ~status_key("status").isin("available", "unassigned")
    last = changes.groupBy(key).agg(F.max(F.struct("seq", busy.alias("busy"), F.struct(*changes.columns).alias("row"))).alias("one")).select("one.row.*")
    held = current.select(key, F.col("seq").alias("_held"))
    fresh = last.join(held, key, "left").where("_held is null or seq is null or seq > _held").select(*current.columns)
    return current.join(fresh.select(key), key, "left_anti").unionByName(fresh)


def waiting(deliveries: DataFrame) -> DataFrame:
    """Deliveries that still wait for an agent."""
    return deliveries.where((status_key("status") == "unassigned") & F.col("agent_id").isNull())


def run_batch(spark: SparkSession, batch: DataFrame, batch_id: int, orders: DataFrame, state_root: str) -> None:
    prev = published_version(spark, state_root, before=batch_id)
    if prev is None and batch_id > 0:
        raise RuntimeError(f"batch {batch_id} finds no earlier state under {state_root}")
    if "seq" not in batch.columns:
        batch = batch.withColumn("seq", F.lit(None).cast("bigint"))
    if prev is None:
        deliveries = spark.createDataFrame([], _schema("deliveries").add("seq", "long"))
        agents = spark.createDataFrame([], _schema("agents").add("seq", "long"))
    else:
        deliveries = spark.read.parquet(f"{state_root}/v={prev}/deliveries")
        agents = spark.read.parquet(f"{state_root}/v={prev}/agents")
    changed = batch.where(F.col("kind") == "delivery").select("d.*", "seq")
    if batch_id:  # a delivery that has been paired may be sent again as it was before; only a later change reopens it
        paired = spark.read.parquet(f"{state_root}/pairs").where(F.col("batch_id") < batch_id).select(
            F.col("delivery_id").alias("_id"), F.col("seq").alias("_paired"))
        reopened = F.coalesce(F.col("seq") > F.col("_paired"), F.lit(False))
        changed = changed.join(paired, (F.col("delivery_id") == F.col("_id")) & ~reopened, "left_anti")
    backlog = waiting(_upsert(deliveries, changed, "delivery_id"))
    orders = orders() if callable(orders) else orders
    agents = _upsert(agents, batch.where(F.col("kind") == "agent").select("a.*", "seq"), "agent_id")
    pairs = dispatch_fifo(backlog, orders, agents).join(backlog.select("delivery_id", "seq"), "delivery_id").select(
        "pair_no", "delivery_id", "order_id", "agent_id", "seq", F.lit(batch_id).cast("bigint").alias("batch_id"))
    pairs.write.mode("overwrite").parquet(f"{state_root}/pairs/batch={batch_id}")
    pairs = spark.read.parquet(f"{state_root}/pairs/batch={batch_id}")
    _, new_agents = apply_dispatch(backlog, agents, pairs)
    publish(spark, {"deliveries": backlog.join(pairs, "delivery_id", "left_anti"), "agents": new_agents}, state_root, str(batch_id))


def start_dispatch(spark: SparkSession, changes: DataFrame, orders: DataFrame, state_root: str,
                   interval: str | None = DEFAULT_INTERVAL, available_now: bool = False):
    def each(batch: DataFrame, batch_id: int) -> None:
        run_batch(spark, batch, batch_id, orders, state_root)

    w = changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{state_root}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def stream_dispatch(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Dispatch over the deliveries and agents tables read as change streams; returns all pairs made."""
    state_root = state_root or run_dir(spark, "stream_dispatch")
    changes = change_stream(stream_table(spark, root, "deliveries"), stream_table(spark, root, "agents"))

    def orders() -> DataFrame:  # listed anew for each batch, so that late orders count
        return table(spark, root, "food_orders", ["order_id", "order_status", "order_date", "order_time"])

    q = start_dispatch(spark, changes, orders, state_root, available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{state_root}/pairs").drop("batch", "seq")
