"""Streaming ingestion of order headers into the clean orders table.

Re-sent copies are dropped across micro-batches by streaming deduplication on
order_id (state in the checkpoint; use the RocksDB state store provider for
large key counts). Each micro-batch is split into clean rows and quarantined
rows and written under a folder named by its batch id, replacing any earlier
attempt of that batch, so a replay after a failure writes the same files and
the output holds every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.plans.snapshot import clean_orders
from mealpath.session import run_dir
from mealpath.streaming.sources import stream_folder, stream_table


def start_ingest(spark: SparkSession, source: DataFrame, out: str, trigger: dict | None = None):
    """Start the ingestion query; returns the StreamingQuery."""
    deduped = source.dropDuplicates(["order_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = clean_orders(batch)
        good = good.select(*INGESTED_COLUMNS)
        good.write.mode("overwrite").parquet(f"{out}/orders/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    w = (deduped.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out}/_checkpoint"))
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


INGESTED_COLUMNS = ["order_id", "customer_id", "total_price", "order_status", "delivery_location",
                    "order_date", "order_time"]


def read_ingested(spark: SparkSession, out: str, what: str = "orders") -> DataFrame:
    """The ingested table (all micro-batches); clean orders carry the clean-table columns."""
    df = spark.read.parquet(f"{out}/{what}").drop("batch")
    return df.select(*INGESTED_COLUMNS) if what == "orders" else df


def stream_ingest_orders(spark: SparkSession, root: str, out: str | None = None,
                         source_folder: str | None = None) -> DataFrame:
    """Ingest food_orders as a stream until all available input is processed; returns the clean table."""
    out = out or run_dir(spark, "stream_ingest_orders")
    src = (stream_folder(spark, source_folder, "food_orders") if source_folder
           else stream_table(spark, root, "food_orders"))
    q = start_ingest(spark, src, out)
    q.awaitTermination()
    return read_ingested(spark, out)
