import datetime

import pytest
from pyspark.sql import functions as F

from mealpath.plans import changes
from mealpath.schemas import RAW_SCHEMAS
from mealpath.streaming import dispatch as sdispatch
from mealpath.streaming import ingest, order_status
from tests.compare import assert_same_rows, rows_of_spark


def _split(spark, root, name, folder, key, parts):
    df = spark.read.parquet(f"{root}/{name}.parquet")
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        chunk = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        p = f"{folder}/part{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def _stage(spark, paths, folder, upto):
    """Copy the first ``upto`` chunks into the stream's input folder."""
    for i, p in enumerate(paths[:upto]):
        spark.read.parquet(p).coalesce(1).write.mode("overwrite").parquet(f"{folder}/in/chunk{i}")


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_order_status_stream_equals_batch(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = order_status.stream_order_status(spark, root, str(tmp_path / "s"))
    batch = changes.order_event_transitions(spark, root)
    cols = ["seq", "order_id", "event", "accepted", "order_status"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(batch, cols), "stream_order_status")


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_stream_dispatch_equals_batch(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = sdispatch.stream_dispatch(spark, root, str(tmp_path / "d"))
    batch = changes.dispatch_fifo(spark, root, str(tmp_path / "b"))
    cols = ["pair_no", "delivery_id", "order_id", "agent_id"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(batch, cols), "stream_dispatch")


def test_dispatch_batches_carry_backlog_forward(spark):
    from mealpath.streaming.dispatch import run_batch
    from mealpath.sources.sinks import read_published
    import tempfile
    state = tempfile.mkdtemp(prefix="dispatch-state-")
    orders = spark.createDataFrame([(1, "Completed", "2024-01-01", "2024-01-01 10:00:00"),
                                    (2, "Completed", "2024-01-02", "2024-01-02 10:00:00"),
                                    (3, "Completed", "2024-01-03", "2024-01-03 10:00:00")],
                                   "order_id BIGINT, order_status STRING, order_date STRING, order_time STRING")
    dschema = ("delivery_id BIGINT, order_id BIGINT, agent_id BIGINT, status STRING, "
               "pickup_time TIMESTAMP_NTZ, delivery_time TIMESTAMP_NTZ")
    aschema = "agent_id BIGINT, name STRING, status STRING"

    def batch(ds, ags):
        from mealpath.streaming.dispatch import change_stream
        return change_stream(spark.createDataFrame(ds, dschema), spark.createDataFrame(ags, aschema))

    # three waiting deliveries, one free agent: the oldest is paired, two wait
    run_batch(spark, batch([(10, 1, None, "Unassigned", None, None), (20, 2, None, "Unassigned", None, None),
                            (30, 3, None, "Unassigned", None, None)], [(7, "A", "available")]), 0, orders, state)
    # the agent is freed again and a second one joins: the two that waited are paired
    run_batch(spark, batch([], [(7, "A", "available"), (8, "B", "Available")]), 1, orders, state)
    pairs = spark.read.parquet(f"{state}/pairs").collect()
    got = sorted((r["batch_id"], r["delivery_id"], r["agent_id"]) for r in pairs)
    assert got == [(0, 10, 7), (1, 20, 7), (1, 30, 8)]
    assert read_published(spark, state, "deliveries").count() == 0


def test_numbered_changes_count_in_their_order(spark, tmp_path):
    state = str(tmp_path)
    orders = spark.createDataFrame([(i, "Completed", "2024-01-01", f"2024-01-01 10:0{i}:00") for i in (1, 2)],
                                   "order_id BIGINT, order_status STRING, order_date STRING, order_time STRING")

    def run(number, deliveries, agents):
        d = spark.createDataFrame([(i, i, None, status, None, None, seq) for seq, i, status in deliveries], RAW_SCHEMAS["deliveries"] + ", seq BIGINT")
        a = spark.createDataFrame([(i, "A", status, seq) for seq, i, status in agents], RAW_SCHEMAS["agents"] + ", seq BIGINT")
        sdispatch.run_batch(spark, sdispatch.change_stream(d, a), number, orders, state)

    # The agent is sent out and freed within the batch, so it is free.
    run(0, [(1, 1, "Unassigned")], [(3, 7, "available"), (2, 7, "on delivery")])
    # An old version of the agent, and the paired delivery as it was: neither counts.
    run(1, [(1, 1, "Unassigned"), (4, 2, "Unassigned")], [(2, 7, "available")])
    # The delivery is opened again, and two agents are free: both deliveries go.
    run(2, [(5, 1, "Unassigned")], [(6, 7, "available"), (7, 8, "available")])
    pairs = {(r.batch_id, r.delivery_id, r.agent_id) for r in spark.read.parquet(f"{state}/pairs").collect()}
    assert pairs == {(0, 1, 7), (2, 1, 7), (2, 2, 8)}


@pytest.fixture(scope="module")
def split_root(spark, small_root, tmp_path_factory):
    """Tables that are folders of several files each."""
    out = tmp_path_factory.mktemp("split")
    for name in ("food_orders", "deliveries", "agents", "order_events"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_dispatch_streams_tables_of_several_files(spark, small_root, split_root):
    cols = ["delivery_id", "order_id", "agent_id"]
    want = rows_of_spark(sdispatch.stream_dispatch(spark, small_root), cols)
    assert want
    assert_same_rows(rows_of_spark(sdispatch.stream_dispatch(spark, split_root), cols), want, "stream_dispatch")


def test_ingest_streams_tables_of_several_files(spark, small_root, split_root):
    want = rows_of_spark(ingest.stream_ingest_orders(spark, small_root))
    assert want
    assert_same_rows(rows_of_spark(ingest.stream_ingest_orders(spark, split_root)), want, "stream_ingest_orders")


def test_order_status_streams_tables_of_several_files(spark, small_root, split_root):
    cols = ["seq", "order_id", "event", "accepted", "order_status"]
    want = rows_of_spark(order_status.stream_order_status(spark, small_root), cols)
    assert want
    assert_same_rows(rows_of_spark(order_status.stream_order_status(spark, split_root), cols), want, "stream_order_status")
