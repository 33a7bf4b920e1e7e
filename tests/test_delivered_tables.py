"""Tables that jobs leave behind: exports as stored, intakes that add up, versions that are complete."""

from pyspark.sql import functions as F

from mealpath.operators.changes import checkout, set_cart_quantity
from mealpath.plans import changes, feedback
from mealpath.schemas import RAW_SCHEMAS
from mealpath.sources.sinks import publish, published_version, read_back, write_table
from mealpath.sources.tables import scan_table
from mealpath.streaming.dispatch import run_batch


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    rows = [(1, " Mango Soup "), (2, 'a "quoted", word'), (3, "two\nlines"), (4, "back\\slash")]
    df = spark.createDataFrame(rows, "item_id BIGINT, name STRING")
    write_table(df, str(tmp_path / "menu"), "csv")
    back = read_back(spark, str(tmp_path / "menu"), "csv", df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    root, one = str(tmp_path), spark.range(3)
    assert published_version(spark, root) is None
    publish(spark, {"t": one}, root, "9")
    publish(spark, {"t": one}, root, "10")
    one.write.parquet(f"{root}/v=11/t")
    assert published_version(spark, root) == "10"
    assert published_version(spark, root, before=10) == "9"


def test_feedback_adds_up_over_intakes(spark, small_root, odd_root, tmp_path):
    out = str(tmp_path)

    def stored():
        return spark.read.parquet(f"{out}/feedback").count()

    feedback.ingest_feedback(spark, small_root, out)
    first = stored()
    feedback.ingest_feedback(spark, small_root, out)
    assert stored() == first > 0
    feedback.ingest_feedback(spark, odd_root, out)
    assert stored() > first


def test_an_item_without_a_mark_can_be_ordered(spark, small_root):
    cart = spark.createDataFrame([(1, 1, 5, 2, "10.00"), (2, 2, 6, 1, "10.00"), (3, 3, 7, 1, "10.00")],
                                 "cart_id BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT, price STRING") \
        .withColumn("price", F.col("price").cast("decimal(18,2)"))
    menu = spark.createDataFrame([(5, None), (6, False)], "item_id BIGINT, available BOOLEAN")
    users = spark.createDataFrame([(1, "Lane 1"), (2, "Lane 2"), (3, "Lane 3")], "user_id BIGINT, delivery_address STRING")
    ids = spark.createDataFrame([(10, 10, 10)], "max_order_id BIGINT, max_order_item_id BIGINT, max_delivery_id BIGINT")
    parts = checkout(cart, menu, users, ids, "2024-12-31 12:00:00")
    assert {r.customer_id: r.outcome for r in parts["outcomes"].collect()} == {
        1: "accepted", 2: "unavailable_items", 3: "unavailable_items"}
    stored = scan_table(spark, small_root, "food_orders")
    assert parts["new_orders"].dtypes == stored.dtypes


def test_several_lines_of_an_item_become_one(spark):
    cart = spark.createDataFrame([(1, 1, 5, 2), (2, 1, 5, 3), (3, 1, 6, 1)], "cart_id BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT")
    wishes = spark.createDataFrame([(1, 1, 5, 4), (2, 1, 6, None)], "seq BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT")
    after, outcome = set_cart_quantity(cart, wishes)
    assert {(r.cart_id, r.quantity) for r in after.collect()} == {(1, 4), (3, 1)}
    assert {r.seq: r.reason for r in outcome.collect()} == {1: None, 2: "no_quantity"}


def test_messages_only_tell_what_happened(spark, small_root):
    told = {r.seq for r in changes.order_messages(spark, small_root).collect()}
    requests = {r.seq: r.accepted for r in changes.order_event_transitions(spark, small_root).collect()}
    assert told and all(requests[seq] for seq in told)
    assert not all(requests.values())


def test_a_resent_delivery_and_a_busy_agent_are_not_paired_again(spark, tmp_path):
    kinds = f"kind STRING, d STRUCT<{RAW_SCHEMAS['deliveries']}>, a STRUCT<{RAW_SCHEMAS['agents']}>"

    def batch(deliveries, agents):
        rows = [("delivery", (i, i, None, "Unassigned", None, None), None) for i in deliveries]
        return spark.createDataFrame([*rows, *[("agent", None, a) for a in agents]], kinds)

    known = [(1, "Completed", "2024-01-01", "2024-01-01 10:00:00")]
    late = [*known, (2, "Completed", "2024-01-02", "2024-01-02 10:00:00")]

    def orders():
        return spark.createDataFrame(known, "order_id BIGINT, order_status STRING, order_date STRING, order_time STRING")

    state = str(tmp_path)
    run_batch(spark, batch([1, 2], [(7, "A", "available"), (8, "B", "available"), (8, "B", "on delivery")]), 0, orders, state)
    known = late
    run_batch(spark, batch([1], [(9, "C", "available")]), 1, orders, state)
    pairs = {(r.delivery_id, r.agent_id) for r in spark.read.parquet(f"{state}/pairs").collect()}
    assert pairs == {(1, 7), (2, 9)}
