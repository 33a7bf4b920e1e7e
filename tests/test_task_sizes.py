"""Larger tables are dealt over more tasks, so that the memory of one task doesn't grow with them."""

import numpy as np
import pyarrow as pa

from mealpath.operators import customers
from mealpath.sources import tables


def test_tables_are_dealt_by_their_size(spark, tmp_path, monkeypatch):
    spark.range(5000).toDF("order_id").write.parquet(f"{tmp_path}/food_orders.parquet")
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    tasks = tables.task_count(spark, str(tmp_path))
    assert tasks > 10
    assert tables.table_by(spark, str(tmp_path), "food_orders", "order_id", ["order_id"]).rdd.getNumPartitions() == tasks


def test_offers_are_scored_in_blocks(monkeypatch):
    draw = np.random.default_rng(3)
    terms = draw.integers(0, 4, (12, 12))
    has = draw.random((40, 12)) < 0.3
    monkeypatch.setattr(customers, "CELLS", 50)
    who, item = np.nonzero(has)
    rows = pa.table({"item_id": np.arange(12), "others": [np.flatnonzero(t) for t in terms], "terms": [t[t > 0] for t in terms]})
    got = customers.best_offers(pa.table({"customer_id": who, "item_id": item}), rows, 3).to_pylist()
    score = np.where(has, 0, has @ terms)
    want = [(c, i, score[c, i]) for c in range(40) for i in sorted(range(12), key=lambda i: (-score[c, i], i))[:3] if score[c, i]]
    assert sorted(tuple(row.values()) for row in got) == sorted(want)
