"""Laws that hold whatever the data: partitioning independence and conservation."""

import pytest
from pyspark.sql import functions as F

from mealpath.plans import changes, delivery, sales
from tests.compare import assert_same_rows, rows_of_spark

JOBS = [sales.sales_by_week, sales.purchase_history, sales.best_seller_report, delivery.delay_bands_day,
        delivery.agent_performance_scores, changes.order_event_transitions]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_partitioning(spark, odd_root, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(job(spark, odd_root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(spark, odd_root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, job.__name__)


def test_bands_sum_to_rows(spark, root):
    bands = delivery.delay_bands_day(spark, root).groupBy("day").agg(F.sum("deliveries").alias("n"))
    d = spark.read.parquet(f"{root}/deliveries.parquet").distinct().where(F.col("pickup_time").isNotNull())
    per_day = d.groupBy(F.to_date("pickup_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, bands.collect())) == sorted(map(tuple, per_day.collect()))


def test_gains_equal_losses_per_year(spark, root):
    r = sales.revenue_gain_loss(spark, root).groupBy("year").agg(F.sum("gain").alias("g"), F.sum("loss").alias("l"))
    for row in r.collect():
        assert row["g"] == pytest.approx(row["l"], rel=1e-9, abs=1e-6)


def test_dispatch_uses_no_agent_twice_and_pairs_min(spark, root, tmp_path):
    pairs = changes.dispatch_fifo(spark, root, str(tmp_path / "d"))
    agents = spark.read.parquet(f"{root}/agents.parquet").where(F.lower(F.trim("status")) == "available").count()
    assert pairs.count() <= agents
    assert pairs.select("agent_id").distinct().count() == pairs.count()
    assert sorted(r["pair_no"] for r in pairs.collect()) == list(range(1, pairs.count() + 1))
