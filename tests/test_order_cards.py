"""Order cards against SQL, and their joins on stored buckets."""

import re

import pytest

from mealpath.plans import service_desk
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("place", ["root", "odd_root"])
def test_matches_sql(spark, request, place):
    path = request.getfixturevalue(place)
    assert_matches_sql(service_desk.build_order_cards(spark, path), duck_for(path), service_desk.BUILD_ORDER_CARDS_SQL, place)


def test_orders_are_joined_without_a_shuffle(spark, root, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")  # so that lines and deliveries count as large
    try:
        plan = service_desk.build_order_cards(spark, root, 5, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"SortMergeJoin \[order_id", plan)) == 2  # lines and deliveries; the notes are few
    assert "hashpartitioning(order_id" not in plan
    assert all(len(list(folder.glob("*.parquet"))) <= 5 for folder in tmp_path.iterdir())
