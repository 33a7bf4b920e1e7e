"""The list of overdue deliveries equals its SQL after every batch, whatever the order in which events arrive."""

import pytest
from mealpath.streaming import overdue
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("place", ["root", "odd_root"])
def test_matches_sql(spark, request, place):
    path = request.getfixturevalue(place)
    assert_matches_sql(overdue.stream_overdue_deliveries(spark, path), duck_for(path), overdue.STREAM_OVERDUE_DELIVERIES_SQL, place)


def test_no_events(spark, tmp_path):
    spark.createDataFrame([], "seq BIGINT, event_time TIMESTAMP_NTZ, order_id BIGINT, event STRING, reason STRING").write.parquet(f"{tmp_path}/in/part")
    assert overdue.stream_overdue_deliveries(spark, "", str(tmp_path / "out"), f"{tmp_path}/in/*").count() == 0
