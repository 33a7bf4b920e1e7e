"""Customer table, suggestions, order audit and fleet load, against SQL and by hand."""

import datetime

import pytest

from mealpath.operators.oversight import fleet_load_by_hour
from mealpath.plans import customers, oversight
from mealpath.schemas import RAW_SCHEMAS
from mealpath.sources.sinks import read_published
from tests.compare import assert_matches_sql, rows_of_spark
from tests.conftest import duck_for

CASES = [
    (customers.build_customer_profiles, customers.BUILD_CUSTOMER_PROFILES_SQL),
    (customers.recommend_items, customers.RECOMMEND_ITEMS_SQL),
    (oversight.audit_orders, oversight.AUDIT_ORDERS_SQL),
    (oversight.fleet_load_by_hour, oversight.FLEET_LOAD_BY_HOUR_SQL),
]


@pytest.mark.parametrize("place", ["root", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, job, sql, place):
    path = request.getfixturevalue(place)
    assert_matches_sql(job(spark, path), duck_for(path), sql, job.__name__)


def test_customer_table_is_replaced_by_a_rerun(spark, small_root, tmp_path):
    first = sorted(map(str, rows_of_spark(customers.build_customer_profiles(spark, small_root, str(tmp_path)))))
    customers.build_customer_profiles(spark, small_root, str(tmp_path))
    assert sorted(map(str, rows_of_spark(read_published(spark, str(tmp_path), "customers")))) == first


def test_trips_that_touch_are_not_on_the_road_together(spark):
    def at(hour, minute, micro=0):
        return datetime.datetime(2024, 5, 1, hour, minute, 0, micro)

    trips = [(7, at(10, 10), at(10, 30)), (7, at(10, 30), at(11, 0)), (8, at(10, 59), at(12, 1)), (None, at(12, 0), at(12, 0, 5)),
             (9, at(12, 0, 5), at(12, 0, 9)), (9, at(13, 0), at(13, 0)), (9, at(14, 0), None), (9, at(15, 0), at(14, 0))]
    rows = spark.createDataFrame([(i, i, agent, None, start, end) for i, (agent, start, end) in enumerate(trips)], RAW_SCHEMAS["deliveries"])
    got = {r.hour.hour: (r.trips, r.agents, r.peak, round(r.road_minutes, 4)) for r in fleet_load_by_hour(rows).collect()}
    assert got == {10: (3, 2, 2, 51.0), 11: (1, 1, 1, 60.0), 12: (3, 2, 2, 1.0)}
    assert fleet_load_by_hour(rows.limit(0)).count() == 0
