"""The order table by month: its rows, reading one month alone, and replacing."""

import datetime

import pytest

from mealpath.plans.order_facts import BUILD_ORDER_FACTS_SQL, build_order_facts
from mealpath.sources.months import month_versions, read_months
from tests.compare import assert_matches_sql, rows_of_spark
from tests.conftest import duck_for

MARCH = "2024-03-01"


@pytest.mark.parametrize("place", ["root", "odd_root"])
def test_facts_match_sql(spark, request, place):
    path = request.getfixturevalue(place)
    assert_matches_sql(build_order_facts(spark, path), duck_for(path), BUILD_ORDER_FACTS_SQL)


def test_one_month_is_read_and_replaced_alone(spark, small_root, tmp_path):
    out = str(tmp_path)
    facts = build_order_facts(spark, small_root, out)
    before = sorted(rows_of_spark(facts))
    month = read_months(spark, out, facts.schema, [MARCH])
    assert {r.month_start for r in month.collect()} == {datetime.date.fromisoformat(MARCH)}
    assert all(f"month_start={MARCH}" in name for name in month.inputFiles())

    # A filter on the whole table leaves out the other months' folders too.
    plan = facts.where(f"month_start = '{MARCH}'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan

    again = build_order_facts(spark, small_root, out, months=[MARCH])
    assert sorted(rows_of_spark(again)) == before
    assert {m: v for m, v in month_versions(spark, out).items() if v == 2} == {MARCH: 2}
    assert sorted(rows_of_spark(build_order_facts(spark, small_root, out))) == before
    assert set(month_versions(spark, out).values()) == {3}
