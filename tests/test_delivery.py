import datetime
import json

import pytest

from mealpath.operators import delivery as ops
from mealpath.plans import delivery
from mealpath.schemas import RAW_SCHEMAS
from tests.compare import assert_matches_sql

CASES = [
    ("delivery_metrics_by_agent", delivery.delivery_metrics_by_agent, delivery.DELIVERY_METRICS_BY_AGENT_SQL),
    ("performance_thresholds", delivery.performance_thresholds, delivery.PERFORMANCE_THRESHOLDS_SQL),
    ("agent_performance_scores", delivery.agent_performance_scores, delivery.AGENT_PERFORMANCE_SCORES_SQL),
    ("agent_week_performance", delivery.agent_week_performance, delivery.AGENT_WEEK_PERFORMANCE_SQL),
    ("agent_daily_score", delivery.agent_daily_score, delivery.AGENT_DAILY_SCORE_SQL),
    ("agent_rating", delivery.agent_rating, delivery.AGENT_RATING_SQL),
    ("agent_profile", delivery.agent_profile, delivery.AGENT_PROFILE_SQL),
    ("agent_today_status", delivery.agent_today_status, delivery.AGENT_TODAY_STATUS_SQL),
    ("available_agent_load", delivery.available_agent_load, delivery.AVAILABLE_AGENT_LOAD_SQL),
    ("dispatch_summary", delivery.dispatch_summary, delivery.DISPATCH_SUMMARY_SQL),
    ("recent_assignments", delivery.recent_assignments, delivery.RECENT_ASSIGNMENTS_SQL),
    ("staff_directory", delivery.staff_directory, delivery.STAFF_DIRECTORY_SQL),
    ("sort_staff", delivery.sort_staff, delivery.SORT_STAFF_SQL),
    ("delay_bands_day", delivery.delay_bands_day, delivery.DELAY_BANDS_DAY_SQL),
    ("delay_bands_week", delivery.delay_bands_week, delivery.DELAY_BANDS_WEEK_SQL),
    ("delay_bands_month", delivery.delay_bands_month, delivery.DELAY_BANDS_MONTH_SQL),
    ("delay_bands_year", delivery.delay_bands_year, delivery.DELAY_BANDS_YEAR_SQL),
    ("order_agent_contacts", delivery.order_agent_contacts, delivery.ORDER_AGENT_CONTACTS_SQL),
    ("unassigned_orders", delivery.unassigned_orders, delivery.UNASSIGNED_ORDERS_SQL),
    ("order_details", delivery.order_details, delivery.ORDER_DETAILS_SQL),
    ("order_notes_details", delivery.order_notes_details, delivery.ORDER_NOTES_DETAILS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, sql):
    assert_matches_sql(job(spark, root), duck, sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, name, job, sql):
    assert_matches_sql(job(spark, odd_root), odd_duck, sql, name)


def test_series_json_agrees_with_year_bands(spark, root):
    docs = {r["year"]: json.loads(r["doc"]) for r in delivery.delay_series_json(spark, root).collect()}
    bands = delivery.delay_bands_year(spark, root).collect()
    assert docs
    for r in bands:
        doc = docs[r["year"]]
        assert doc["labels"] == [f"{m:02d}" for m in range(1, 13)]
        series = {d["label"]: d["data"] for d in doc["datasets"]}
        assert series[r["band"]][r["month"] - 1] == r["deliveries"]


def test_quantiles_within_rank_error(spark, root, duck):
    got = {r["agent_id"]: r for r in delivery.approx_delivery_minute_quantiles(spark, root).collect()}
    rows = duck.execute(
        "SELECT agent_id, list(date_diff('microsecond', pickup_time, delivery_time) / 60000000.0) "
        "FROM (SELECT DISTINCT * FROM deliveries) WHERE agent_id IS NOT NULL "
        "AND pickup_time IS NOT NULL AND delivery_time IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for agent, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[agent]
        assert r["n"] == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_staff_directory_query_and_preview(spark, root):
    from mealpath.operators import delivery as ops
    from mealpath.sources.tables import table
    agents, users = table(spark, root, "agents"), table(spark, root, "app_users")
    everyone = ops.staff_directory(agents, users).count()
    some_id = ops.staff_directory(agents, users).first()["agent_id"]
    assert [r["agent_id"] for r in ops.staff_directory(agents, users, f" {some_id} ").collect()] == [some_id]
    assert ops.staff_directory(agents, users, "rider").count() == everyone
    full = delivery.unassigned_orders(spark, root)
    preview = ops.unassigned_orders(table(spark, root, "deliveries"), table(spark, root, "food_orders"), users, 5)
    ids = [r["delivery_id"] for r in preview.collect()]
    assert ids == sorted(r["delivery_id"] for r in full.collect())[:5]


DSCHEMA = ("delivery_id BIGINT, order_id BIGINT, agent_id BIGINT, status STRING, "
           "pickup_time TIMESTAMP_NTZ, delivery_time TIMESTAMP_NTZ")


def _trips(spark, rows):
    import datetime
    t0 = datetime.datetime(2024, 3, 1, 12, 0)
    out = []
    for i, (agent, status, minutes) in enumerate(rows, start=1):
        end = None if minutes is None else t0 + datetime.timedelta(minutes=minutes)
        out.append((i, 100 + i, agent, status, t0, end))
    return spark.createDataFrame(out, DSCHEMA)


def test_unfinished_trips_lower_rate_not_mean(spark):
    from mealpath.operators import delivery as ops
    agents = spark.createDataFrame([(1, "A", "available"), (2, "B", "available")], "agent_id BIGINT, name STRING, status STRING")
    d = _trips(spark, [(1, "Delivered on time", 20), (1, "Delivered on time", 30), (1, "Delivered delayed", 40),
                       (1, "Out for Delivery", None)])
    got = {r["agent_id"]: r for r in ops.delivery_metrics_by_agent(agents, d).collect()}
    assert got[1]["avg_minutes"] == pytest.approx(30.0) and got[1]["on_time_rate"] == 0.5
    assert (got[2]["delivery_count"], got[2]["avg_minutes"], got[2]["on_time_rate"]) == (0, 0.0, 0.0)


def test_thresholds_from_even_count_and_default(spark):
    from mealpath.operators import delivery as ops
    d = _trips(spark, [(1, "Delivered on time", 20), (1, " delivered ON TIME ", 25), (1, "Delivered delayed", 50)])
    r = ops.performance_thresholds(d).first()
    assert (r["on_time"], r["slightly_delayed"]) == (22, 34)
    r = ops.performance_thresholds(d.where("false")).first()
    assert (r["on_time"], r["slightly_delayed"]) == (30, 45)


def test_fleet_score_is_unweighted(spark):
    from mealpath.operators import delivery as ops
    agents = spark.createDataFrame([(1, "A", "available"), (2, "B", "available")], "agent_id BIGINT, name STRING, status STRING")
    d = _trips(spark, [(1, "Delivered on time", 20)] * 3 + [(2, "Delivered delayed", 50)])
    th = spark.createDataFrame([(30, 45)], "on_time INT, slightly_delayed INT")
    r = ops.fleet_monthly_score(agents, d, th).first()
    assert (r["avg_score"], r["deliveries"]) == (70.0, 4)


def test_star_rating(spark):
    from mealpath.operators import delivery as ops
    agents = spark.createDataFrame([(1, "A", "available")], "agent_id BIGINT, name STRING, status STRING")
    users = spark.createDataFrame([], "user_id BIGINT, created_at TIMESTAMP_NTZ")
    d = _trips(spark, [(1, "Delivered on time", 20), (1, "Delivered on time", 25), (1, "Delivered delayed", 50)])
    r = ops.agent_rating(agents, d, users, "2024-12-31 23:59:59").first()
    assert (r["total_orders"], r["rating"], r["service_years"]) == (3, 4.3, 0)


def test_an_agent_without_minutes_scores_zero(spark):
    when = datetime.datetime(2024, 5, 1, 12)
    trips = spark.createDataFrame([(1, 1, 7, "Delivered on time", None, when), (2, 2, 8, "Delivered on time", when - datetime.timedelta(minutes=20), when)],
                                  RAW_SCHEMAS["deliveries"])
    agents = spark.createDataFrame([(7, "a", "available"), (8, "b", "available")], RAW_SCHEMAS["agents"])
    month, = ops.fleet_monthly_score(agents, trips, ops.performance_thresholds(trips)).collect()
    assert (month.avg_score, month.deliveries) == (50.0, 2)
