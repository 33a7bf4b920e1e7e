import pytest

from mealpath.plans import sales
from tests.compare import assert_matches_sql

CASES = [
    ("sales_by_day", sales.sales_by_day, sales.SALES_BY_DAY_SQL),
    ("sales_by_week", sales.sales_by_week, sales.SALES_BY_WEEK_SQL),
    ("revenue_gain_loss", sales.revenue_gain_loss, sales.REVENUE_GAIN_LOSS_SQL),
    ("sales_years", sales.sales_years, sales.SALES_YEARS_SQL),
    ("customer_daily_spend", sales.customer_daily_spend, sales.CUSTOMER_DAILY_SPEND_SQL),
    ("daily_order_frequency", sales.daily_order_frequency, sales.DAILY_ORDER_FREQUENCY_SQL),
    ("customers_by_location", sales.customers_by_location, sales.CUSTOMERS_BY_LOCATION_SQL),
    ("order_volume", sales.order_volume, sales.ORDER_VOLUME_SQL),
    ("order_status_counts", sales.order_status_counts, sales.ORDER_STATUS_COUNTS_SQL),
    ("average_order_value", sales.average_order_value, sales.AVERAGE_ORDER_VALUE_SQL),
    ("recent_orders", sales.recent_orders, sales.RECENT_ORDERS_SQL),
    ("purchase_history", sales.purchase_history, sales.PURCHASE_HISTORY_SQL),
    ("best_seller_report", sales.best_seller_report, sales.BEST_SELLER_REPORT_SQL),
    ("best_sellers_by_calendar_month", sales.best_sellers_by_calendar_month,
     sales.BEST_SELLERS_BY_CALENDAR_MONTH_SQL),
    ("monthly_sales", sales.monthly_sales, sales.SALES_TREND_REPORT_SQL),
    ("monthly_revenue", sales.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    ("item_sales", sales.item_sales, sales.ITEM_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, sql):
    assert_matches_sql(job(spark, root), duck, sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, name, job, sql):
    assert_matches_sql(job(spark, odd_root), odd_duck, sql, name)


def test_sales_trend_report_writes_lines_in_period_order(spark, root, tmp_path):
    out = str(tmp_path / "trend")
    result = sales.sales_trend_report(spark, root, out)
    expected = [f"{r['period']}: {r['total_sales']:.2f}" for r in result.orderBy("period").collect()]
    lines = []
    import glob
    for f in sorted(glob.glob(f"{out}/report/part-*")):
        lines += open(f).read().splitlines()
    assert lines == expected


def test_week_labels_edge_days(spark):
    from mealpath.functions.dates import period_start, week_label
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2023-01-01",), ("2023-01-02",), ("2024-12-30",), ("2025-01-01",)], "d STRING")
    got = df.select(week_label(F.to_date("d")).alias("w")).collect()
    assert [r["w"] for r in got] == ["2023-00", "2023-01", "2024-53", "2025-00"]
    starts = spark.createDataFrame([("2024-53",), ("2025-00",)], "w STRING").select(
        period_start("w", "weekly").alias("s")).collect()
    assert [str(r["s"]) for r in starts] == ["2024-12-30", "2024-12-30"]


def test_shift_months_overflows(spark):
    from mealpath.functions.dates import shift_months
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2023-03-31", -1), ("2024-02-29", -12)], "d STRING, n INT")
    got = [df.where(F.col("n") == n).select(shift_months(F.to_date("d"), n).alias("x")).first()["x"]
           for n in (-1, -12)]
    assert [str(x) for x in got] == ["2023-03-03", "2023-03-01"]


def test_service_years_leap_day(spark):
    from mealpath.functions.dates import service_years
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2020-02-29 10:00:00", "2021-02-28 12:00:00"),
                                ("2020-02-29 10:00:00", "2021-02-28 09:00:00")], "a STRING, b STRING")
    got = df.select(service_years(F.to_timestamp_ntz("a"), F.to_timestamp_ntz("b")).alias("y")).collect()
    assert [r["y"] for r in got] == [1, 0]


def test_strict_parsing(spark):
    from mealpath.functions.dates import strict_date, strict_timestamp
    df = spark.createDataFrame([("2023-02-30", "2023-01-01T10:00:00.123"), ("01/02/2023", "2023-01-01 10:00"),
                                ("", None), (None, "2023-01-01 10:00:00")], "d STRING, t STRING")
    got = df.select(strict_date("d").alias("d"), strict_timestamp("t").alias("t")).collect()
    assert [r["d"] for r in got] == [None, None, None, None]
    assert [str(r["t"]) if r["t"] else None for r in got] == [
        "2023-01-01 10:00:00.123000", None, None, "2023-01-01 10:00:00"]


def test_purchase_positions_survive_a_hot_customer(spark):
    from mealpath.operators.ranking import ordered_positions
    from pyspark.sql import functions as F
    rows = [(1 if i % 3 else 2, i, f"2024-01-{1 + i % 5:02d}") for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "c BIGINT, id BIGINT, d STRING").withColumn("d", F.to_date("d"))
    got = ordered_positions(df, ["c"], "d", "id", block_size=16).collect()
    by = {}
    for r in got:
        by.setdefault(r["c"], []).append(r)
    for c, rs in by.items():
        rs.sort(key=lambda r: (r["d"], r["id"]))
        assert [r["position"] for r in rs] == list(range(1, len(rs) + 1))


def test_lookup_rows_and_clean_dates(spark):
    from mealpath.operators.lookups import clean_dates, lookup_rows
    from pyspark.sql import functions as F
    t = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "bad"), (3, "c", "2024-02-30")],
                              "id BIGINT, name STRING, d STRING")
    keys = spark.createDataFrame([(1,), (2,), (9,)], "id BIGINT")
    assert sorted(r["id"] for r in lookup_rows(t, keys, "id").collect()) == [1, 2]
    assert [r["id"] for r in lookup_rows(t, keys, "id", F.col("name") == "b").collect()] == [2]
    cleaned = clean_dates(t, "day", {"d": "day"}).collect()
    assert [(r["id"], str(r["day"])) for r in cleaned] == [(1, "2024-01-01")]


def test_order_status_from_delivery(spark):
    from mealpath.functions.status import order_status_from_delivery
    df = spark.createDataFrame([("Assigned",), ("unassigned",), ("Out for delivery",), ("Cancelled",),
                                ("Delivered on time",)], "s STRING")
    got = [r["o"] for r in df.select(order_status_from_delivery("s").alias("o")).collect()]
    assert got == ["Preparing", "Preparing", "Out for Delivery", "Cancelled", "Completed"]


def test_approx_distinct_customers_within_two_percent(spark, root, duck):
    got = {r["month"]: (r["customers"], r["orders"]) for r in sales.approx_distinct_customers_by_month(spark, root).collect()}
    rows = duck.execute(f"""WITH {sales.ORDERS_CTE}
        SELECT strftime(day, '%Y-%m'), count(DISTINCT customer_id), count(*) FROM od WHERE day IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(rows)
    for month, exact, n in rows:
        est, orders = got[month]
        assert orders == n
        assert abs(est - exact) <= max(1, 0.02 * exact)


def test_shared_dir_comes_from_the_session(spark):
    from mealpath.session import run_dir, shared_dir
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base)
