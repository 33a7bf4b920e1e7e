"""Delivery and agent jobs: punctuality, delay bands, scores and staff views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators import delivery as ops
from mealpath.plans.sql import BAND_SQL, DELIVERIES_CTE, LAST_DELIVERY_CTE
from mealpath.sources.tables import scan_table, table, table_by

AS_OF = "2024-12-31 23:59:59"
TODAY = "2024-12-31"
WEEK_START = "2024-12-23"

D_COLS = ["delivery_id", "order_id", "agent_id", "status", "pickup_time", "delivery_time"]


def _deliveries(spark, root, cols=None):
    return table(spark, root, "deliveries", cols or D_COLS)


def _agents(spark, root):
    return table(spark, root, "agents")


def _users(spark, root, cols):
    return table(spark, root, "app_users", cols)


def delivery_metrics_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: trips, mean minutes and share within 30 minutes."""
    return ops.delivery_metrics_by_agent(_agents(spark, root), _deliveries(spark, root))


DELIVERY_METRICS_BY_AGENT_SQL = f"""WITH {DELIVERIES_CTE},
p AS (SELECT agent_id, count(*) AS n, avg(minutes) AS mu, count_if(minutes <= 30) AS ot FROM dm
      WHERE agent_id IS NOT NULL GROUP BY 1)
SELECT a.agent_id, a.name, coalesce(p.n, 0) AS delivery_count,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0 ELSE p.mu END AS avg_minutes,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0 ELSE p.ot / p.n END AS on_time_rate
FROM agents a LEFT JOIN p USING (agent_id)"""


def performance_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Thresholds learned from the median on-time trip."""
    return ops.performance_thresholds(_deliveries(spark, root))


THRESHOLDS_CTE = f"""{DELIVERIES_CTE},
med AS (SELECT median(round(minutes, 0)) AS m FROM dm
        WHERE skey = 'delivered on time' AND pickup_time IS NOT NULL AND delivery_time IS NOT NULL),
th AS (SELECT CAST(coalesce(round_even(m, 0), 30) AS INT) AS on_time,
              CAST(coalesce(round_even(m * 1.5, 0), 45) AS INT) AS slightly_delayed FROM med)"""

PERFORMANCE_THRESHOLDS_SQL = f"WITH {THRESHOLDS_CTE} SELECT * FROM th"


def agent_performance_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fleet score per month against learned thresholds."""
    d = _deliveries(spark, root)
    return ops.fleet_monthly_score(_agents(spark, root), d, ops.performance_thresholds(d))


AGENT_PERFORMANCE_SCORES_SQL = f"""WITH {THRESHOLDS_CTE},
s AS (SELECT * FROM dm WHERE skey IN ('delivered on time', 'delivered delayed') AND delivery_time IS NOT NULL
      AND agent_id IN (SELECT agent_id FROM agents)),
pa AS (SELECT agent_id, strftime(delivery_time, '%Y-%m') AS month, round(avg(minutes), 2) AS mu, count(*) AS n
       FROM s GROUP BY 1, 2)
SELECT month, avg(CASE WHEN mu IS NULL THEN 0 WHEN mu <= on_time THEN 100 WHEN mu <= slightly_delayed THEN 70 ELSE 40 END) AS avg_score,
       CAST(sum(n) AS BIGINT) AS deliveries, on_time AS on_time_threshold,
       slightly_delayed AS slightly_delayed_threshold
FROM pa, th GROUP BY month, on_time, slightly_delayed"""


def agent_week_performance(spark: SparkSession, root: str, start: str = WEEK_START) -> DataFrame:
    """Per agent, the week's delivered trips by threshold band and mean whole minutes."""
    d = _deliveries(spark, root)
    return ops.agent_week_performance(_agents(spark, root), d, ops.performance_thresholds(d), start)


AGENT_WEEK_PERFORMANCE_SQL = f"""WITH {THRESHOLDS_CTE},
r AS (SELECT agent_id, round(minutes, 0) AS w FROM dm
      WHERE skey IN ('delivered on time', 'delivered delayed')
        AND CAST(delivery_time AS DATE) >= DATE '{WEEK_START}'
        AND CAST(delivery_time AS DATE) < DATE '{WEEK_START}' + INTERVAL 7 DAY),
p AS (SELECT agent_id, count_if(w <= on_time) AS ot, count_if(w > on_time AND w <= slightly_delayed) AS sl,
             count(*) AS n, round(avg(w), 2) AS mu FROM r, th GROUP BY 1)
SELECT a.agent_id, coalesce(ot, 0) AS on_time, coalesce(sl, 0) AS slightly_delayed,
       coalesce(n, 0) - coalesce(ot, 0) - coalesce(sl, 0) AS over_delayed,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE mu END AS avg_minutes
FROM agents a LEFT JOIN p USING (agent_id)"""


def agent_daily_score(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and delivery day: trips and the day's score."""
    d = _deliveries(spark, root)
    return ops.agent_daily_score(d, ops.performance_thresholds(d))


AGENT_DAILY_SCORE_SQL = f"""WITH {THRESHOLDS_CTE},
p AS (SELECT agent_id, CAST(delivery_time AS DATE) AS day, count(*) AS deliveries,
             round(avg(minutes), 2) AS avg_minutes FROM dm
      WHERE skey IN ('delivered on time', 'delivered delayed') AND agent_id IS NOT NULL
        AND delivery_time IS NOT NULL GROUP BY 1, 2)
SELECT agent_id, day, deliveries, avg_minutes,
       CAST(CASE WHEN avg_minutes IS NULL THEN 0 WHEN avg_minutes <= on_time THEN 100
                 WHEN avg_minutes <= slightly_delayed THEN 70 ELSE 40 END AS INT) AS score
FROM p, th"""


SERVICE_YEARS_SQL = """CAST(coalesce(year(TIMESTAMP '{as_of}') - year(u.created_at)
  - CASE WHEN u.created_at + to_years(CAST(year(TIMESTAMP '{as_of}') - year(u.created_at) AS INT))
              > TIMESTAMP '{as_of}' THEN 1 ELSE 0 END, 0) AS INT)""".format(as_of=AS_OF)


def agent_rating(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per agent: distinct delivered orders, star rating, service years."""
    return ops.agent_rating(_agents(spark, root), _deliveries(spark, root),
                            _users(spark, root, ["user_id", "created_at"]), as_of)


AGENT_RATING_SQL = f"""WITH {DELIVERIES_CTE},
p AS (SELECT agent_id, count(DISTINCT order_id) AS n,
             round(avg(CASE WHEN skey = 'delivered on time' THEN 5 ELSE 3 END), 1) AS rating
      FROM dm WHERE skey IN ('delivered on time', 'delivered delayed') GROUP BY 1)
SELECT a.agent_id, coalesce(p.n, 0) AS total_orders, p.rating, {SERVICE_YEARS_SQL} AS service_years
FROM agents a LEFT JOIN p USING (agent_id) LEFT JOIN app_users u ON u.user_id = a.agent_id"""


def agent_profile(spark: SparkSession, root: str, day: str = TODAY, as_of: str = AS_OF) -> DataFrame:
    """Agent contact details, service years, lifetime trips and the day's counts."""
    users = _users(spark, root, ["user_id", "email", "phone_number", "created_at"])
    return ops.agent_profile(_agents(spark, root), users, _deliveries(spark, root), day, as_of)


AGENT_PROFILE_SQL = f"""WITH {DELIVERIES_CTE},
p AS (SELECT agent_id, count(*) AS lifetime,
             count_if(CAST(pickup_time AS DATE) = DATE '{TODAY}' AND skey = 'cancelled') AS day_cancelled,
             count_if(CAST(pickup_time AS DATE) = DATE '{TODAY}'
                      AND skey IN ('delivered on time', 'delivered delayed')) AS day_delivered,
             count_if(CAST(pickup_time AS DATE) = DATE '{TODAY}') AS day_total
      FROM dm GROUP BY 1)
SELECT a.agent_id, a.name, a.status, u.email, u.phone_number, u.created_at, {SERVICE_YEARS_SQL} AS service_years,
       coalesce(lifetime, 0) AS lifetime, coalesce(day_cancelled, 0) AS day_cancelled,
       coalesce(day_delivered, 0) AS day_delivered, coalesce(day_total, 0) AS day_total
FROM agents a JOIN app_users u ON u.user_id = a.agent_id LEFT JOIN p ON p.agent_id = a.agent_id"""


def agent_today_status(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Per agent: today's ongoing and delivered trips and status when active today."""
    return ops.agent_today_status(_agents(spark, root), _deliveries(spark, root), today)


AGENT_TODAY_STATUS_SQL = f"""WITH {DELIVERIES_CTE},
p AS (SELECT agent_id, count_if(skey IN ('assigned', 'out for delivery')) AS og,
             count_if(skey IN ('delivered on time', 'delivered delayed')) AS dl, count(*) AS n
      FROM dm WHERE CAST(pickup_time AS DATE) = DATE '{TODAY}' GROUP BY 1)
SELECT a.agent_id, coalesce(og, 0) AS ongoing, coalesce(dl, 0) AS delivered,
       coalesce(og, 0) + coalesce(dl, 0) AS total, CASE WHEN coalesce(n, 0) > 0 THEN a.status END AS status
FROM agents a LEFT JOIN p USING (agent_id)"""


def available_agent_load(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Available agents with the trips they finished on the reporting day."""
    return ops.available_agent_load(_agents(spark, root), _deliveries(spark, root), today)


AVAILABLE_AGENT_LOAD_SQL = f"""WITH {DELIVERIES_CTE},
p AS (SELECT agent_id, count(*) AS n FROM dm WHERE CAST(delivery_time AS DATE) = DATE '{TODAY}' GROUP BY 1)
SELECT a.agent_id, a.name, coalesce(p.n, 0) AS deliveries_today
FROM agents a LEFT JOIN p USING (agent_id) WHERE lower(trim(a.status)) = 'available'"""


def dispatch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unassigned trips, available agents and active trips."""
    return ops.dispatch_summary(_deliveries(spark, root, ["delivery_id", "status"]), _agents(spark, root))


DISPATCH_SUMMARY_SQL = f"""WITH {DELIVERIES_CTE}
SELECT (SELECT count(*) FROM dm WHERE skey = 'unassigned') AS unassigned,
       (SELECT count(*) FROM agents WHERE lower(trim(status)) = 'available') AS available_agents,
       (SELECT count(*) FROM dm WHERE skey IN ('assigned', 'out for delivery')) AS active"""


def recent_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The five latest assigned trips by pickup time."""
    return ops.recent_assignments(_deliveries(spark, root), 5)


RECENT_ASSIGNMENTS_SQL = f"""WITH {DELIVERIES_CTE},
r AS (SELECT CAST(row_number() OVER (ORDER BY pickup_time DESC NULLS LAST, delivery_id) AS INT) AS position,
             delivery_id, order_id, coalesce(CAST(agent_id AS VARCHAR), 'Unassigned') AS agent, pickup_time
      FROM dm WHERE skey = 'assigned')
SELECT * FROM r WHERE position <= 5"""


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """Agents with user email, phone and join date."""
    return ops.staff_directory(_agents(spark, root),
                               _users(spark, root, ["user_id", "email", "phone_number", "created_at"]))


STAFF_DIRECTORY_SQL = """SELECT a.agent_id, a.name, a.status, u.email, u.phone_number, u.created_at
FROM agents a JOIN app_users u ON u.user_id = a.agent_id"""


def sort_staff(spark: SparkSession, root: str) -> DataFrame:
    """Agents ordered by status group then id."""
    return ops.sort_staff(_agents(spark, root))


SORT_STAFF_SQL = """WITH g AS (SELECT *, CASE regexp_replace(lower(trim(status)), '\\s+', '_', 'g')
    WHEN 'available' THEN 0 WHEN 'on_delivery' THEN 1 WHEN 'in_delivery' THEN 1
    WHEN 'off_duty' THEN 2 WHEN 'not_at_work' THEN 2 ELSE 3 END AS grp FROM agents)
SELECT agent_id, CAST(row_number() OVER (ORDER BY grp, agent_id) AS INT) AS position, status FROM g"""


def approx_delivery_minute_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of minutes per agent."""
    return ops.approx_delivery_minute_quantiles(_deliveries(spark, root))


def delay_bands_day(spark: SparkSession, root: str) -> DataFrame:
    """Trips per delay band for every pickup day."""
    return ops.delay_bands_day(_deliveries(spark, root))


_BANDS_CTE = f"""{DELIVERIES_CTE},
bd AS (SELECT CAST(pickup_time AS DATE) AS day, {BAND_SQL} AS band FROM dm WHERE pickup_time IS NOT NULL),
bands AS (SELECT * FROM (VALUES ('On Time'), ('Slightly Delayed'), ('Delayed'), ('Over Delayed')) t(band)),
cnt AS (SELECT day, band, count(*) AS n FROM bd GROUP BY 1, 2)"""

DELAY_BANDS_DAY_SQL = f"""WITH {_BANDS_CTE}
SELECT days.day, bands.band, coalesce(cnt.n, 0) AS deliveries
FROM (SELECT DISTINCT day FROM bd) days CROSS JOIN bands LEFT JOIN cnt USING (day, band)"""


def delay_bands_week(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per Monday week with pickups, every day and band; future days zero."""
    return ops.delay_bands_week(_deliveries(spark, root), as_of[:10])


DELAY_BANDS_WEEK_SQL = f"""WITH {_BANDS_CTE},
wk AS (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week_start FROM bd),
dd AS (SELECT week_start, CAST(week_start + INTERVAL (i) DAY AS DATE) AS day FROM wk, range(7) t(i))
SELECT week_start, dd.day, bands.band,
       CASE WHEN dd.day > DATE '{TODAY}' THEN 0 ELSE coalesce(cnt.n, 0) END AS deliveries
FROM dd CROSS JOIN bands LEFT JOIN cnt ON cnt.day = dd.day AND cnt.band = bands.band"""


def delay_bands_month(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per month with pickups, every elapsed day and band."""
    return ops.delay_bands_month(_deliveries(spark, root), as_of[:10])


DELAY_BANDS_MONTH_SQL = f"""WITH {_BANDS_CTE},
mo AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS first FROM bd),
dd AS (SELECT strftime(first, '%Y-%m') AS month, CAST(g AS DATE) AS day
       FROM mo, generate_series(first, last_day(first), INTERVAL 1 DAY) t(g)
       WHERE CAST(g AS DATE) <= DATE '{TODAY}')
SELECT month, dd.day, bands.band, coalesce(cnt.n, 0) AS deliveries
FROM dd CROSS JOIN bands LEFT JOIN cnt ON cnt.day = dd.day AND cnt.band = bands.band"""


def delay_bands_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year with pickups, twelve months by four bands."""
    return ops.delay_bands_year(_deliveries(spark, root))


DELAY_BANDS_YEAR_SQL = f"""WITH {_BANDS_CTE},
ym AS (SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, band, sum(n) AS n
       FROM cnt GROUP BY 1, 2, 3),
sp AS (SELECT y.year, CAST(m AS INT) AS month FROM (SELECT DISTINCT year FROM ym) y, range(1, 13) t(m))
SELECT sp.year, sp.month, bands.band, CAST(coalesce(ym.n, 0) AS BIGINT) AS deliveries
FROM sp CROSS JOIN bands LEFT JOIN ym ON ym.year = sp.year AND ym.month = sp.month AND ym.band = bands.band"""


def delay_series_json(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the monthly band counts as one JSON chart document."""
    return ops.delay_series_json(_deliveries(spark, root))


def order_agent_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the delivering agent's contacts or why there are none."""
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id"])
    d = table_by(spark, root, "deliveries", "order_id", ["delivery_id", "order_id", "agent_id"])
    users = _users(spark, root, ["user_id", "full_name", "email", "phone_number"])
    return ops.order_agent_contacts(orders, d, users)


ORDER_AGENT_CONTACTS_SQL = f"""WITH {LAST_DELIVERY_CTE}
SELECT o.order_id, ld.agent_id,
       CASE WHEN ld.agent_id IS NULL THEN 'no_agent' WHEN u.user_id IS NULL THEN 'agent_not_a_user' ELSE 'ok' END
         AS outcome, u.full_name, u.email, u.phone_number
FROM (SELECT DISTINCT order_id FROM food_orders) o LEFT JOIN ld USING (order_id)
LEFT JOIN app_users u ON u.user_id = ld.agent_id"""


def unassigned_orders(spark: SparkSession, root: str) -> DataFrame:
    """Unassigned trips with order total, location and customer name."""
    d = table_by(spark, root, "deliveries", "order_id", ["delivery_id", "order_id", "status"])
    o = table_by(spark, root, "food_orders", "order_id",
                 ["order_id", "customer_id", "total_price", "delivery_location"])
    return ops.unassigned_orders(d, o, _users(spark, root, ["user_id", "full_name"]))


UNASSIGNED_ORDERS_SQL = """SELECT d.delivery_id, d.order_id, o.total_price, o.delivery_location, u.full_name
FROM (SELECT DISTINCT * FROM deliveries) d JOIN (SELECT DISTINCT * FROM food_orders) o USING (order_id)
JOIN app_users u ON u.user_id = o.customer_id WHERE lower(trim(d.status)) = 'unassigned'"""


def _order_parts(spark: SparkSession, root: str) -> list[DataFrame]:
    o = table_by(spark, root, "food_orders", "order_id",
                 ["order_id", "customer_id", "order_status", "total_price", "delivery_location"])
    d = table_by(spark, root, "deliveries", "order_id", ["delivery_id", "order_id", "agent_id", "status"])
    return [o, _users(spark, root, ["user_id", "full_name", "email"]), d, _agents(spark, root)]


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its customer and, where present, delivery and agent."""
    return ops.order_details(*_order_parts(spark, root))


ORDER_DETAILS_SQL = f"""WITH {LAST_DELIVERY_CTE}
SELECT o.order_id, u.full_name, u.email, o.order_status, o.total_price, o.delivery_location,
       ld.status AS delivery_status, ld.agent_id, a.name AS agent_name
FROM (SELECT DISTINCT * FROM food_orders) o JOIN app_users u ON u.user_id = o.customer_id
LEFT JOIN ld USING (order_id) LEFT JOIN agents a ON a.agent_id = ld.agent_id"""


def order_notes_details(spark: SparkSession, root: str) -> DataFrame:
    """The same orders with the first note left with each."""
    return ops.order_details(*_order_parts(spark, root), notes=scan_table(spark, root, "order_notes"))


ORDER_NOTES_DETAILS_SQL = f"""SELECT d.*, coalesce(n.description, 'No note found') AS order_note
FROM ({ORDER_DETAILS_SQL}) d LEFT JOIN (
  SELECT DISTINCT order_id, description FROM order_notes
  WHERE note_id IN (SELECT min(note_id) FROM order_notes GROUP BY order_id)) n USING (order_id)"""
