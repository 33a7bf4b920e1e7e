"""Sales jobs: trends, peaks, best sellers and customer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators import sales as ops
from mealpath.plans.sql import LINES_CTE, ORDERS_CTE
from mealpath.session import run_dir
from mealpath.sources.tables import table, table_by

AS_OF_DAY = "2024-12-31"

ORDER_COLS = ["order_id", "customer_id", "total_price", "order_status", "order_date"]
SPEND_COLS = ["order_id", "customer_id", "total_price", "order_date"]


def _orders(spark, root, cols=None):
    return table(spark, root, "food_orders", cols or ORDER_COLS)


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Total sales and order count per order date."""
    return ops.sales_by_day(_orders(spark, root, ["order_id", "total_price", "order_date"]))


SALES_BY_DAY_SQL = f"""WITH {ORDERS_CTE}
SELECT day AS order_date, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales, count(*) AS order_count
FROM od WHERE day IS NOT NULL GROUP BY day"""


def sales_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per Monday-based week label."""
    return ops.sales_by_week(_orders(spark, root, ["order_id", "total_price", "order_date"]))


SALES_BY_WEEK_SQL = f"""WITH {ORDERS_CTE}
SELECT strftime(day, '%Y-%W') AS period, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM od WHERE day IS NOT NULL GROUP BY 1, 2"""


def sales_trend_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly sales with peak months flagged; also writes the text report.

    The report is one ``yyyy-MM: total`` line per month in period order, in a
    single text file (one line per month, so one small task writes it).
    """
    result = ops.monthly_sales_with_peaks(
        _orders(spark, root, ["order_id", "total_price", "order_date"]))
    out = out or run_dir(spark, "sales_trend_report")
    (ops.report_lines(result).repartition(1).sortWithinPartitions("period").select("value")
     .write.mode("overwrite").text(f"{out}/report"))
    return result


SALES_TREND_REPORT_SQL = f"""WITH {ORDERS_CTE},
m AS (SELECT strftime(day, '%Y-%m') AS period, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
      FROM od WHERE day IS NOT NULL GROUP BY 1),
s AS (SELECT avg(CAST(total_sales AS DOUBLE)) AS mu, stddev_samp(CAST(total_sales AS DOUBLE)) AS sd FROM m)
SELECT period, total_sales, coalesce(CAST(total_sales AS DOUBLE) > mu + sd, false) AS is_peak FROM m, s"""


def revenue_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with gain or loss against the year's mean month."""
    return ops.revenue_gain_loss(_orders(spark, root, ["order_id", "total_price", "order_date"]))


REVENUE_GAIN_LOSS_SQL = f"""WITH {ORDERS_CTE},
m AS (SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
             CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue
      FROM od WHERE day IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY year) AS mu FROM m)
SELECT year, month, revenue, greatest(CAST(revenue AS DOUBLE) - mu, 0.0) AS gain,
       greatest(mu - CAST(revenue AS DOUBLE), 0.0) AS loss FROM w"""


def sales_years(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years with at least one readable order date."""
    return ops.sales_years(_orders(spark, root, ["order_id", "order_date"]))


SALES_YEARS_SQL = f"""WITH {ORDERS_CTE}
SELECT DISTINCT CAST(year(day) AS INT) AS year FROM od WHERE day IS NOT NULL"""


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Order count and spend per customer and order date."""
    return ops.customer_daily_spend(_orders(spark, root, SPEND_COLS))


CUSTOMER_DAILY_SPEND_SQL = f"""WITH {ORDERS_CTE}
SELECT customer_id, day AS order_date, count(*) AS order_count,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_spend
FROM od WHERE day IS NOT NULL GROUP BY 1, 2"""


def daily_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend per order date over all customers."""
    return ops.daily_order_frequency(_orders(spark, root, ["order_id", "total_price", "order_date"]))


DAILY_ORDER_FREQUENCY_SQL = f"""WITH {ORDERS_CTE}
SELECT day AS order_date, count(*) AS order_count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_spend
FROM od WHERE day IS NOT NULL GROUP BY 1"""


def customers_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per delivery location string."""
    return ops.customers_by_location(
        _orders(spark, root, ["order_id", "customer_id", "delivery_location"]))


CUSTOMERS_BY_LOCATION_SQL = """SELECT delivery_location, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM food_orders) WHERE delivery_location IS NOT NULL GROUP BY 1"""


def order_volume(spark: SparkSession, root: str, as_of: str = AS_OF_DAY) -> DataFrame:
    """Order counts: total, trailing year, trailing month and on the reporting day."""
    return ops.order_volume(_orders(spark, root, ["order_id", "order_date"]), as_of)


ORDER_VOLUME_SQL = f"""WITH {ORDERS_CTE}
SELECT count(*) AS total_orders,
       CAST(count_if(day >= DATE '2023-12-31') AS BIGINT) AS last_year,
       CAST(count_if(day >= DATE '2024-12-01') AS BIGINT) AS last_month,
       CAST(count_if(day = DATE '2024-12-31') AS BIGINT) AS today
FROM od"""


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all, completed, cancelled and delayed orders."""
    return ops.order_status_counts(_orders(spark, root, ["order_id", "order_status"]))


ORDER_STATUS_COUNTS_SQL = """WITH o AS (SELECT DISTINCT *, lower(trim(order_status)) AS s FROM food_orders)
SELECT count(*) AS total, CAST(count_if(s = 'completed') AS BIGINT) AS completed,
       CAST(count_if(s IN ('cancelled', 'canceled')) AS BIGINT) AS cancelled,
       CAST(count_if(s = 'delayed') AS BIGINT) AS delayed FROM o"""


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Sum of known totals divided by the number of orders."""
    return ops.average_order_value(_orders(spark, root, ["order_id", "total_price"]))


AVERAGE_ORDER_VALUE_SQL = """SELECT coalesce(sum(CAST(total_price AS DOUBLE)) / nullif(count(*), 0), 0.0)
       AS average_value FROM (SELECT DISTINCT * FROM food_orders)"""


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's five latest orders by order date."""
    return ops.recent_orders(_orders(spark, root, SPEND_COLS), 5)


RECENT_ORDERS_SQL = f"""WITH {ORDERS_CTE},
r AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day DESC, order_id) AS INT)
             AS recency, order_id, day AS order_date, total_price
      FROM od WHERE day IS NOT NULL AND customer_id IS NOT NULL)
SELECT * FROM r WHERE recency <= 5"""


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders numbered in date order."""
    return ops.purchase_history(_orders(spark, root, SPEND_COLS))


PURCHASE_HISTORY_SQL = f"""WITH {ORDERS_CTE}
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day, order_id) AS INT) AS position,
       order_id, day AS order_date, total_price
FROM od WHERE day IS NOT NULL AND customer_id IS NOT NULL"""


def _sold(spark, root):
    lines = table_by(spark, root, "order_lines", "order_id",
                     ["order_item_id", "order_id", "item_id", "quantity"])
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id", "order_date"])
    return ops.sold_lines(lines, orders)


def best_seller_report(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per item name per month, its share, and the month's best seller."""
    menu = table(spark, root, "menu_items", ["item_id", "name"])
    return ops.best_seller_report(_sold(spark, root), menu)


_SOLD_CTE = f"""{ORDERS_CTE}, {LINES_CTE},
s AS (SELECT CAST(year(od.day) AS INT) AS year, CAST(month(od.day) AS INT) AS month, m.name, l.quantity
      FROM l JOIN od ON l.order_id = od.order_id JOIN menu_items m ON l.item_id = m.item_id
      WHERE od.day IS NOT NULL)"""

BEST_SELLER_REPORT_SQL = f"""WITH {_SOLD_CTE},
q AS (SELECT year, month, name, CAST(sum(quantity) AS BIGINT) AS quantity FROM s GROUP BY 1, 2, 3)
SELECT year, month, name, quantity,
       100.0 * quantity / nullif(sum(quantity) OVER (PARTITION BY year, month), 0) AS share,
       row_number() OVER (PARTITION BY year, month ORDER BY quantity DESC, name COLLATE "C") = 1 AS is_best
FROM q"""


def best_sellers_by_calendar_month(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per item name per calendar month pooled over years, with the best seller."""
    menu = table(spark, root, "menu_items", ["item_id", "name"])
    return ops.best_sellers_by_calendar_month(_sold(spark, root), menu)


BEST_SELLERS_BY_CALENDAR_MONTH_SQL = f"""WITH {_SOLD_CTE},
q AS (SELECT month, name, CAST(sum(quantity) AS BIGINT) AS quantity FROM s GROUP BY 1, 2)
SELECT month, name, quantity,
       row_number() OVER (PARTITION BY month ORDER BY quantity DESC, name COLLATE "C") = 1 AS is_best
FROM q"""


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ordering customers per month, exact order counts."""
    return ops.approx_distinct_customers_by_month(
        _orders(spark, root, ["order_id", "customer_id", "order_date"]))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals with peaks, without writing the report (the headline query)."""
    return ops.monthly_sales_with_peaks(
        _orders(spark, root, ["order_id", "total_price", "order_date"]))


REPORT_YEAR = 2024
REPORT_MONTH = 12


def monthly_revenue(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Monthly totals of one year (all statuses), read through a half-open date range."""
    return ops.monthly_revenue(_orders(spark, root, ["order_id", "total_price", "order_date"]), year)


MONTHLY_REVENUE_SQL = f"""WITH {ORDERS_CTE}
SELECT CAST(month(day) AS INT) AS month, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue
FROM od WHERE day >= DATE '{REPORT_YEAR}-01-01' AND day < DATE '{REPORT_YEAR + 1}-01-01' GROUP BY 1"""


def item_sales(spark: SparkSession, root: str, month: int = REPORT_MONTH, year: int | None = None) -> DataFrame:
    """Quantity per item name in one calendar month (pooled over years unless ``year`` is given),
    with its share of the month and the best seller flagged."""
    menu = table(spark, root, "menu_items", ["item_id", "name"])
    # the windows see one row per item name
    return ops.flag_best(ops.share_of_total(ops.item_sales(_sold(spark, root), menu, month, year), "quantity"), [])


ITEM_SALES_SQL = f"""WITH {_SOLD_CTE},
q AS (SELECT name, CAST(sum(quantity) AS BIGINT) AS quantity FROM s WHERE month = {REPORT_MONTH} GROUP BY 1)
SELECT name, quantity, 100.0 * quantity / nullif(sum(quantity) OVER (), 0) AS share,
       row_number() OVER (ORDER BY quantity DESC, name COLLATE "C") = 1 AS is_best FROM q"""
