"""Order view jobs: history, paging, progress, search, addresses and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators import orders as ops
from mealpath.schemas import ROLES, ROLES_SCHEMA
from mealpath.sources.tables import scan_table, table, table_by

SEARCH_TEXT = "77"
SEARCH_STATUS = "delivered"


def _orders(spark, root, cols=None):
    return table(spark, root, "food_orders", cols)


def _users(spark, root, cols):
    return table(spark, root, "app_users", cols)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per order: header, time of day and its first two lines."""
    o = table_by(spark, root, "food_orders", "order_id",
                 ["order_id", "customer_id", "order_status", "total_price", "order_time"])
    lines = table_by(spark, root, "order_lines", "order_id")
    return ops.order_history(o, lines, table(spark, root, "menu_items", ["item_id", "name"]))


ORDER_HISTORY_SQL = """WITH l AS (SELECT l.*, m.name FROM (SELECT DISTINCT * FROM order_lines) l
                                  JOIN menu_items m USING (item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn FROM l),
it AS (SELECT order_id, list({'name': name, 'quantity': quantity, 'price': price} ORDER BY order_item_id) AS items
       FROM r WHERE rn <= 2 GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_status, o.total_price,
       CASE WHEN regexp_full_match(o.order_time,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN strftime(try_cast(replace(o.order_time, 'T', ' ') AS TIMESTAMP), '%H:%M') END AS time_text,
       it.items
FROM (SELECT DISTINCT * FROM food_orders) o JOIN it USING (order_id)"""


def page_orders(spark: SparkSession, root: str, page: int = 3, per_page: int = 20) -> DataFrame:
    """Page 3 of 20 orders of known customers, newest id first."""
    found = ops.search_orders(_orders(spark, root, ["order_id", "customer_id", "order_status", "total_price"]),
                          _users(spark, root, ["user_id", "full_name"]))
    return ops.page_orders(found, page, per_page)


PAGE_ORDERS_SQL = """WITH f AS (SELECT o.order_id FROM (SELECT DISTINCT * FROM food_orders) o
                                JOIN app_users u ON u.user_id = o.customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY order_id DESC) AS INT) AS position, order_id FROM f)
SELECT position, order_id, (SELECT count(*) FROM f) AS total_count, 60 < (SELECT count(*) FROM f) AS has_more
FROM r WHERE position BETWEEN 41 AND 60"""


def order_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress percentage of every order."""
    return ops.order_progress(_orders(spark, root, ["order_id", "order_status"]))


ORDER_PROGRESS_SQL = """SELECT order_id, CAST(CASE lower(trim(order_status)) WHEN 'order confirmed' THEN 10
  WHEN 'preparing' THEN 42 WHEN 'out for delivery' THEN 75 WHEN 'completed' THEN 100 ELSE 0 END AS INT) AS progress
FROM (SELECT DISTINCT * FROM food_orders)"""


def search_orders(spark: SparkSession, root: str, text: str = SEARCH_TEXT,
                  status: str = SEARCH_STATUS) -> DataFrame:
    """Delivered orders of customers whose id contains 77."""
    return ops.search_orders(_orders(spark, root, ["order_id", "customer_id", "order_status", "total_price"]),
                             _users(spark, root, ["user_id", "full_name"]), text, status)


SEARCH_ORDERS_SQL = """SELECT o.order_id, o.customer_id, u.full_name, o.order_status, o.total_price
FROM (SELECT DISTINCT * FROM food_orders) o JOIN app_users u ON u.user_id = o.customer_id
WHERE contains(CAST(o.customer_id AS VARCHAR), '77') AND lower(trim(o.order_status)) = 'completed'"""


def lookup_pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pending orders with their customer's email and name."""
    return ops.lookup_pending_orders(
        _orders(spark, root, ["order_id", "customer_id", "order_status", "total_price"]),
        _users(spark, root, ["user_id", "email", "full_name"]))


LOOKUP_PENDING_ORDERS_SQL = """SELECT o.order_id, o.customer_id, u.email, u.full_name, o.total_price
FROM (SELECT DISTINCT * FROM food_orders) o JOIN app_users u ON u.user_id = o.customer_id
WHERE lower(trim(o.order_status)) = 'pending'"""


def check_serviceable(spark: SparkSession, root: str) -> DataFrame:
    """Each order's delivery address against the served pincodes."""
    return ops.check_serviceable(_orders(spark, root, ["order_id", "delivery_location"]))


def validate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Email and phone format flags per user."""
    return ops.validate_contacts(_users(spark, root, ["user_id", "email", "phone_number"]))


VALIDATE_CONTACTS_SQL = """SELECT user_id,
  coalesce(regexp_matches(email, '^[^@]+@[^@]+\\.[^@]+'), false) AS email_loose,
  coalesce(regexp_full_match(email, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+'), false) AS email_strict,
  coalesce(regexp_full_match(phone_number, '[0-9]{10}'), false) AS phone_ok
FROM app_users"""


def status_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every stored status spelling with its canonical label and row count."""
    return ops.status_vocabulary({
        "food_orders": scan_table(spark, root, "food_orders", ["order_status"]),
        "deliveries": scan_table(spark, root, "deliveries", ["status"]),
        "agents": scan_table(spark, root, "agents", ["status"]),
    })


def users_with_roles(spark: SparkSession, root: str) -> DataFrame:
    """Users' contact details with their role name."""
    roles = spark.createDataFrame(ROLES, ROLES_SCHEMA)
    return ops.users_with_roles(_users(spark, root, ["user_id", "email", "full_name", "phone_number", "role_id"]),
                                roles)


CHECK_SERVICEABLE_SQL = """WITH p AS (SELECT order_id,
    CAST(nullif(regexp_extract(delivery_location, '(?:^|[^0-9])([0-9]{6})(?:[^0-9]|$)', 1), '') AS INT) AS pincode
  FROM (SELECT DISTINCT * FROM food_orders))
SELECT order_id, pincode, CASE WHEN pincode IS NULL THEN 'no_pincode'
  WHEN pincode NOT BETWEEN 500001 AND 500025 THEN 'outside_area' ELSE 'ok' END AS outcome FROM p"""

STATUS_VOCABULARY_SQL = """WITH r AS (
  SELECT 'food_orders' AS table_name, order_status AS raw_value, count(*) AS row_count FROM food_orders GROUP BY 2
  UNION ALL SELECT 'deliveries', status, count(*) FROM deliveries GROUP BY 2
  UNION ALL SELECT 'agents', status, count(*) FROM agents GROUP BY 2),
s AS (SELECT *, regexp_replace(lower(trim(raw_value)), '\\s+', '_', 'g') AS slug FROM r)
SELECT table_name, raw_value, coalesce(CASE
  WHEN table_name = 'food_orders' THEN CASE slug WHEN 'pending' THEN 'Pending' WHEN 'order_confirmed' THEN 'Order Confirmed'
    WHEN 'preparing' THEN 'Preparing' WHEN 'out_for_delivery' THEN 'Out for Delivery' WHEN 'completed' THEN 'Completed'
    WHEN 'cancelled' THEN 'Cancelled' WHEN 'canceled' THEN 'Cancelled' WHEN 'new' THEN 'New'
    WHEN 'in_progress' THEN 'In Progress' WHEN 'delayed' THEN 'Delayed' END
  WHEN table_name = 'deliveries' THEN CASE slug WHEN 'unassigned' THEN 'Unassigned' WHEN 'assigned' THEN 'Assigned'
    WHEN 'out_for_delivery' THEN 'Out for Delivery' WHEN 'delivered_on_time' THEN 'Delivered on time'
    WHEN 'delivered_delayed' THEN 'Delivered delayed' WHEN 'cancelled' THEN 'Cancelled' END
  ELSE CASE slug WHEN 'available' THEN 'available' WHEN 'on_delivery' THEN 'on delivery'
    WHEN 'in_delivery' THEN 'on delivery' WHEN 'off_duty' THEN 'off duty' WHEN 'not_at_work' THEN 'off duty' END
  END, raw_value) AS canonical, row_count FROM s"""
