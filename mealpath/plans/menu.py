"""Menu, cart and billing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators import menu as ops
from mealpath.session import run_dir
from mealpath.sources.sinks import write_table
from mealpath.sources.tables import table, table_by

FILTER_CATEGORIES = [1, 2, 3, 4, 5, 6, 7]
FILTER_PREFERENCES = [1]
FILTER_TEXT = "CHICKEN"


def menu_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per menu item with category and dietary preferences."""
    return ops.menu_catalog(table(spark, root, "menu_items"), table(spark, root, "menu_categories"),
                            table(spark, root, "item_diets"), table(spark, root, "diet_preferences"))


MENU_CATALOG_SQL = """WITH p AS (
  SELECT l.item_id, list(l.preference_id ORDER BY l.preference_id) AS ids,
         string_agg(dp.preference_name, ', ' ORDER BY l.preference_id) AS names
  FROM (SELECT DISTINCT item_id, preference_id FROM item_diets) l
  JOIN diet_preferences dp USING (preference_id) GROUP BY 1)
SELECT m.item_id, m.name, m.price, m.available, c.category_name, p.names AS preferences,
       coalesce(p.ids, []) AS preference_ids
FROM menu_items m LEFT JOIN menu_categories c USING (category_id) LEFT JOIN p USING (item_id)"""


def filter_menu(spark: SparkSession, root: str) -> DataFrame:
    """Items in categories 1-7 with preference 1 whose name or description mentions chicken."""
    out = ops.filter_menu(table(spark, root, "menu_items"), table(spark, root, "item_diets"),
                          FILTER_CATEGORIES, FILTER_PREFERENCES, FILTER_TEXT)
    return out.select("item_id", "name")


FILTER_MENU_SQL = """SELECT item_id, name FROM menu_items
WHERE category_id IN (1, 2, 3, 4, 5, 6, 7)
  AND item_id IN (SELECT item_id FROM item_diets WHERE preference_id = 1)
  AND (contains(lower(name), 'chicken') OR coalesce(contains(lower(description), 'chicken'), false))"""


def sort_menu(spark: SparkSession, root: str) -> DataFrame:
    """Menu positions by name in Unicode root collation."""
    return ops.sort_menu(table(spark, root, "menu_items", ["item_id", "name", "price"]))


def export_menu(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full menu with formatted prices and category names, also written as CSV."""
    rows = ops.export_menu_rows(table(spark, root, "menu_items"), table(spark, root, "menu_categories"))
    out = out or run_dir(spark, "export_menu")
    write_table(rows, f"{out}/menu", "csv")
    return rows


EXPORT_MENU_SQL = """SELECT m.item_id, m.name, m.description, '$' || printf('%.2f', m.price) AS price_text,
       c.category_name FROM menu_items m LEFT JOIN menu_categories c USING (category_id)"""


def _cart(spark, root):
    return table(spark, root, "cart_entries")


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cart rows with item name, image and availability."""
    return ops.cart_lines(_cart(spark, root), table(spark, root, "menu_items"))


CART_LINES_SQL = """SELECT c.cart_id, c.customer_id, c.item_id, m.name, m.image_url, m.available, c.quantity, c.price,
       CAST(c.quantity * c.price AS DECIMAL(29,2)) AS line_total
FROM cart_entries c JOIN menu_items m USING (item_id)"""


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per user: items and amount in the cart."""
    return ops.cart_totals(table(spark, root, "app_users", ["user_id"]), _cart(spark, root))


CART_TOTALS_SQL = """WITH p AS (SELECT customer_id, sum(quantity) AS n, sum(quantity * price) AS a
                                 FROM cart_entries GROUP BY 1)
SELECT u.user_id, CAST(coalesce(p.n, 0) AS BIGINT) AS items, CAST(coalesce(p.a, 0) AS DECIMAL(29,2)) AS amount
FROM app_users u LEFT JOIN p ON p.customer_id = u.user_id"""


def cart_bill(spark: SparkSession, root: str) -> DataFrame:
    """Customer bill for each open cart."""
    lines = ops.cart_lines(_cart(spark, root), table(spark, root, "menu_items"))
    return ops.customer_bill(lines, "customer_id", money="decimal(29,2)")


def _bill_sql(source: str, key: str, money: str) -> str:
    return f"""WITH s AS (SELECT {key}, sum(quantity * price) AS sub FROM {source} GROUP BY 1),
t AS (SELECT {key}, sub, round_even(sub * 0.02, 2) AS g, round_even(sub * 0.10, 2) AS st FROM s)
SELECT {key}, CAST(sub AS {money}) AS subtotal, CAST(g AS {money}) AS gst, CAST(st AS {money}) AS sales_tax,
       CAST(g + st AS {money}) AS taxes, CAST(5 AS {money}) AS fee, CAST(sub + g + st + 5 AS {money}) AS total
FROM t"""


CART_BILL_SQL = _bill_sql("(SELECT c.* FROM cart_entries c JOIN menu_items m USING (item_id))",
                          "customer_id", "DECIMAL(29,2)")


def _lines(spark, root):
    return table_by(spark, root, "order_lines", "order_id")


def customer_order_bill(spark: SparkSession, root: str) -> DataFrame:
    """Customer-facing bill per order at the prices paid."""
    return ops.customer_bill(_lines(spark, root), "order_id")


CUSTOMER_ORDER_BILL_SQL = _bill_sql("(SELECT DISTINCT * FROM order_lines)", "order_id", "DECIMAL(28,2)")


def admin_bill(spark: SparkSession, root: str) -> DataFrame:
    """Staff-facing bill per order: 10% tax and a fee of 100, rounded once."""
    return ops.admin_bill(_lines(spark, root))


ADMIN_BILL_SQL = """WITH s AS (SELECT order_id, sum(quantity * price) AS sub FROM (SELECT DISTINCT * FROM order_lines)
                             GROUP BY 1)
SELECT order_id, CAST(sub AS DECIMAL(28,2)) AS subtotal,
       CAST(round_even(sub + sub * 0.10 + 100, 2) AS DECIMAL(28,2)) AS total FROM s"""


def unavailable_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the names of unavailable items in the cart."""
    return ops.unavailable_cart_items(ops.cart_lines(_cart(spark, root), table(spark, root, "menu_items")))


UNAVAILABLE_CART_ITEMS_SQL = """SELECT c.customer_id, string_agg(m.name, ', ' ORDER BY c.cart_id) AS names
FROM cart_entries c JOIN menu_items m USING (item_id) WHERE NOT m.available GROUP BY 1"""


def order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with item details and line totals at the price paid."""
    return ops.order_line_totals(table(spark, root, "order_lines"), table(spark, root, "menu_items"))


ORDER_LINE_TOTALS_SQL = """SELECT l.order_item_id, l.order_id, m.name, m.description, m.image_url, l.quantity, l.price,
       CAST(l.quantity * l.price AS DECIMAL(29,2)) AS line_total
FROM (SELECT DISTINCT * FROM order_lines) l JOIN menu_items m USING (item_id)"""
