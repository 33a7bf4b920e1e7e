"""Jobs of the marketing team: the customer table and suggestions of what to order next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators import customers as ops
from mealpath.session import run_dir
from mealpath.sources.sinks import publish, published_version, read_published
from mealpath.sources.tables import table, table_by, task_count


def build_customer_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each user's orders, spend, favourite item, ratings and open cart; return the table.

    A later run with the same ``out`` replaces the table at once: readers see the old one or the new one.
    """
    out = out or run_dir(spark, "build_customer_profiles")
    profiles = ops.customer_profiles(
        table_by(spark, root, "app_users", "user_id", ["user_id"]),
        table_by(spark, root, "food_orders", "order_id", ["order_id", "customer_id", "total_price", "order_date"]),
        table_by(spark, root, "order_lines", "order_id", ["order_item_id", "order_id", "item_id", "quantity"]),
        table_by(spark, root, "feedback", "order_id", ["feedback_id", "order_id", "rating"]),
        table_by(spark, root, "cart_entries", "customer_id"))
    publish(spark, {"customers": profiles}, out, str(int(published_version(spark, out) or 0) + 1))
    return read_published(spark, out, "customers")


BUILD_CUSTOMER_PROFILES_SQL = """WITH o AS (SELECT DISTINCT order_id, customer_id, total_price, order_date FROM food_orders),
l AS (SELECT DISTINCT * FROM order_lines), f AS (SELECT DISTINCT * FROM feedback), c AS (SELECT DISTINCT * FROM cart_entries),
h AS (SELECT customer_id, count(*) AS orders, sum(total_price) AS spend, min(d) AS first_order, max(d) AS last_order
      FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM o) GROUP BY 1),
i AS (SELECT customer_id, item_id, row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, item_id) AS place
      FROM l JOIN o USING (order_id) WHERE item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT o.customer_id, count(*) AS n, avg(rating) AS mean FROM f JOIN o USING (order_id) GROUP BY 1),
b AS (SELECT customer_id, sum(quantity * price) AS worth FROM c GROUP BY 1)
SELECT user_id, coalesce(orders, 0) AS orders, coalesce(spend, 0) AS spend, first_order, last_order, i.item_id AS favourite_item,
       coalesce(r.n, 0) AS feedback_count, r.mean AS avg_rating, coalesce(b.worth, 0) AS cart_value
FROM (SELECT DISTINCT * FROM app_users) u LEFT JOIN h ON h.customer_id = user_id
LEFT JOIN i ON i.customer_id = user_id AND i.place = 1 LEFT JOIN r ON r.customer_id = user_id LEFT JOIN b ON b.customer_id = user_id"""


def recommend_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Suggest five items to each customer, by what is ordered together; also writes the item pairs."""
    out = out or run_dir(spark, "recommend_items")
    lines = table_by(spark, root, "order_lines", "order_id", ["order_item_id", "order_id", "item_id", "quantity"])
    version = str(int(published_version(spark, out) or 0) + 1)
    publish(spark, {"item_pairs": ops.item_pairs(lines).where("item_id <= other_id")}, out, version)
    half = read_published(spark, out, "item_pairs")
    pairs = half.unionByName(half.where("item_id < other_id").selectExpr("other_id AS item_id", "item_id AS other_id", "orders"))
    orders = table_by(spark, root, "food_orders", "order_id", ["order_id", "customer_id"])
    groups = max(3 * spark.sparkContext.defaultParallelism, task_count(spark, root) // 8)
    return ops.recommendations(pairs, orders, lines, table(spark, root, "menu_items", ["item_id", "available"]), groups=groups)


RECOMMEND_ITEMS_SQL = """WITH h AS (SELECT DISTINCT order_id, item_id FROM order_lines
      WHERE quantity > 0 AND order_id IS NOT NULL AND item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.item_id AS i, b.item_id AS j, count(*) AS n FROM h a JOIN h b USING (order_id) WHERE a.item_id <> b.item_id GROUP BY 1, 2),
c AS (SELECT DISTINCT customer_id, item_id FROM h JOIN food_orders USING (order_id) WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, j, sum(1000000 * p.n // n.n) AS score FROM c JOIN p ON p.i = c.item_id JOIN n USING (item_id)
      WHERE j IN (SELECT item_id FROM menu_items WHERE available) GROUP BY 1, 2),
k AS (SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, j) AS position
      FROM s ANTI JOIN c ON c.customer_id = s.customer_id AND c.item_id = s.j WHERE score > 0)
SELECT customer_id, position, j AS item_id, score FROM k WHERE position <= 5"""
