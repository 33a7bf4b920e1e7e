"""Jobs of the service desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealpath.operators.service_desk import order_cards
from mealpath.plans.orders import ORDER_HISTORY_SQL
from mealpath.plans.sql import LAST_DELIVERY_CTE
from mealpath.sources.buckets import write_buckets
from mealpath.sources.tables import scan_table, table

ORDER_TABLES = {"food_orders": ["order_id", "customer_id", "order_status", "total_price", "delivery_location"],
                "order_lines": ["order_item_id", "order_id", "item_id", "quantity", "price"],
                "deliveries": ["delivery_id", "order_id", "agent_id", "status", "pickup_time", "delivery_time"],
                "order_notes": ["note_id", "order_id", "description"]}


def build_order_cards(spark: SparkSession, root: str, buckets: int | None = None, out: str | None = None) -> DataFrame:
    """Store the order tables, without copies, in buckets by order, and join them to one row per order for the service desk."""
    names = write_buckets(spark, {name: table(spark, root, name, columns) for name, columns in ORDER_TABLES.items()}, "order_id", buckets, out)
    return order_cards(*(spark.table(names[name]) for name in ORDER_TABLES),
                       *(scan_table(spark, root, name) for name in ("menu_items", "app_users", "agents")))


BUILD_ORDER_CARDS_SQL = f"""WITH {LAST_DELIVERY_CTE}
SELECT o.order_id, o.order_status, o.total_price, o.delivery_location, u.full_name AS customer, u.email, u.phone_number, h.items,
       ld.status AS delivery_status, ld.agent_id, a.name AS agent_name, ld.pickup_time, ld.delivery_time,
       coalesce(n.description, 'No note found') AS order_note
FROM (SELECT DISTINCT * FROM food_orders) o LEFT JOIN ({ORDER_HISTORY_SQL}) h USING (order_id) LEFT JOIN ld USING (order_id)
LEFT JOIN (SELECT DISTINCT order_id, description FROM order_notes
           WHERE note_id IN (SELECT min(note_id) FROM order_notes GROUP BY order_id)) n USING (order_id)
LEFT JOIN app_users u ON u.user_id = o.customer_id LEFT JOIN agents a ON a.agent_id = ld.agent_id"""
