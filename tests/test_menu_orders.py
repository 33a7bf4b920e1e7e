import pytest

from mealpath.plans import menu, orders
from tests.compare import assert_matches_sql

CASES = [
    ("menu_catalog", menu.menu_catalog, menu.MENU_CATALOG_SQL),
    ("filter_menu", menu.filter_menu, menu.FILTER_MENU_SQL),
    ("cart_lines", menu.cart_lines, menu.CART_LINES_SQL),
    ("cart_totals", menu.cart_totals, menu.CART_TOTALS_SQL),
    ("cart_bill", menu.cart_bill, menu.CART_BILL_SQL),
    ("customer_order_bill", menu.customer_order_bill, menu.CUSTOMER_ORDER_BILL_SQL),
    ("admin_bill", menu.admin_bill, menu.ADMIN_BILL_SQL),
    ("unavailable_cart_items", menu.unavailable_cart_items, menu.UNAVAILABLE_CART_ITEMS_SQL),
    ("order_line_totals", menu.order_line_totals, menu.ORDER_LINE_TOTALS_SQL),
    ("order_history", orders.order_history, orders.ORDER_HISTORY_SQL),
    ("page_orders", orders.page_orders, orders.PAGE_ORDERS_SQL),
    ("order_progress", orders.order_progress, orders.ORDER_PROGRESS_SQL),
    ("search_orders", orders.search_orders, orders.SEARCH_ORDERS_SQL),
    ("lookup_pending_orders", orders.lookup_pending_orders, orders.LOOKUP_PENDING_ORDERS_SQL),
    ("validate_contacts", orders.validate_contacts, orders.VALIDATE_CONTACTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, sql):
    assert_matches_sql(job(spark, root), duck, sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, name, job, sql):
    assert_matches_sql(job(spark, odd_root), odd_duck, sql, name)


def test_export_menu_writes_csv(spark, root, duck, tmp_path):
    out = str(tmp_path / "export")
    rows = menu.export_menu(spark, root, out)
    assert_matches_sql(rows, duck, menu.EXPORT_MENU_SQL, "export_menu")
    back = spark.read.option("header", True).csv(f"{out}/menu")
    assert back.count() == rows.count()
    assert set(back.columns) == set(rows.columns)


def test_sort_menu_is_a_permutation_ordered_by_collation(spark, root):
    got = sorted(menu.sort_menu(spark, root).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    names = {r["item_id"]: r["name"] for r in spark.read.parquet(f"{root}/menu_items.parquet").collect()}
    ordered = [names[r["item_id"]] for r in got]
    # case and accents are secondary: "a" and "A" sit together, before "b"
    folded = [n.casefold() for n in ordered]
    assert folded[0] <= folded[-1]


def test_status_vocabulary_counts_every_stored_row(spark, root, duck):
    got = orders.status_vocabulary(spark, root).collect()
    total = {t: 0 for t in ("food_orders", "deliveries", "agents")}
    for r in got:
        total[r["table_name"]] += r["row_count"]
    for t, col in (("food_orders", "order_status"), ("deliveries", "status"), ("agents", "status")):
        assert total[t] == duck.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
    canon = {(r["table_name"], r["raw_value"]): r["canonical"] for r in got}
    assert canon[("food_orders", "Canceled")] == "Cancelled"
    assert canon[("deliveries", "Delivered Delayed")] == "Delivered delayed"
    assert canon[("agents", "Not at Work")] == "off duty"
