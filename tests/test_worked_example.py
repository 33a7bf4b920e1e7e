"""A five-order example worked by hand: bills, peaks, gains, best seller, line sums."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mealpath.operators import changes, sales

# Item prices of the example menu, all made up for the test.
ITEMS = [(1, "Dosa", "4.24"), (2, "Thali", "9.00"), (3, "Idli", "3.40"), (4, "Lassi", "2.15"), (5, "Biryani", "11.25")]
# Orders: id, date, stored total (not the line sum), all Completed; customer id equals order id.
ORDERS = [(1, "2024-02-03", "31.40"), (2, "2024-03-09", "14.10"), (3, "2024-05-21", "18.30"),
          (4, "2024-06-11", "12.60"), (5, "2024-09-27", "16.10")]
# Lines: order id, item id, quantity.
LINES = [(1, 1, 4), (1, 2, 1), (2, 3, 2), (2, 5, 1), (3, 4, 4), (3, 1, 1), (4, 2, 1), (4, 3, 1), (5, 5, 1), (5, 4, 2)]


@pytest.fixture(scope="module")
def example(spark):
    price = {i: Decimal(p) for i, _, p in ITEMS}
    menu_items = spark.createDataFrame([(i, n, Decimal(p)) for i, n, p in ITEMS],
                                       "item_id BIGINT, name STRING, price DECIMAL(18,2)")
    orders = spark.createDataFrame([(o, o, Decimal(t), "Completed", d) for o, d, t in ORDERS],
                                   "order_id BIGINT, customer_id BIGINT, total_price DECIMAL(18,2), "
                                   "order_status STRING, order_date STRING")
    lines = spark.createDataFrame([(10 * o + k, o, i, q, price[i]) for k, (o, i, q) in enumerate(LINES)],
                                  "order_item_id BIGINT, order_id BIGINT, item_id BIGINT, quantity INT, "
                                  "price DECIMAL(18,2)")
    return orders, lines, menu_items


def test_line_sums_differ_from_stored_totals(example):
    orders, lines, _ = example
    got = {r["order_id"]: (r["old_total"], r["total_price"]) for r in changes.recompute_order_totals(orders, lines).collect()}
    assert got[1] == (Decimal("31.40"), Decimal("25.96"))
    assert [got[o][1] for o in (2, 3, 4, 5)] == [Decimal("18.05"), Decimal("12.84"), Decimal("12.40"), Decimal("15.55")]


def test_only_february_is_a_peak(example):
    orders, _, _ = example
    peaks = {r["period"]: r["is_peak"] for r in sales.monthly_sales_with_peaks(orders).collect()}
    assert peaks == {"2024-02": True, "2024-03": False, "2024-05": False, "2024-06": False, "2024-09": False}


def test_gains_and_losses(example):
    orders, _, _ = example
    got = {r["month"]: (r["gain"], r["loss"]) for r in sales.revenue_gain_loss(orders).collect()}
    want = {2: (12.9, 0), 3: (0, 4.4), 5: (0, 0.2), 6: (0, 5.9), 9: (0, 2.4)}
    for m, (g, l) in want.items():
        assert got[m][0] == pytest.approx(g, abs=1e-9) and got[m][1] == pytest.approx(l, abs=1e-9)


def test_february_best_seller_and_shares(example):
    orders, lines, menu_items = example
    sold = sales.sold_lines(lines, orders)
    february = sales.item_sales(sold, menu_items, 2, 2024)
    assert [(r["name"], r["quantity"]) for r in february.collect()] == [("Dosa", 4), ("Thali", 1)]
    assert sales.best_seller(february).first()["name"] == "Dosa"
    shares = {r["name"]: r["share"] for r in sales.share_of_total(february, "quantity").collect()}
    assert shares == {"Dosa": 80.0, "Thali": 20.0}
    report = {(r["month"], r["name"]): r["is_best"] for r in sales.best_seller_report(sold, menu_items).collect()}
    assert report[(2, "Dosa")] and not report[(2, "Thali")]


def test_average_order_value_counts_missing_totals(spark):
    df = spark.createDataFrame([(1, None), (2, Decimal("3500"))], "order_id BIGINT, total_price DECIMAL(18,2)")
    assert sales.average_order_value(df).first()["average_value"] == 1750.0
    assert sales.average_order_value(df.where(F.lit(False))).first()["average_value"] == 0.0
