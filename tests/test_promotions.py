"""The promotion report by hand, at the edges of its rules."""

import datetime
from decimal import Decimal

from mealpath.operators.promotions import promotion_report


def at(day, hour=0):
    return datetime.datetime(2024, 5, day, hour)


def test_claims_and_orders_at_the_edges(spark):
    promotions = spark.createDataFrame(
        [(1, "first", at(1).date(), at(10).date(), "percentage", 20, None, True), (2, "each", at(5).date(), at(6).date(), "fixed", 100, 500, False),
         (3, "unused", at(20).date(), at(21).date(), "fixed", 100, None, False)],
        "promotion_id INT, title STRING, valid_from DATE, valid_until DATE, discount_type STRING, discount_amount INT, least_total INT, first_only BOOLEAN")
    requests = spark.createDataFrame(
        [(7, 1, at(3)), (7, 1, at(2)), (7, 2, at(4, 23)), (8, 2, at(6, 23)), (8, 1, at(11)), (7, 2, at(5)), (None, 1, at(2)), (9, 9, at(2)), (9, 1, None)],
        "user_id BIGINT, promotion_id INT, event_time TIMESTAMP_NTZ")
    orders = spark.createDataFrame(
        [(1, 7, at(1, 23), "900.00"), (3, 7, at(2), "10.13"), (2, 7, at(2), "0.13"), (4, 7, at(5), "500.00"), (5, 7, at(6, 23), "499.99"),
         (6, 7, at(7), "800.00"), (7, 8, at(6, 22), "700.00"), (8, None, at(6), "700.00"), (9, 7, None, "700.00")],
        "order_id BIGINT, customer_id BIGINT, order_time TIMESTAMP_NTZ, total_price STRING").selectExpr("* EXCEPT (total_price)", "CAST(total_price AS DECIMAL(18,2)) AS total_price")
    got = {r.title: tuple(r)[2:] for r in promotion_report(promotions, requests, orders).collect()}
    assert got == {"first": (1, 1, Decimal("0.13"), Decimal("0.03")), "each": (2, 1, Decimal("500.00"), Decimal("100.00")), "unused": (0, 0, 0, 0)}
    assert promotion_report(promotions, requests, orders.limit(0)).count() == 3
    assert promotion_report(promotions, requests.limit(0), orders).agg({"claims": "sum"}).first()[0] == 0
