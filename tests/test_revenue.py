"""Lost lines and revenue effects on small tables with known answers, made up for the test."""

from __future__ import annotations

import datetime as dt

from salesmart import schemas
from salesmart.operators.revenue import revenue_drivers, revenue_leakage


def test_every_line_has_one_reason(spark):
    items = [(1, 1, 7, 2, 5.0, 0.0), (1, 1, 7, 2, 5.0, 0.0), (2, 1, 8, 1, 3.0, 0.5), (3, 2, 7, 1, 1.0, 0.0), (4, 3, 7, 1, 2.0, 0.0), (5, None, 7, 1, 4.0, 0.0),
             (6, 9, 7, 1, 4.0, 0.0), (7, 1, 7, 0, 4.0, 0.0), (None, 1, 7, 1, 4.0, 0.0), (8, 1, 7, 1, 1.0, 0.0), (8, 1, 7, 1, 2.0, 0.0)]
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame([(1, 4, 6, day, "completed", "web"), (2, 4, 6, day, "returned", "web")], schemas.ORDERS)
    raw = orders.union(spark.createDataFrame([(3, 4, 6, None, "completed", "web")], schemas.ORDERS))
    found = revenue_leakage(spark.createDataFrame(items, schemas.ORDER_ITEMS), raw, orders, spark.createDataFrame([(7,)], "product_id long"),
                            spark.createDataFrame([(6,)], "store_id long"), spark.createDataFrame([], "customer_id long")).collect()
    early = {"repeated_line": (1, 10.0), "ambiguous_line": (2, 3.0), "invalid_line": (2, None), "unknown_order": (2, 8.0), "rejected_order": (1, 2.0), "not_completed": (1, 1.0)}
    last = {"gold_revenue_by_category_month": {"kept": (1, 10.0), "no_match": (1, 1.5)}, "gold_product_performance": {"kept": (1, 10.0), "no_match": (1, 1.5)},
            "gold_store_kpis": {"kept": (2, 11.5)}, "gold_customer_rfm": {"no_match": (2, 11.5)}}
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {(t, reason): n for t, own in last.items() for reason, n in (early | own).items()}
    assert len(found) == sum(6 + len(own) for own in last.values())


def test_effects_add_up_to_the_change(spark):
    old, new = dt.date(2023, 5, 1), dt.date(2024, 5, 1)
    lines = [(1, old, 10, 100.0), (1, new, 12, 108.0), (2, old, 1, 7.0), (3, new, 2, 9.0), (4, dt.date(2022, 1, 1), 5, 50.0), (5, new, 1, 1.0)]
    enriched = spark.createDataFrame(lines, "product_id long, order_date date, quantity long, line_total double")
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None)], "product_id long, category string")
    assert {tuple(r) for r in revenue_drivers(enriched, products, 2024).collect()} == {
        ("a", 107.0, 117.0, 20.0, -12.0, 9.0, -7.0), (None, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0)}
