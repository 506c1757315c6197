"""Figures that several marts need are made once and shared."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import marts, quality
from salesmart.plans import jobs, pipeline


def _lines(spark):
    day = dt.date(2024, 3, 1)
    orders = spark.createDataFrame(
        [(k, k % 3 or None, k % 2, day + dt.timedelta(days=k), "completed" if k % 4 else "returned") for k in range(20)],
        "order_id long, customer_id long, store_id long, order_date date, status string")
    items = spark.createDataFrame(
        [(k, k % 25, k % 5, 1, 1.15, 0.0, 1.15) for k in range(60)],
        "order_item_id long, order_id long, product_id long, quantity long, unit_price double, discount double, line_total double")
    return orders, items


def test_kept_lines_need_no_shuffle_for_sums_per_order(spark, capsys):
    orders, items = _lines(spark)
    with pipeline.kept(marts.enriched_items(orders.hint("merge"), items)) as lines:
        sums = lines.groupBy("order_id", "store_id").agg(marts.sum_cents("line_total").alias("revenue"))
        capsys.readouterr()
        sums.explain()
        assert "Exchange" not in capsys.readouterr().out.split("InMemoryRelation")[0]
        assert sums.count() == 15


def test_totals_of_orders_give_the_summary_of_buyers(spark):
    orders, items = _lines(spark)
    from_totals = marts.summary_of_orders(orders, marts.order_totals(items))
    from_lines = marts.customer_order_summary(marts.enriched_items(orders, items))
    assert from_totals.schema.simpleString() == from_lines.schema.simpleString()
    assert from_totals.count() == 3 and from_totals.exceptAll(from_lines).isEmpty() and from_lines.exceptAll(from_totals).isEmpty()


def test_over_a_million_products_are_looked_up_without_moving_the_lines(spark, capsys):
    orders, items = _lines(spark)
    products = spark.range(1_100_000).select(F.col("id").alias("product_id"), F.lit("Sports").alias("category"), F.lit(1.15).alias("price"))
    sums = marts.category_month_sums(marts.enriched_items(orders, items), products)
    band = quality.price_band_check(items, products)
    for looked_up in (sums, band):
        capsys.readouterr()
        looked_up.explain(True)
        assert "rightHint=(strategy=broadcast)" in capsys.readouterr().out
    assert [tuple(r) for r in sums.select("category", "orders", "units").collect()] == [("Sports", 15, 37)]
    assert band.first()["observed"] == 0


@pytest.mark.parametrize("name, raw", [("gold_changes", "bronze_"), ("segment_migration", "bronze_"), ("margin_distribution", "bronze_"),
                                       ("kpi_tiles", "bronze_customers"), ("late_line_restatement", "bronze_order_items")])
def test_reports_do_not_build_their_marts_again(spark, small_dir, name, raw):
    assert not [f for f in getattr(jobs, name)(spark, small_dir).inputFiles() if f"/{raw}" in f]
