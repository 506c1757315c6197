"""Cleaning rules, money arithmetic and segment rules on hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators import rfm, silver


def _reasons(spark, entity, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(entity.reject_reason()).collect()]


CUSTOMER_SCHEMA = ("customer_id bigint, full_name string, email string, city string, state string, "
                   "signup_date date, segment string, age bigint")


def _customer(cid=1, email="lee@example.org", age=30):
    return (cid, "Ann Lee", email, "Reno", "NV", dt.date(2021, 1, 1), "New", age)


def test_customer_rule_boundaries(spark):
    accepted = [_customer(), _customer(email="@"), _customer(age=18), _customer(age=64),
                _customer(age=100)]
    assert _reasons(spark, silver.CUSTOMERS, accepted, CUSTOMER_SCHEMA) == [None] * 5
    rejected = [_customer(cid=None), _customer(email="lee.example.org"), _customer(email=None), _customer(age=17),
                _customer(age=101), _customer(age=0), _customer(age=-40), _customer(age=1900), _customer(age=None)]
    assert _reasons(spark, silver.CUSTOMERS, rejected, CUSTOMER_SCHEMA) == [
        "null_key", "bad_email", "bad_email", "bad_age", "bad_age", "bad_age", "bad_age", "bad_age", "bad_age"]


def _changed(spark, entity, schema, good, changes):
    """The reject reason after each change to one field of a good row."""
    fields = [f.split()[0] for f in schema.split(", ")]
    rows = [tuple(value if f == name else v for f, v in zip(fields, good)) for name, value in changes]
    return _reasons(spark, entity, rows, schema)


def test_product_rule_boundaries(spark):
    schema = "product_id bigint, name string, category string, brand string, cost double, price double"
    reasons = _changed(spark, silver.PRODUCTS, schema, (88, "Tent", "Sports", None, 61.3, 61.31), [
        ("name", None), ("cost", 1e-6), ("product_id", None), ("cost", None), ("cost", -0.0), ("cost", 61.31),
        ("price", float("nan")), ("price", 0.5), ("price", float("inf"))])
    assert reasons == [None, None, "null_key", "bad_cost", "bad_cost"] + ["price_not_above_cost"] * 3 + [None]


def test_order_rule_boundaries(spark):
    schema = "order_id bigint, customer_id bigint, store_id bigint, order_date date, status string, channel string"
    reasons = _changed(spark, silver.ORDERS, schema, (-3, None, None, dt.date(1999, 12, 31), "returned", None), [
        ("channel", "fax"), ("status", "cancelled"), ("status", "completed"), ("status", "Completed"), ("status", "completed\n"),
        ("status", "canceled"), ("status", None), ("order_date", None), ("order_id", None)])
    assert reasons == [None] * 3 + ["bad_status"] * 4 + ["null_date", "null_key"]


def test_order_item_rule_boundaries(spark):
    schema = "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double, discount double"
    reasons = _changed(spark, silver.ORDER_ITEMS, schema, (70, None, None, 1, 0.001, 0.333), [
        ("quantity", 10 ** 9), ("discount", 1.0), ("discount", 0.0), ("quantity", 0), ("quantity", None), ("unit_price", -7.5),
        ("unit_price", float("nan")), ("discount", 1.0000001), ("discount", -1e-9), ("discount", None), ("order_item_id", None)])
    assert reasons == [None] * 3 + ["bad_quantity"] * 2 + ["bad_price"] * 2 + ["bad_discount"] * 3 + ["null_key"]


@pytest.mark.parametrize("price,qty,disc,want", [(0.33333, 999, 0, 333.0), (20e9, 3, 0.25, 45e9), (7.77, 13, 0.15, 85.86),
                                                 (2.675, 1, 0, 2.68), (12.5, 7, 1, 0), (0.03, 1, 0.5, 0.02), (10_000, 1, 0.12345, 8765.5)])
def test_line_total_is_exact_and_rounds_half_up(spark, price, qty, disc, want):
    df = spark.createDataFrame([(float(price), qty, float(disc))], "p double, q bigint, d double")
    got = df.select(money.to_double(money.line_total("p", "q", "d"))).collect()[0][0]
    assert got == want


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(230, 2), (1500, 10), (5, 2), (-5, 2), (1, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(money.to_double(money.ratio(F.col("a"), F.col("b"), 0))).collect()]
    assert got == [115.0, 150.0, 3.0, -3.0, None]


def _expected_segment(r: int, f: int, m: int) -> str:
    """The segment rules in order; the first that holds decides."""
    rules = [("Champions", r >= 4 and f >= 4), ("Loyal", r >= 3 and f >= 3), ("Recent", r >= 4), ("Frequent", f >= 4),
             ("Big Spenders", m >= 4), ("At Risk", r <= 2 and f <= 2)]
    return next((name for name, holds in rules if holds), "Needs Attention")


def test_segment_of_every_score_triple(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    found = df.select("r", "f", "m", rfm.segment(F.col("r"), F.col("f"), F.col("m"))).collect()
    assert {tuple(row[:3]): row[3] for row in found} == {t: _expected_segment(*t) for t in triples}


def test_keys_are_divided_before_they_are_counted(spark, capsys):
    keys = silver.repeated_keys(spark.createDataFrame([(k % 90, k) for k in range(100)], "order_id long, n long"), "order_id")
    assert sorted(r[0] for r in keys.collect()) == list(range(10))
    capsys.readouterr()
    keys.explain()
    above, *_, below = capsys.readouterr().out.split("Exchange")
    assert "partial_count" in above and "HashAggregate" not in below
