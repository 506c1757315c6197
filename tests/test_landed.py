"""Parsing of landed JSON lines against the declared schema."""

from __future__ import annotations

import datetime as dt

from salesmart import schemas
from salesmart.sources import landed

# Made-up landed lines for the test: good, mistyped, truncated and odd bodies.
BODIES = [
    ('{"order_item_id": 1, "order_id": 2, "product_id": 3, "quantity": 4, "unit_price": 5.5, "discount": 0.1}', True),
    ('{"order_item_id": 2, "order_id": 2, "product_id": 3, "quantity": "4", "unit_price": 5.5, "discount": 0.1}', False),
    ('{"order_item_id": 3, "order_id": 2, "product_id": 3, "quantity": 4, "unit_price": 5, "note": "x"}', True),
    ('{"order_item_id": 4, "order_id": 2, "product_id": 3, "quantity": 4, "unit_price": null}', True),
    ('{"order_item_id": 5, "order_id": 2, "product_id": 3, "quan', False),
    ('[1, 2]', False),
    ('', False),
    ('{"order_item_id": 6} trailing', False),
    ('{"order_item_id": 7}\r', True),
    ('\t{"order_item_id": 8}', True),
    ('{"order_item_id": 9} {"order_item_id": 10}', False),
    ('{"order_item_id": 11} junk}', False),
    ('{"order_item_id": 12, "unit_price": "NaN"}', False),
    ('{"order_item_id": 13}] junk', False),
]


def test_parse_lines_quarantines_malformed_and_mistyped(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [("f.json", ts, i + 1, body) for i, (body, _) in enumerate(BODIES)]
    rows.append(("f.json", ts, 1, BODIES[0][0]))   # the same line delivered twice
    df = spark.createDataFrame(rows, schemas.LANDED_LINES)
    parsed = landed.parse_lines(landed.distinct_lines(df))
    good = {r["line_no"]: r for r in landed.good_lines(parsed).collect()}
    bad = sorted(r["line_no"] for r in landed.bad_lines(parsed).collect())
    assert sorted(good) == [i + 1 for i, (_, ok) in enumerate(BODIES) if ok]
    assert bad == [i + 1 for i, (_, ok) in enumerate(BODIES) if not ok]
    assert good[3]["discount"] is None and good[3]["unit_price"] == 5.0
    assert good[4]["unit_price"] is None
    assert good[1]["quantity"] == 4
