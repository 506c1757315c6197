"""Customer history and the sync of served marts."""

from __future__ import annotations

import datetime as dt

from salesmart import schemas
from salesmart.operators import governance, silver
from salesmart.plans import incremental, pipeline
from salesmart.sources.bronze import Bronze
from salesmart.sources.lakehouse import Lakehouse


def test_versions_of_made_up_customers(spark):
    def row(key, city, age=30):
        return key, f"C{key}", f"c{key}@x.test", city, "MA", None, None, age

    def at(day):
        return dt.datetime(2025, 1, day)

    first = spark.createDataFrame([row(1, "A"), row(2, None)], schemas.CUSTOMERS)
    changes = spark.createDataFrame([
        (1, at(2), *row(1, "A")),                                # equal to the first version
        (1, at(3), *row(1, "B")), (1, at(3), *row(1, "B")),      # repeated
        (1, at(4), *row(1, "C")), (2, at(4), *row(1, "D")),      # the later batch counts
        (2, at(5), *row(1, "E")), (2, at(5), *row(1, "F")),      # a tie
        (2, at(6), *row(1, "G", 7)),                             # invalid age
        (2, at(7), *row(1, "D")),                                # equal to the version before
        (2, at(8), *row(1, "A")),
        (1, at(2), *row(3, "Z")), (1, at(2), *row(None, "Z"))], schemas.CUSTOMER_UPDATES)
    versions, ambiguous = silver.history(first, changes, silver.CUSTOMERS)
    got = sorted((r["customer_id"], r["version"], r["city"], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in versions.collect())
    assert got == [(1, 1, "A", None, at(3), False), (1, 2, "B", at(3), at(4), False), (1, 3, "D", at(4), at(8), False),
                   (1, 4, "A", at(8), None, True), (2, 1, None, None, None, True), (3, 1, "Z", at(2), None, True)]
    assert [tuple(r) for r in ambiguous.collect()] == [(1, at(5))]


def test_served_marts_follow_the_changes(spark, small_dir, scratch):
    lake, served = Lakehouse(spark, scratch, "sync_marts"), Lakehouse(spark, scratch, "sync_served")
    bronze = Bronze(spark, small_dir)
    pipeline.silver_refresh(lake, bronze)
    pipeline.gold_marts(lake)
    assert all(r["inserted"] and not r["unchanged"] for r in pipeline.sync_gold(lake, served).collect())
    incremental.merge_change_batches(lake, bronze)
    pipeline.gold_marts(lake)
    assert any(r["updated"] for r in pipeline.sync_gold(lake, served).collect())
    for name in schemas.GOLD_KEYS:
        want, got = governance.mask_personal(lake.read(name)), served.read(name)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    again = pipeline.sync_gold(lake, served).collect()
    assert all(not (r["inserted"] or r["updated"] or r["deleted"]) and r["unchanged"] for r in again)


def test_a_key_with_a_missing_number_in_one_row_is_ambiguous(spark):
    rows = spark.createDataFrame([(1, 5, None), (1, 5, None), (2, 5, 1.0), (2, 5, None), (3, 5, 1.0), (3, 6, 1.0),
                                  (4, 5, 2.0), (4, 5, 2.0), (None, 1, 1.0)], "k long, a long, b double")
    resolved, ambiguous = silver.resolve_keys(rows, "k")
    assert sorted(tuple(r) for r in resolved.collect()) == [(1, 5, None), (4, 5, 2.0)]
    assert sorted(r[0] for r in ambiguous.collect()) == [2, 3]
