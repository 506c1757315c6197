"""Tables in parts: a small change leaves most files as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.sources import parts
from salesmart.sources.lakehouse import Lakehouse


def _files(df) -> set[str]:
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_an_upsert_writes_only_the_parts_it_touches(spark, scratch):
    lake = Lakehouse(spark, scratch, "parts_upsert")
    stock = parts.write(lake, spark.range(1000).select(F.col("id").alias("sku"), F.lit("old").alias("note")), "stock", ["sku"])
    before = _files(stock)
    change = spark.createDataFrame([(3, "new"), (5000, None), (None, "no key")], "sku long, note string")
    for _ in range(2):  # the same batch again changes nothing
        assert 1 <= len(parts.upsert(lake, change, "stock", ["sku"])) <= 3
    after = parts.read(lake, "stock")
    assert len(before & _files(after)) >= len(before) - 3
    assert after.count() == 1002
    assert {r["sku"]: r["note"] for r in after.where("note IS DISTINCT FROM 'old'").collect()} == {3: "new", 5000: None, None: "no key"}
    assert parts.upsert(lake, change.limit(0), "stock", ["sku"]) == {}


def test_a_part_may_become_empty(spark, scratch):
    lake = Lakehouse(spark, scratch, "parts_empty")
    parts.write(lake, spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int"), "few", ["k"], parts=8)
    parts.merge(lake, spark.createDataFrame([("a", 0)], "k string, n int"), "few", ["k"], lambda old, new: old.join(new, "k", "left_anti"))
    assert [tuple(r) for r in parts.read(lake, "few").collect()] == [("b", 2)]


def test_a_batch_that_failed_halfway_counts_once(spark, scratch):
    lake = Lakehouse(spark, scratch, "parts_batch")
    parts.write(lake, spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("n")), "sums", ["k"], parts=4)
    more = spark.range(40).select(F.col("id").alias("k"), F.lit(10).alias("n"))

    def add(changes, batch: str) -> int:
        return len(parts.merge(lake, changes, "sums", ["k"], lambda old, new: old.union(new).groupBy("k").agg(F.sum("n").cast("int").alias("n")), batch))

    one_part = more.where(F.pmod(F.xxhash64("k"), F.lit(4)) == 2)
    assert [add(one_part, "first"), add(more, "first"), add(more, "first"), add(more, "second")] == [1, 3, 0, 4]
    assert {r["n"] for r in parts.read(lake, "sums").collect()} == {21}
