"""Figures kept for every run, table versions, and customers counted once over stores and months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import history, jobs
from salesmart.plans.layers import Layers
from salesmart.sources import parts
from salesmart.sources.lakehouse import Lakehouse
from salesmart.sources.versions import VersionedTable


def test_repeating_a_run_replaces_only_its_rows(spark, scratch):
    lake = Lakehouse(spark, scratch, "run_history")
    mart = lambda *segments: spark.createDataFrame([(i, s) for i, s in enumerate(segments)], "customer_id long, rfm_segment string")
    old, new = mart("Loyal", "Loyal"), mart("Loyal", "Recent", None)
    history.record_run(lake, 0, old, None)
    for again in (mart("Recent"), new):
        history.record_run(lake, 1, again, old)
    found = {tuple(r)[:4]: r["value"] for r in history.recorded_runs(lake).collect()}
    assert found[0, "profile", "customer_id", "row_count"] == 2 and found[1, "profile", "customer_id", "row_count"] == 3
    assert found[1, "profile", "customer_id", "median"] == 1.0 and (1, "profile", "rfm_segment", "median") not in found
    assert found[1, "profile", "rfm_segment", "null_count"] == 1
    assert found[1, "drift", "Loyal", "share_change"] == pytest.approx(1 / 3 - 1, abs=1e-6) and found[1, "drift", "Loyal", "alert"] == 1
    assert not [k for k in found if k[:2] == (0, "drift")]


def test_expired_versions_go_and_kept_ones_stay(spark, scratch):
    lake = Lakehouse(spark, scratch, "expire")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k long, note string")
    table = VersionedTable(lake, "notes", ["k"], rows(*[(i, "first") for i in range(100)]))
    for i in range(3):
        table.change(rows((i, f"new {i}")), lambda old, new: old.join(new, "k", "left_anti").unionByName(new))
    kept = [sorted(map(tuple, table.read(v).collect())) for v in (2, 3)]
    assert 1 <= len(table.expire(keep=2)) <= 2  # only the part that the first two changes replaced
    assert [sorted(map(tuple, table.read(v).collect())) for v in (2, 3)] == kept
    assert table.expire(keep=2) == []
    with pytest.raises(LookupError):
        table.read(1)
    assert parts.read(lake, "notes").where("note != 'first'").count() == 3


def test_versions_of_orders_match_the_batch_run(spark, small_dir):
    found = jobs.expire_table_versions(spark, small_dir, keep=3).orderBy("version").collect()
    last = jobs.apply_order_updates(spark, small_dir)
    assert (found[-1]["row_count"], found[-1]["completed_count"]) == (last.count(), last.where("status = 'completed'").count())
    assert found[0]["row_count"] == Layers(spark, small_dir).orders.count()
    assert [r["readable"] for r in found] == [False] * (len(found) - 3) + [True] * 3


def test_customers_count_once(spark, mid_dir):
    lay = Layers(spark, mid_dir)
    found = {(r["scope"], r["region"], r["period"]): r for r in jobs.customer_reach(spark, mid_dir).collect()}
    lines = lay.enriched.join(lay.stores.select("store_id", "region"), "store_id").persist()
    exact = {}
    for scope, region in (("region", F.col("region")), ("all", F.lit(None).cast("string"))):
        for period in (F.date_format("order_date", "yyyy-MM"), F.date_format("order_date", "yyyy"), F.lit("all")):
            grouped = lines.groupBy(region.alias("region"), period.alias("period")).agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c"))
            exact |= {(scope, r["region"], r["period"]): (r["o"], r["c"]) for r in grouped.collect()}
    lines.unpersist()
    assert {k: r["total_orders"] for k, r in found.items()} == {k: o for k, (o, _) in exact.items()}
    assert all(abs(r["est_customers"] - exact[k][1]) <= 0.02 * exact[k][1] for k, r in found.items())
