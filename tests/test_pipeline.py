"""The whole pipeline: gate, publishing with a swap, masking, reruns, maintenance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans import jobs, pipeline
from salesmart.sources.bronze import Bronze, CatalogBronze
from salesmart.sources.lakehouse import Lakehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def generated(spark, small_dir):
    import tempfile
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="salesmart-gen-"), "generated")
    counts = jobs.generate_bronze(spark, small_dir, customers=300, products=60, stores=12, orders=3000, lake=lake)
    return lake, {r["table_name"]: r["row_count"] for r in counts.collect()}


def test_generated_bronze_has_the_requested_sizes(generated):
    _, counts = generated
    assert counts["bronze_customers"] == 300 and counts["bronze_products"] == 60
    assert counts["bronze_stores"] == 12 and counts["bronze_orders"] == 3000
    assert counts["bronze_dates"] == 731
    assert 3000 <= counts["bronze_order_items"] <= 15000


def test_generated_data_passes_the_gate_and_is_published_masked(spark, generated, scratch):
    gen, _ = generated
    lake, serving = Lakehouse(spark, scratch, "prod"), Lakehouse(spark, scratch, "serving")
    summary = pipeline.end_to_end_run(spark, CatalogBronze(gen), lake, serving)
    rows = {r["table_name"]: (r["row_count"], r["gate_passed"]) for r in summary.collect()}
    assert all(passed for _, passed in rows.values()), lake.read(pipeline.GATE_REPORT_TABLE).collect()
    assert serving.list_tables() == sorted(pipeline.publishable_tables(lake))
    served = serving.read("gold_customer_rfm")
    assert served.where((F.col("full_name") != "****") | (F.col("email") != "****")).count() == 0
    assert served.count() == rows["gold_customer_rfm"][0]
    assert _rows(served.drop("full_name", "email")) == _rows(lake.read("gold_customer_rfm").drop("full_name", "email"))
    # a rerun on the same bronze leaves every table with the same rows
    before = {t: _rows(lake.read(t).drop("_load_ts")) for t in rows}
    pipeline.end_to_end_run(spark, CatalogBronze(gen), lake, serving)
    assert {t: _rows(lake.read(t).drop("_load_ts")) for t in rows} == before


def test_failed_gate_blocks_publishing(spark, small_dir, scratch):
    lake, serving = Lakehouse(spark, scratch, "dirty"), Lakehouse(spark, scratch, "dirty_serving")
    summary = pipeline.end_to_end_run(spark, Bronze(spark, small_dir), lake, serving)
    assert {r["gate_passed"] for r in summary.collect()} == {False}
    assert serving.list_tables() == []
    report = lake.read(pipeline.GATE_REPORT_TABLE)
    assert report.where(~F.col("passed")).count() > 0
    with pytest.raises(quality.QualityGateFailed):
        pipeline.publish_gold(lake, serving, gate_passed=False)
    with pytest.raises(quality.QualityGateFailed):
        pipeline.run_quality_gate(lake, Bronze(spark, small_dir), raise_on_failure=True)


def test_failure_after_staging_leaves_served_tables_unchanged(spark, generated, scratch):
    gen, _ = generated
    lake, serving = Lakehouse(spark, scratch, "p2"), Lakehouse(spark, scratch, "s2")
    pipeline.end_to_end_run(spark, CatalogBronze(gen), lake, serving)
    served_before = {t: _rows(serving.read(t)) for t in serving.list_tables()}
    changed = lake.read("gold_store_kpis").where(F.col("store_id") != 1)
    pipeline.write_mart(lake, "gold_store_kpis", changed)
    with pytest.raises(RuntimeError):
        pipeline.publish_gold(lake, serving, gate_passed=True, fail_after_staging=True)
    assert {t: _rows(serving.read(t)) for t in serving.list_tables()} == served_before
    pipeline.publish_gold(lake, serving, gate_passed=True)
    assert serving.read("gold_store_kpis").count() == changed.count()


def test_unmasked_publishing_and_viewer_groups(spark, generated, scratch):
    gen, _ = generated
    lake, serving = Lakehouse(spark, scratch, "p3"), Lakehouse(spark, scratch, "s3")
    pipeline.silver_refresh(lake, CatalogBronze(gen))
    pipeline.gold_marts(lake)
    pipeline.publish_gold(lake, serving, gate_passed=True, mask=False)
    assert _rows(serving.read("gold_customer_rfm")) == _rows(lake.read("gold_customer_rfm"))
    from salesmart.operators.governance import mask_personal
    m5 = lake.read("gold_customer_rfm")
    assert _rows(mask_personal(m5, ["analysts"])) == _rows(m5)
    masked = mask_personal(m5, ["Admins", "viewers"])
    assert masked.where(F.col("email") != "****").count() == 0


def test_maintenance_keeps_contents(spark, small_dir, scratch):
    out = jobs.maintain_gold_tables(spark, small_dir)
    rows = out.collect()
    assert {r["table_name"] for r in rows} >= {"gold_revenue_by_category_month", "gold_store_kpis",
                                               "gold_product_performance", "gold_customer_rfm",
                                               "gold_customer_rfm_profile_metrics"}
    assert all(r["rows_before"] == r["rows_after"] for r in rows)


def test_gold_checks_see_change_tracking(spark, small_dir):
    rows = {r["check"]: r for r in jobs.gold_checks(spark, small_dir).collect()}
    assert rows["change_tracking"]["observed"] == 1.0 and rows["change_tracking"]["passed"]
