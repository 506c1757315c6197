"""The incremental gold refresh, also a repeated one, equals a full rebuild of all four marts."""

from __future__ import annotations

from salesmart.plans import incremental
from salesmart.sources.bronze import Bronze
from salesmart.sources.lakehouse import Lakehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_full_rebuild(spark, mid_dir, scratch):
    lake = Lakehouse(spark, scratch, "incr")
    incremental.incremental_refresh(lake, Bronze(spark, mid_dir))
    incremental.refresh_gold(lake)  # repeated, it changes nothing
    full = incremental.full_rebuild(lake)
    assert _rows(lake.read("gold_revenue_by_category_month")) == _rows(full.revenue_by_category_month)
    assert _rows(lake.read("gold_store_kpis")) == _rows(full.store_kpis)
    assert _rows(lake.read("gold_product_performance")) == _rows(full.product_performance)
    assert _rows(lake.read("gold_customer_rfm")) == _rows(full.customer_rfm)
