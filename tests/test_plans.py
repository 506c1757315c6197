"""Plan shape: scans prune and push filters, no Python in the plans, and no
step funnels the facts or the customers through a single partition."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from salesmart.plans import jobs
from salesmart.plans.layers import Layers


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["enriched", "revenue_by_category_month", "store_kpis", "product_performance",
                                  "customer_order_summary"])
def test_lazy_marts_stay_in_spark_and_aggregate_by_key(spark, small_dir, name):
    plan = _plan(getattr(Layers(spark, small_dir), name))
    assert "Scan parquet" in plan
    for bad in ("PythonUDF", "EvalPython", "SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_status_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.enriched_items(spark, small_dir))
    pushed = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters")]
    assert any("In(status, [cancelled,completed,returned])" in ln and "IsNotNull(order_date)" in ln for ln in pushed)
    assert any("GreaterThan(quantity,0)" in ln for ln in pushed)
    m1 = _plan(jobs.revenue_kpis(spark, small_dir))
    product_scan = [ln for ln in m1.splitlines() if ln.startswith("ReadSchema") and "product_id" in ln
                    and "category" in ln]
    assert product_scan
