"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs
from salesmart.plans.reference_sql import BY_QUERY
from tests.compare import assert_same, duck

# Jobs that build and check whole pipelines; run on the smallest tables only.
HEAVY = {"silver_refresh", "incremental_gold_refresh", "quality_gate", "quality_scorecard", "gold_checks",
         "segment_drift", "gold_changes"}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), BY_QUERY[name], duck(small_dir))


@pytest.mark.parametrize("name", sorted(set(BY_QUERY) - HEAVY))
def test_job_matches_reference_sql_mid(spark, mid_dir, name):
    assert_same(getattr(jobs, name)(spark, mid_dir), BY_QUERY[name], duck(mid_dir))


@pytest.mark.parametrize("name", ["customer_rfm", "store_kpis", "product_performance", "silver_rejects",
                                  "margin_distribution", "revenue_pivot", "gold_changes", "revenue_leakage", "revenue_drivers"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root.rstrip('/')}/odd"
    assert_same(getattr(jobs, name)(spark, odd), BY_QUERY[name], duck(odd))
