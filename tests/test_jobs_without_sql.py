"""Jobs whose result no reference SQL states exactly, checked against exact
or brute-force versions: approximations, audit-stamped silver loads,
profiles and the landed-file jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs, reference_sql
from tests.compare import assert_same, duck

AUDIT = ("_load_ts", "_source")


@pytest.mark.parametrize("name,cte", [("silver_customers", "s_customers"), ("silver_products", "s_products"),
                                      ("silver_stores", "s_stores"), ("silver_orders", "s_orders"),
                                      ("silver_order_items", "s_items"),
                                      ("apply_order_updates", "s_orders_upd"),
                                      ("apply_customer_updates", "s_customers_upd")])
def test_silver_jobs_match_sql_apart_from_audit(spark, mid_dir, name, cte):
    df = getattr(jobs, name)(spark, mid_dir)
    assert df.where(F.col("_load_ts").isNull() | F.col("_source").isNull()).count() == 0
    assert df.select("_load_ts").distinct().count() <= 2
    sql = reference_sql._with(f"SELECT * EXCLUDE (lt_c) FROM {cte}" if cte == "s_items" else f"SELECT * FROM {cte}")
    assert_same(df.drop(*AUDIT), sql, duck(mid_dir))


def test_streamed_order_upserts_equal_batch(spark, mid_dir):
    cols = ["order_id", "customer_id", "store_id", "order_date", "status", "channel"]
    a = jobs.streaming_order_upserts(spark, mid_dir).select(*cols)
    b = jobs.apply_order_updates(spark, mid_dir).select(*cols)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_ingest_equals_batch_load(spark, mid_dir):
    a = jobs.ingest_order_files(spark, mid_dir)
    b = jobs.load_order_files(spark, mid_dir)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() < jobs.Bronze(spark, mid_dir).landed_lines().count()


def _cut_points_hold(values: np.ndarray, scores: np.ndarray, higher_is_better: bool) -> None:
    n = len(values)
    tol = 0.01 * n
    order = np.sort(values) if higher_is_better else np.sort(values)[::-1]
    for k in range(1, 5):
        below = scores <= k
        if not below.any():
            continue
        cut = values[below].max() if higher_is_better else values[below].min()
        ranks = np.nonzero(order == cut)[0] + 1
        assert ranks.min() - tol <= k * n / 5 <= ranks.max() + tol, (k, cut)


def test_approx_rfm_cut_points_are_within_one_percent_of_rank(spark, mid_dir):
    pdf = jobs.approx_rfm_scores(spark, mid_dir).toPandas()
    exact = jobs.rfm_scores(spark, mid_dir).toPandas()
    assert len(pdf) == len(exact)
    _cut_points_hold(pdf["frequency"].to_numpy(), pdf["f_score"].to_numpy(), True)
    _cut_points_hold(pdf["monetary"].to_numpy(), pdf["m_score"].to_numpy(), True)
    _cut_points_hold(pdf["recency_days"].to_numpy(), pdf["r_score"].to_numpy(), False)
    for value, score in (("frequency", "f_score"), ("monetary", "m_score"), ("recency_days", "r_score")):
        assert (pdf.groupby(value)[score].nunique() == 1).all()


def test_approx_store_counts_are_within_two_percent(spark, mid_dir):
    est = jobs.approx_store_customers(spark, mid_dir).toPandas().set_index("store_id")
    exact = jobs.store_kpis(spark, mid_dir).toPandas().set_index("store_id")
    assert sorted(est.index) == sorted(exact.index)
    for e, x in (("est_orders", "total_orders"), ("est_customers", "unique_customers")):
        err = (est[e] - exact[x]).abs() / exact[x]
        assert (err <= 0.02).mean() >= 0.95 and err.max() <= 0.05
    assert np.allclose(est["total_revenue"], exact.loc[est.index, "total_revenue"])


def test_approx_margin_quartiles_are_near_exact_ranks(spark, mid_dir):
    approx = jobs.approx_margin_quartiles(spark, mid_dir).toPandas()
    margins = jobs.product_margins(spark, mid_dir).toPandas()
    margins = margins[margins["gross_revenue"] > 0]
    for _, row in approx.iterrows():
        vals = np.sort(margins.loc[margins["category"] == row["category"], "margin_pct_actual"].to_numpy())
        assert row["n"] == len(vals)
        tol = max(1.0, 0.01 * len(vals))
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = np.nonzero(vals == row[col])[0]
            assert len(ranks) > 0
            pos = p * (len(vals) - 1)
            assert ranks.min() - tol <= pos <= ranks.max() + tol


def test_rfm_profile_matches_pandas(spark, small_dir):
    prof = {r["column_name"]: r for r in jobs.rfm_profile(spark, small_dir).collect()}
    pdf = jobs.customer_rfm(spark, small_dir).toPandas()
    assert set(prof) == set(pdf.columns)
    for col in pdf.columns:
        p, s = prof[col], pdf[col]
        assert p["row_count"] == len(s) and p["null_count"] == int(s.isna().sum())
        assert p["distinct_count"] == s.dropna().nunique()
        if pd.api.types.is_numeric_dtype(s):
            v = s.dropna().astype(float)
            assert p["mean"] == pytest.approx(v.mean())
            assert p["stddev"] == pytest.approx(v.std(ddof=1))
            assert [p["q1"], p["median"], p["q3"]] == pytest.approx(list(np.quantile(v, [0.25, 0.5, 0.75])))
            lo = s.dropna().min()
            assert float(p["min_value"]) == pytest.approx(float(lo)) and "e" not in p["min_value"].lower()
        else:
            assert p["mean"] is None
            assert p["min_value"] == min(s.dropna().astype(str))


def test_publish_on_gate_failure_returns_no_rows(spark, small_dir):
    assert jobs.publish_gold(spark, small_dir).count() == 0
