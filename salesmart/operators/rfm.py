"""Recency, frequency and monetary (RFM) scoring of buyers.

Scores are global quintiles: every buyer is ranked against every other, so
the exact scores come from :func:`salesmart.functions.ranking.with_tiles`,
which counts buyers instead of sorting them. Ties are broken by
``customer_id`` ascending (NULL first), which makes equal values get
possibly different but deterministic scores. :func:`approx_rfm_scores`
trades that for one pass with approximate cut points, giving equal values
equal scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.ranking import with_tiles

TILES = 5

# Segment names in the order their rules are tried; the first rule that
# holds names the segment.
SEGMENTS = ("Champions", "Loyal", "Recent", "Frequent", "Big Spenders", "At Risk", "Needs Attention")

SCORE_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
RFM_COLUMNS = ("customer_id", "full_name", "email", "bronze_segment", "recency_days", "frequency", "monetary",
               "r_score", "f_score", "m_score", "rfm_score", "rfm_segment")


def segment(r: Column, f: Column, m: Column) -> Column:
    """Named segment of a score triple; the first rule that holds wins."""
    return (F.when((r >= 4) & (f >= 4), "Champions")
             .when((r >= 3) & (f >= 3), "Loyal")
             .when(r >= 4, "Recent")
             .when(f >= 4, "Frequent")
             .when(m >= 4, "Big Spenders")
             .when((r <= 2) & (f <= 2), "At Risk")
             .otherwise("Needs Attention"))


def with_recency(summary: DataFrame, ref_date: DataFrame) -> DataFrame:
    """Attach ``recency_days`` from the one-row reference date frame (a
    scalar subquery, evaluated once)."""
    ref = ref_date.select("reference_date").scalar()
    return summary.withColumn("recency_days", F.datediff(ref, F.col("last_order_date")).cast("int"))


def rfm_scores(summary: DataFrame, ref_date: DataFrame, tiles: int = TILES) -> DataFrame:
    """Quintile scores for every buyer, 5 always best.

    ``r_score`` tiles by recency descending (the longest absent first, so
    they get 1), ``f_score`` and ``m_score`` by frequency and monetary
    ascending.
    """
    base = with_recency(summary, ref_date).select("customer_id", "recency_days", "frequency", "monetary")
    orders = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    return with_tiles(base, orders, "customer_id", tiles).select(*SCORE_COLUMNS)


def customer_rfm(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Scores joined to known customers (after scoring) with the segment."""
    cust = customers.select("customer_id", "full_name", "email", F.col("segment").alias("bronze_segment"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (scores.join(cust, "customer_id")
                  .withColumn("rfm_score", (r + f + m).cast("int"))
                  .withColumn("rfm_segment", segment(r, f, m))
                  .select(*RFM_COLUMNS))


def approx_rfm_scores(summary: DataFrame, ref_date: DataFrame, tiles: int = TILES,
                      accuracy: int = 10_000) -> DataFrame:
    """Scores from approximate quantile cut points, in one aggregation pass.

    Each measure gets ``tiles - 1`` cut points from ``percentile_approx``
    (a mergeable sketch whose rank error is about 1 / ``accuracy`` of the
    rows). A score is one plus the cut points the value beats; for recency,
    lower is better.
    """
    base = with_recency(summary, ref_date).select("customer_id", "recency_days", "frequency", "monetary")
    probs = [k / tiles for k in range(1, tiles)]

    def cuts(col: str) -> Column:
        return base.select(F.percentile_approx(col, probs, accuracy)).scalar()

    def beaten(arr: Column, value: Column, above: bool) -> Column:
        score = F.lit(1)
        for k in range(1, tiles):
            cut = F.element_at(arr, k)
            score = score + F.when((cut > value) if above else (cut < value), 1).otherwise(0)
        return score.cast("int")

    return (base.withColumn("r_score", beaten(cuts("recency_days"), F.col("recency_days"), above=True))
                .withColumn("f_score", beaten(cuts("frequency"), F.col("frequency"), above=False))
                .withColumn("m_score", beaten(cuts("monetary"), F.col("monetary"), above=False))
                .select(*SCORE_COLUMNS))


def orders_as_of(orders: DataFrame, as_of: _dt.date) -> DataFrame:
    """Silver orders on or before ``as_of``."""
    return orders.where(F.col("order_date") <= F.lit(as_of))
