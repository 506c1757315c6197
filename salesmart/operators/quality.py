"""Data-quality checks and the gate that blocks publishing.

Every check returns rows of ``(check, observed, threshold, passed)``. Each
table is scanned by one aggregate that computes all of its checks at once;
the check rows are then unfolded from that single row, so a check never
pulls data to the driver. A rule whose result is NULL counts as a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators.marts import BROADCAST_LOOKUP_ROWS, dimension
from salesmart.operators.rfm import SEGMENTS
from salesmart.operators.silver import VALID_STATUSES

CHECK_COLUMNS = ("check", "observed", "threshold", "passed")
EXPECTED_CATEGORIES = ("Electronics", "Clothing", "Food & Bev", "Home & Garden", "Sports")


class QualityGateFailed(RuntimeError):
    """Raised after the check report is written when any check failed."""


def _violation(test: Column) -> Column:
    return ~F.coalesce(test, F.lit(False))


def check_row(name: str, observed: Column, threshold: Column | float | None, passed: Column) -> Column:
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.struct(F.lit(name).alias("check"), observed.cast("double").alias("observed"),
                    thr.cast("double").alias("threshold"), passed.alias("passed"))


def unfold(one_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Turn check structs computed on a one-row frame into check rows."""
    return one_row.select(F.inline(F.array(*rows)))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_check(df: DataFrame, name: str, violation: Column) -> DataFrame:
    """Rows violating a rule; passes at zero."""
    agg = df.agg(F.count_if(violation).alias("_v"))
    return unfold(agg, [check_row(name, F.col("_v"), 0.0, F.col("_v") == 0)])


# --- silver ---------------------------------------------------------------------

def silver_checks(bronze_customers: DataFrame, customers: DataFrame, products: DataFrame,
                  orders: DataFrame) -> DataFrame:
    bronze_rows = bronze_customers.select(F.count(F.lit(1))).scalar()
    cust = customers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_id"),
        F.count_if(_violation(F.col("email").contains("@"))).alias("bad_email"),
        F.count_if(_violation(F.col("age").between(18, 100))).alias("bad_age"))
    rate = F.try_divide(F.col("rows").cast("double") * 100, F.nullif(bronze_rows, F.lit(0)).cast("double"))
    cust_rows = unfold(cust.withColumn("_rate", rate), [
        check_row("customers_not_empty", F.col("rows"), 0.0, F.col("rows") > 0),
        check_row("customers_pass_rate", F.col("_rate"), 95.0, F.coalesce(F.col("_rate") >= 95, F.lit(False))),
        check_row("null_customer_id", F.col("null_id"), 0.0, F.col("null_id") == 0),
        check_row("bad_email", F.col("bad_email"), 0.0, F.col("bad_email") == 0),
        check_row("bad_age", F.col("bad_age"), 0.0, F.col("bad_age") == 0)])
    prod_rows = count_check(products, "price_not_above_cost", _violation(F.col("price") > F.col("cost")))
    order_rows = count_check(orders, "unknown_status", _violation(F.col("status").isin(*VALID_STATUSES)))
    return union_all([cust_rows, prod_rows, order_rows])


def _long_check(df: DataFrame, name: str, violation: Column) -> DataFrame:
    agg = df.agg(F.count_if(violation).alias("_v"))
    return agg.select(F.lit(name).alias("check"), F.col("_v").alias("observed"),
                      F.lit(0).cast("long").alias("threshold"), (F.col("_v") == 0).alias("passed"))


def line_total_check(items: DataFrame) -> DataFrame:
    """Silver lines whose stored total is more than a cent off the recomputed one.

    Recomputed in plain doubles, apart from the decimals that made the total,
    so that an error in those shows.
    """
    diff = F.abs(F.col("line_total") - F.col("unit_price") * F.col("quantity") * (1 - F.col("discount")))
    return _long_check(items, "line_total", _violation(F.round(diff, 6) <= 0.01))


def price_band_check(items: DataFrame, products: DataFrame) -> DataFrame:
    """Silver lines priced above 1.001 x or below 0.949 x the list price."""
    prices = dimension(products.select("product_id", F.col("price").alias("_list")), BROADCAST_LOOKUP_ROWS)
    joined = items.select("product_id", "unit_price").join(prices, "product_id")
    unit, lst = money.price("unit_price"), money.price("_list")
    outside = (unit > lst * F.lit(1.001).cast("decimal(4,3)")) | (unit < lst * F.lit(0.949).cast("decimal(4,3)"))
    return _long_check(joined, "price_band", F.coalesce(outside, F.lit(False)))


# --- gold -----------------------------------------------------------------------

def gold_checks(m1: DataFrame, m3: DataFrame, m5: DataFrame, change_tracking: bool) -> DataFrame:
    rev = count_check(m1, "revenue_positive", _violation(F.col("gross_revenue") > 0))
    prod = m3.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("gross_profit") <= 0).alias("_u"))
    share = F.try_divide(F.col("_u").cast("double") * 100, F.nullif(F.col("_n"), F.lit(0)).cast("double"))
    prod_rows = unfold(prod.withColumn("_s", share), [
        check_row("unprofitable_share", F.col("_s"), 10.0, F.coalesce(F.col("_s") < 10, F.lit(False)))])
    scores = count_check(m5, "r_score_range", _violation(F.col("r_score").between(1, 5)))
    flag = 1.0 if change_tracking else 0.0
    tracking = unfold(m1.agg(F.count(F.lit(1)).alias("_n")),
                      [check_row("change_tracking", F.lit(flag), 1.0, F.lit(flag == 1.0))])
    return union_all([rev, prod_rows, scores, tracking])


def revenue_reconciliation(m2: DataFrame, enriched: DataFrame) -> DataFrame:
    """Store mart revenue against the completed lines it was built from."""
    lines = enriched.select(F.coalesce(F.sum(F.col("line_total").cast(money.CENTS)),
                                       F.lit(0).cast(money.CENTS))).scalar()
    mart = m2.agg(F.coalesce(F.sum(F.col("total_revenue").cast(money.CENTS)),
                             F.lit(0).cast(money.CENTS)).alias("_m"))
    diff = F.abs(F.col("_m") - lines)
    return mart.select(F.col("_m").cast("double").alias("mart_total"), lines.cast("double").alias("lines_total"),
                       diff.cast("double").alias("difference"),
                       (diff < F.lit(1).cast("decimal(3,2)")).alias("passed"))


def rfm_coverage(orders: DataFrame, m5: DataFrame) -> DataFrame:
    """Buyers with a completed order against customers present in the RFM mart."""
    buyers = (orders.where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
                    .select("customer_id").distinct())
    in_mart = m5.select("customer_id").distinct()
    rfm_customers = in_mart.select(F.count(F.lit(1))).scalar()
    missing = buyers.join(in_mart, "customer_id", "left_anti").select(F.count(F.lit(1))).scalar()
    return buyers.agg(F.count(F.lit(1)).alias("buyers")).select(
        "buyers", rfm_customers.alias("rfm_customers"), missing.alias("missing"),
        (F.col("buyers") == rfm_customers).alias("passed"))


def gate_rows(silver: DataFrame, line_total: DataFrame, price_band: DataFrame, gold: DataFrame,
              reconciliation: DataFrame, coverage: DataFrame) -> DataFrame:
    """All checks as one report with DOUBLE observed and threshold."""
    def norm(df: DataFrame) -> DataFrame:
        return df.select("check", F.col("observed").cast("double"), F.col("threshold").cast("double"), "passed")
    recon = reconciliation.select(F.lit("revenue_reconciliation").alias("check"),
                                  F.col("difference").alias("observed"), F.lit(1.0).alias("threshold"), "passed")
    cover = coverage.select(F.lit("rfm_coverage").alias("check"), F.col("missing").cast("double").alias("observed"),
                            F.lit(0.0).alias("threshold"), "passed")
    return union_all([norm(silver), norm(line_total), norm(price_band), norm(gold), norm(recon), norm(cover)])


def gate_verdict(report: DataFrame) -> bool:
    """True when every check passed (a NULL verdict fails). Runs one
    aggregate over the report; only the boolean reaches the driver."""
    failed = report.select(F.count_if(~F.coalesce(F.col("passed"), F.lit(False)))).collect()[0][0]
    return failed == 0


def quality_scorecard(pairs: Sequence[tuple[str, DataFrame, DataFrame]], m3: DataFrame, m5: DataFrame) -> DataFrame:
    """Stored silver rows against bronze rows per entity, plus two gold counts."""
    frames = []
    for entity, bronze, silver_table in pairs:
        b = bronze.select(F.count(F.lit(1))).scalar()
        agg = silver_table.agg(F.count(F.lit(1)).alias("_s"))
        obs = F.coalesce(money.ratio(F.col("_s"), b, 1, factor=100), F.lit(0)).cast("double")
        frames.append(agg.select(F.lit(f"rows_{entity}").alias("check"), obs.alias("observed"),
                                 F.lit(90.0).alias("threshold"), (obs >= 90).alias("passed")))
    unprof = m3.agg(F.count_if(F.col("gross_profit") <= 0).cast("double").alias("observed")).select(
        F.lit("unprofitable_products").alias("check"), "observed", F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("boolean").alias("passed"))
    nulls = m5.agg(F.count_if(F.col("rfm_segment").isNull()).cast("double").alias("observed")).select(
        F.lit("null_segments").alias("check"), "observed", F.lit(0.0).alias("threshold"),
        (F.col("observed") == 0).alias("passed"))
    return union_all([*frames, unprof, nulls])


# --- domains ----------------------------------------------------------------------

def domain_check(df: DataFrame, col: str, expected: Sequence[str], exact: bool) -> DataFrame:
    """Values outside the expected set ('unknown', NULL included as a value)
    and, when ``exact``, expected values never observed ('missing')."""
    observed = df.select(F.col(col).alias("value")).distinct()
    unknown = observed.where(~F.coalesce(F.col("value").isin(*expected), F.lit(False))).select(
        "value", F.lit("unknown").alias("problem"))
    if not exact:
        return unknown
    seen = observed.where(F.col("value").isNotNull()).agg(F.collect_set("value").alias("_seen"))
    missing = seen.select(F.explode(F.array_except(F.array(*[F.lit(v) for v in expected]), F.col("_seen")))
                          .alias("value")).select("value", F.lit("missing").alias("problem"))
    return unknown.where(F.col("value").isNotNull()).unionByName(missing)


def category_domain_check(m1: DataFrame, expected: Sequence[str] = EXPECTED_CATEGORIES) -> DataFrame:
    return domain_check(m1.where(F.col("category").isNotNull()), "category", expected, exact=True)


def segment_domain_check(m5: DataFrame, allowed: Sequence[str] = SEGMENTS) -> DataFrame:
    return domain_check(m5, "rfm_segment", allowed, exact=False)
