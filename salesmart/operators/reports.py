"""Reports over the gold marts: headline tiles, series, league tables, shares.

These are the tables behind every chart and tile of the dashboards. They
read the marts, which are already aggregated, so most of them are small
global aggregates. Totals that a row is compared with (shares, maxima) are
scalar subqueries, not windows over the whole table, so no step moves all
rows to one task. Sums of mart money columns are taken as exact decimals.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions import money
from salesmart.functions.formatting import count_text, days_text, money_text, percent_text
from salesmart.functions.ranking import exact_quantiles
from salesmart.operators.governance import mask_personal
from salesmart.operators.marts import dimension

EXACT = DecimalType(20, 2)   # mart money columns hold at most two decimals


def dec(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(EXACT)


def dsum(c: str | Column) -> Column:
    return F.sum(dec(c))


def mean_of(c: str | Column, scale: int) -> Column:
    """round(mean, scale) of a decimal-valued column, exact."""
    return money.ratio(F.sum(dec(c)), F.count(c if isinstance(c, Column) else F.col(c)), scale)


def select_values(df: DataFrame, col: str, values: Iterable[str] | None) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``; no values means all rows."""
    values = list(values or [])
    return df.where(F.col(col).isin(values)) if values else df


def period(year: str | Column = "year", month: str | Column = "month") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))


def _ranked_top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (order must be total)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- headline tiles -------------------------------------------------------------

def revenue_kpis(m1: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m1, "category", categories)
    return rows.agg(
        money.to_double(F.round(dsum("gross_revenue"), 0)).alias("total_revenue"),
        money.to_double(mean_of("avg_order_value", 2)).alias("avg_order_value"),
        F.sum("num_orders").cast("long").alias("total_orders"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.countDistinct("category").alias("num_categories"))


def customer_kpis(m5: DataFrame) -> DataFrame:
    return m5.agg(
        F.count(F.lit(1)).alias("num_customers"),
        money.to_double(F.round(dsum("monetary"), 0)).alias("total_spend"),
        money.to_double(mean_of("monetary", 2)).alias("avg_ltv"),
        F.countDistinct("rfm_segment").alias("num_segments"))


def store_summary(m2: DataFrame) -> DataFrame:
    return m2.agg(
        F.count(F.lit(1)).alias("num_stores"),
        F.max("total_revenue").alias("top_revenue"),
        money.to_double(mean_of("total_revenue", 0)).alias("avg_revenue"))


def product_kpis(m3: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m3, "category", categories)
    return rows.agg(
        F.count(F.lit(1)).alias("num_products"),
        F.count_if(F.col("gross_profit") <= 0).alias("unprofitable"),
        money.to_double(mean_of("avg_discount_pct", 1)).alias("avg_discount_pct"))


def kpi_tiles(revenue: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame,
              enriched: DataFrame) -> DataFrame:
    """All headline tiles as (tile, value) rows, plus the true distinct order count."""
    def long(df: DataFrame) -> DataFrame:
        return df.select([F.col(c).cast("double").alias(c) for c in df.columns]).unpivot(
            [], df.columns, "tile", "value")

    distinct_orders = enriched.agg(F.countDistinct("order_id").cast("double").alias("distinct_orders"))
    parts = [long(revenue), long(customers), long(stores), long(products), long(distinct_orders)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- series -----------------------------------------------------------------------

def monthly_revenue(m1: DataFrame) -> DataFrame:
    return m1.groupBy("year", "month").agg(dsum("gross_revenue").alias("_r")).select(
        F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)).alias("month_start"),
        money.to_double(money.ratio(F.col("_r"), F.lit(1000), 1)).alias("revenue_k"))


def category_revenue(m1: DataFrame) -> DataFrame:
    return m1.groupBy("category").agg(dsum("gross_revenue").alias("_r")).select(
        "category", money.to_double(F.round("_r", 2)).alias("revenue"),
        money.to_double(money.ratio(F.col("_r"), F.lit(1000), 1)).alias("revenue_k"))


def category_month_series(m1: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m1, "category", categories)
    return rows.select(period().alias("period"), "category",
                       money.to_double(F.round(dec("gross_revenue"), 0)).alias("revenue"),
                       F.col("num_orders").alias("orders"))


def revenue_pivot(m1: DataFrame) -> DataFrame:
    """Full period x category grid of revenue (0 where absent) with the
    running total over categories in binary name order within a period.

    Every period row is expanded with the set of categories present, taken
    as one aggregated array (the category domain of the revenue mart is
    small); names compare exactly, so case and blanks make categories.
    """
    cells = m1.select(period().alias("period"), "category", dec("gross_revenue").alias("rev"))
    cats = cells.where(F.col("category").isNotNull()).select(F.collect_set("category")).scalar()
    grid = cells.select("period").distinct().select("period", F.explode(cats).alias("category"))
    full = grid.join(cells, ["period", "category"], "left").select(
        "period", "category", F.coalesce("rev", F.lit(0).cast(EXACT)).alias("rev"))
    running = Window.partitionBy("period").orderBy("category").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("period", "category", F.col("rev").cast("double").alias("revenue"),
                       F.sum("rev").over(running).cast("double").alias("stack_top"))


def mom_growth(m1: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    """Revenue per period and growth against the previous period present.

    The window runs over one row per month, a set bounded by the calendar.
    """
    rows = select_values(m1, "category", categories)
    monthly = rows.groupBy(period().alias("period")).agg(dsum("gross_revenue").cast("double").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("period"))
    return monthly.select("period", "revenue",
                          ((F.try_divide(F.col("revenue"), F.nullif(prev, F.lit(0.0))) - 1) * 100)
                          .alias("growth_pct"))


# --- shares and profiles ------------------------------------------------------------

def share_of_total(df: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """``value`` as a percent of its column total (a scalar subquery)."""
    total = df.select(F.sum(F.col(value).cast("double"))).scalar()
    return df.withColumn(name, F.col(value).cast("double") / total * 100)


def category_revenue_share(category_rev: DataFrame) -> DataFrame:
    return share_of_total(category_rev.select("category", "revenue"), "revenue")


def segment_summary(m5: DataFrame) -> DataFrame:
    return m5.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money.to_double(mean_of("monetary", 2)).alias("avg_spend"),
        money.to_double(mean_of("frequency", 1)).alias("avg_orders"),
        money.to_double(mean_of("recency_days", 0)).alias("avg_recency"),
        money.to_double(F.round(dsum("monetary"), 0)).alias("total_spend"))


def segment_customer_share(m5: DataFrame) -> DataFrame:
    counts = m5.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
    return share_of_total(counts, "customers")


def segment_profile(summary: DataFrame) -> DataFrame:
    """Segment means scaled against the best segment (scalar maxima)."""
    mx = {c: summary.select(F.max(c)).scalar() for c in ("avg_spend", "avg_orders", "avg_recency")}
    return summary.select(
        "rfm_segment",
        F.try_divide(F.col("avg_spend"), F.nullif(mx["avg_spend"], F.lit(0.0))).alias("spend_idx"),
        F.try_divide(F.col("avg_orders"), F.nullif(mx["avg_orders"], F.lit(0.0))).alias("orders_idx"),
        (1 - F.try_divide(F.col("avg_recency"), F.nullif(mx["avg_recency"], F.lit(0.0)))).alias("recency_idx"))


# --- stores, regions, products -------------------------------------------------------

def store_listing(m2: DataFrame, regions: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m2, "region", regions)
    return rows.select(
        "store_id", "store_name", "city", "state", "region", "total_revenue",
        money.to_double(money.ratio(dec("total_revenue"), F.lit(1000), 1)).alias("revenue_k"),
        "total_orders", "unique_customers", "avg_basket_size",
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "store_id")


def region_summary(m2: DataFrame, regions: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m2, "region", regions)
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("num_stores"),
        money.to_double(F.round(dsum("total_revenue"), 2)).alias("revenue"),
        money.to_double(mean_of("avg_basket_size", 2)).alias("avg_basket"),
        F.sum("total_orders").cast("long").alias("orders"),
        F.sum("unique_customers").cast("long").alias("customers"))


def product_margins(m3: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m3, "category", categories)
    return rows.select(
        "product_id", "product_name", "category", "gross_revenue", "gross_profit",
        money.to_double(money.ratio(dec("gross_profit"), dec("gross_revenue"), 1, factor=100))
        .alias("margin_pct_actual"))


def margin_distribution(margins: DataFrame) -> DataFrame:
    """Box-plot figures of realised margin per category (revenue > 0 only).

    Quartiles are exact with linear interpolation; the ranking behind them
    is range-partitioned, so one dominant category is spread over many
    tasks.
    """
    vals = margins.where(F.col("gross_revenue") > 0).select("category", F.col("margin_pct_actual").alias("v"))
    q = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], groups=["category"], names=["q1", "median", "q3"])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    bounds = dimension(q.select("category", "_lo", "_hi"))
    marks = (vals.join(bounds, vals["category"].eqNullSafe(bounds["category"]))
                 .groupBy(vals["category"]).agg(
                     F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
                     F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
                     F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers")))
    return (q.join(marks, q["category"].eqNullSafe(marks["category"]))
             .select(q["category"], "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def approx_margin_quartiles(margins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of realised margin per category from a quantile sketch."""
    vals = margins.where(F.col("gross_revenue") > 0)
    qs = F.percentile_approx("margin_pct_actual", [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def category_profit(m3: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    rows = select_values(m3, "category", categories)
    return rows.groupBy("category").agg(
        money.to_double(F.round(dsum("gross_revenue"), 2)).alias("revenue"),
        money.to_double(F.round(dsum("gross_profit"), 2)).alias("profit"),
        F.sum("units_sold").cast("long").alias("units"))


def filter_domains(m2: DataFrame, m3: DataFrame) -> DataFrame:
    cats = m3.where(F.col("category").isNotNull()).select(F.lit("category").alias("domain"),
                                                           F.col("category").alias("value")).distinct()
    regs = m2.where(F.col("region").isNotNull()).select(F.lit("region").alias("domain"),
                                                         F.col("region").alias("value")).distinct()
    return cats.unionByName(regs)


def format_report(m2: DataFrame) -> DataFrame:
    total = m2.select(dsum("total_revenue")).scalar()
    share = money.ratio(dec("total_revenue"), total, 1, factor=100)
    return m2.select("store_id",
                     money_text(F.round(dec("total_revenue"), 0), 0).alias("revenue_text"),
                     money_text(F.round(dec("avg_basket_size"), 2), 2).alias("basket_text"),
                     count_text(F.col("total_orders")).alias("orders_text"),
                     percent_text(share, 1).alias("share_text"))


def segment_report(summary: DataFrame) -> DataFrame:
    """The segment summary as display text: counts, money and days."""
    return summary.select("rfm_segment", count_text(F.col("customers")).alias("customers_text"),
                          money_text(dec("avg_spend"), 2).alias("avg_spend_text"), "avg_orders",
                          days_text(F.col("avg_recency")).alias("recency_text"),
                          money_text(dec("total_spend"), 0).alias("total_spend_text"))


# --- league tables ----------------------------------------------------------------------

PRODUCT_MEASURES = ("gross_revenue", "gross_profit", "units_sold", "margin_pct_actual", "avg_discount_pct")
STORE_MEASURES = ("total_revenue", "avg_basket_size", "total_orders", "unique_customers")


def top_categories(m1: DataFrame, n: int = 5) -> DataFrame:
    per = m1.groupBy("category").agg(dsum("gross_revenue").alias("_raw"))
    per = per.withColumn("revenue", money.to_double(F.round("_raw", 0)))
    order = [F.col("revenue").desc(), F.col("_raw").desc(), F.col("category").asc_nulls_last()]
    return _ranked_top(per, order, n).select("rank", "category", "revenue")


def top_products(m3: DataFrame, margins: DataFrame, by: str = "gross_revenue", n: int = 25,
                 categories: Iterable[str] = ()) -> DataFrame:
    if by not in PRODUCT_MEASURES:
        raise ValueError(f"unknown measure {by!r}; choose one of {PRODUCT_MEASURES}")
    joined = select_values(m3, "category", categories).join(
        margins.select("product_id", "margin_pct_actual"), "product_id")
    rows = joined.select("product_id", "product_name", "category", F.col(by).cast("double").alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("product_id").asc()]
    return _ranked_top(rows, order, n).select("rank", "product_id", "product_name", "category", "value")


def top_stores(m2: DataFrame, by: str = "total_revenue", n: int = 15, regions: Iterable[str] = ()) -> DataFrame:
    if by not in STORE_MEASURES:
        raise ValueError(f"unknown measure {by!r}; choose one of {STORE_MEASURES}")
    rows = select_values(m2, "region", regions).select(
        "store_id", "store_name", "region", F.col(by).cast("double").alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("store_id").asc()]
    return _ranked_top(rows, order, n).select("rank", "store_id", "store_name", "region", "value")


def leading_region(top: DataFrame) -> DataFrame:
    """The region most frequent among the given top stores; a tie goes to
    the region holding the better-ranked store."""
    per = top.groupBy("region").agg(F.count(F.lit(1)).alias("stores"), F.min("rank").alias("_best"))
    return per.orderBy(F.col("stores").desc(), F.col("_best").asc()).limit(1).select("region", "stores")


def top_category_last_month(m1: DataFrame) -> DataFrame:
    latest = m1.select(F.max(F.col("year") * 100 + F.col("month"))).scalar()
    rows = m1.where(F.col("year") * 100 + F.col("month") == latest)
    return (rows.orderBy(F.col("gross_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
                .limit(1).select("year", "month", "category", "gross_revenue"))


def loss_making_products(m3: DataFrame) -> DataFrame:
    return (m3.where(F.col("gross_profit") < 0)
              .select("product_id", "product_name", "category", "gross_revenue", "gross_profit")
              .orderBy("gross_profit", "product_id"))


def customer_lookup(m5: DataFrame, segment: str | None = None, n: int = 200,
                    viewer_groups: Iterable[str] = ()) -> DataFrame:
    rows = m5 if segment is None else m5.where(F.col("rfm_segment") == segment)
    order = [F.col("rfm_score").desc_nulls_last(), F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()]
    top = _ranked_top(rows.select("customer_id", "full_name", "email", "rfm_segment", "rfm_score", "monetary"),
                      order, n)
    return mask_personal(top, viewer_groups).select(
        "rank", "customer_id", "full_name", "email", "rfm_segment", "rfm_score", "monetary")
