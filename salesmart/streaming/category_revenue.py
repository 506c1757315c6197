"""The category-month revenue mart kept current as landed lines stream in.

Silver lines are kept merge-on-read: ``silver_order_items_base`` holds the
lines loaded from bronze and is written once; landed lines are appended to
the bronze landed-lines table by the ingest, and silver lines are the base
overlaid with the valid landed lines (a landed line replaces a stored line
with the same id). A micro-batch therefore writes no silver table at all.
Only the calendar months it touches (the months of the orders of its lines
and of the lines they replace) are recomputed and swapped into the mart, so
the mart after the last file equals a full rebuild over the final lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts, silver
from salesmart.sources import landed
from salesmart.sources.lakehouse import Lakehouse
from salesmart.streaming.ingest import LINES_TABLE, ingest_files

MART = "gold_revenue_by_category_month"
BASE_LINES = "silver_order_items_base"
LINES = "silver_order_items"


def month_key(date_col: str = "order_date") -> list:
    return [F.year(date_col).cast("long").alias("year"), F.month(date_col).cast("long").alias("month")]


def start_from(lake: Lakehouse, lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Seed the base lines and the mart with a full batch build."""
    base = lake.replace_divided(lines, BASE_LINES, "order_id")
    return lake.replace(marts.revenue_by_category_month(marts.enriched_items(orders, base), products), MART)


def landed_silver(lake: Lakehouse, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Valid landed lines so far, as silver lines (identical once, ambiguous ids out)."""
    if not lake.exists(LINES_TABLE):
        return lake.read(BASE_LINES).where(F.lit(False))
    rows, _ = silver.silver_batch(landed.as_order_items(lake.read(LINES_TABLE)), silver.ORDER_ITEMS)
    return silver.with_audit(rows, "landed_order_files", load_ts)


def silver_lines(lake: Lakehouse) -> DataFrame:
    """Base lines overlaid with the valid landed lines."""
    return silver.merge_by_key(lake.read(BASE_LINES), landed_silver(lake), "order_item_id")


def current_sums(lake: Lakehouse, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The sums behind the mart, over the base lines overlaid with the landed ones.

    Only the lines of orders that landed lines join or leave are overlaid. All
    others are summed up where they lie, divided by order, and both sums add
    up, as no order has a part in both.
    """
    base, landed_lines = lake.read(BASE_LINES), landed_silver(lake)
    replaced = base.select("order_item_id", "order_id").join(landed_lines.select("order_item_id"), "order_item_id", "left_semi")
    changed = lake.replace(landed_lines.select("order_id").unionByName(replaced.select("order_id")).where(F.col("order_id").isNotNull())
                           .distinct(), "orders_with_landed_lines")
    overlaid = silver.merge_by_key(base.join(changed, "order_id", "left_semi").select(*base.columns), landed_lines, "order_item_id")
    untouched = base.join(changed, "order_id", "left_anti").select(*base.columns)
    both = [marts.category_month_sums(marts.enriched_items(orders, lines), products) for lines in (untouched, overlaid)]
    sums = [c for c in both[0].columns if c not in ("year", "month", "category")]
    return both[0].unionByName(both[1]).groupBy("year", "month", "category").agg(
        *[F.sum(c).cast(both[0].schema[c].dataType).alias(c) for c in sums])


def refresh_months(lake: Lakehouse, months: DataFrame, orders: DataFrame, products: DataFrame) -> None:
    """Recompute the mart cells of the given (year, month) pairs from silver."""
    scoped_orders = orders.join(F.broadcast(months), [F.year("order_date").cast("long") == months["year"],
                                                      F.month("order_date").cast("long") == months["month"]],
                                "left_semi")
    fresh = marts.category_month_mart(current_sums(lake, scoped_orders, products))
    mart = lake.read(MART)
    kept = mart.join(months, ["year", "month"], "left_anti")
    lake.replace(kept.unionByName(fresh.select(*mart.columns)), MART)


def apply_lines(lake: Lakehouse, good: DataFrame, orders: DataFrame, products: DataFrame) -> None:
    """Refresh the months touched by one batch of landed lines (already appended)."""
    ids = good.select("order_item_id").where(F.col("order_item_id").isNotNull())
    # a line id may have landed before for another order, whose month then changes too
    known = lake.read(BASE_LINES).select("order_item_id", "order_id").unionByName(
        lake.read(LINES_TABLE).select("order_item_id", "order_id"))
    replaced = known.join(ids, "order_item_id", "left_semi").select("order_id")
    touched_orders = good.select("order_id").unionByName(replaced).where(F.col("order_id").isNotNull()).distinct()
    months = (orders.join(touched_orders, "order_id", "left_semi")
                    .select(*month_key()).distinct().persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if months.count() > 0:
            refresh_months(lake, months, orders, products)
    finally:
        months.unpersist()


def compact(lake: Lakehouse) -> DataFrame:
    """Write the overlaid silver lines out as a plain table."""
    return lake.replace(silver_lines(lake), LINES)


def stream_category_revenue(spark: SparkSession, folder: str, lake: Lakehouse, checkpoint: str,
                            orders: DataFrame, products: DataFrame, glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every landed file not yet taken, keeping the mart current."""
    ingest_files(spark, folder, lake, checkpoint, glob, max_files_per_trigger,
                 on_batch=lambda good, epoch: apply_lines(lake, good, orders, products))
    return lake.read(MART)


def restatement(old: DataFrame, new: DataFrame) -> DataFrame:
    """Mart cells whose revenue or order count changed between two builds."""
    o = old.select("year", "month", "category", F.col("gross_revenue").alias("old_revenue"),
                   F.col("num_orders").alias("old_orders"))
    n = new.select("year", "month", "category", F.col("gross_revenue").alias("new_revenue"),
                   F.col("num_orders").alias("new_orders"))
    keys = ["year", "month", "category"]
    cond = [o[k].eqNullSafe(n[k]) for k in keys]
    j = o.join(n, cond, "full_outer")
    out = j.select(*[F.coalesce(o[k], n[k]).alias(k) for k in keys],
                   F.coalesce("old_revenue", F.lit(0.0)).alias("old_revenue"),
                   F.coalesce("new_revenue", F.lit(0.0)).alias("new_revenue"),
                   F.coalesce("old_orders", F.lit(0)).cast("long").alias("old_orders"),
                   F.coalesce("new_orders", F.lit(0)).cast("long").alias("new_orders"))
    delta = (F.col("new_revenue").cast("decimal(20,2)") - F.col("old_revenue").cast("decimal(20,2)")).cast("double")
    return (out.where((F.col("old_revenue") != F.col("new_revenue")) | (F.col("old_orders") != F.col("new_orders")))
               .select(*keys, "old_revenue", "new_revenue", delta.alias("delta"), "old_orders", "new_orders"))
