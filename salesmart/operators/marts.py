"""Gold marts over the silver tables.

All marts start from the same fact: silver lines of completed orders
(:func:`enriched_items`). Money is summed as exact decimals and rounded half
away from zero at the end. Every mart aggregates to the order grain first
(group key plus ``order_id``) and then to its own grain, so the distinct
order count is a plain count, both steps combine map-side, and a hot product,
store or customer is reduced before any shuffle. Dimensions are joined after
aggregation where the mart's grain allows it.

The revenue, store and product marts are finished from sums that can be added
up, so a mart can also be brought up to date by the sums of what changed: lines
with ``sign`` -1 leave it, others join it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions import money

# Dimensions up to this many rows are broadcast; larger ones are joined by a
# shuffle, where adaptive execution splits skewed keys.
BROADCAST_DIM_ROWS = 1_000_000
# The same for a key with one value, which takes some 50 bytes a row. Every order
# line is looked up there, and a shuffle would move them all.
BROADCAST_LOOKUP_ROWS = 4_000_000

ENRICHED_COLUMNS = ("order_item_id", "order_id", "customer_id", "store_id", "order_date", "product_id",
                    "quantity", "unit_price", "discount", "line_total")

MONTH_NAME = "MMMM"
DAY_NAME = "EEEE"


def _cents(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(money.CENTS)


def sum_cents(c: str | Column) -> Column:
    """Exact sum of a money column held as DOUBLE cents-rounded values."""
    return F.sum(_cents(c))


def dimension(dim: DataFrame, max_rows: int = BROADCAST_DIM_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when its row count is within ``max_rows``.

    The count is taken, so the size bound is proven rather than estimated;
    a larger dimension is left to a shuffle join.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def enriched_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Silver lines of orders whose status is exactly ``completed``."""
    completed = orders.where(F.col("status") == "completed").select(
        "order_id", "customer_id", "store_id", "order_date")
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                         "line_total")
    return lines.join(completed, "order_id").select(*ENRICHED_COLUMNS)


def order_lines_with_dimensions(enriched: DataFrame, products: DataFrame, stores: DataFrame,
                                customers: DataFrame) -> DataFrame:
    """Completed lines with product, store and customer attributes; lines
    whose product, store or customer is unknown are dropped."""
    prod = dimension(products.select("product_id", "category", "brand", "cost"))
    store = dimension(stores.select("store_id", "region"))
    cust = dimension(customers.select("customer_id", "segment"))
    return (enriched.join(prod, "product_id").join(store, "store_id").join(cust, "customer_id")
                    .select("order_item_id", "order_date", "quantity", "line_total", "category", "brand",
                            "cost", "region", "segment"))


def reference_date(orders: DataFrame) -> DataFrame:
    """One row: the day after the latest order date of any status."""
    return orders.agg(F.date_add(F.max("order_date"), 1).alias("reference_date"))


def date_dimension_between(start: Column, end: Column, frame: DataFrame) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` (columns of a
    one-row ``frame``), both included."""
    days = frame.select(F.explode(F.sequence(start, end)).alias("date"))
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("long").alias("date_id"),
        "date",
        F.year("date").cast("long").alias("year"),
        F.quarter("date").cast("long").alias("quarter"),
        F.month("date").cast("long").alias("month"),
        F.date_format("date", MONTH_NAME).alias("month_name"),
        F.weekofyear("date").cast("long").alias("week_of_year"),
        F.weekday("date").cast("long").alias("day_of_week"),
        F.date_format("date", DAY_NAME).alias("day_name"),
        (F.weekday("date") >= 5).alias("is_weekend"))


def date_dimension(orders: DataFrame) -> DataFrame:
    """Calendar from the first to the last order date."""
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return date_dimension_between(F.col("lo"), F.col("hi"), bounds)


def _signed(enriched: DataFrame) -> DataFrame:
    """Lines with a ``sign``: 1 unless given, -1 for lines to be taken out of a mart again."""
    return enriched if "sign" in enriched.columns else enriched.withColumn("sign", F.lit(1))


def _added(name: str) -> Column:
    return F.sum(F.col("sign") * F.col(name)).alias(name)


def category_month_sums(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per (year, month, category), as sums that can be added up."""
    lines = _signed(enriched).select("order_id", "product_id", "order_date", "quantity", "line_total", "sign")
    cat = dimension(products.select("product_id", "category"), BROADCAST_LOOKUP_ROWS)
    per_order = (lines.join(cat, "product_id")
                      .groupBy(F.year("order_date").cast("long").alias("year"),
                               F.month("order_date").cast("long").alias("month"), "category", "order_id", "sign")
                      .agg(F.sum("quantity").alias("units"), sum_cents("line_total").alias("revenue")))
    return per_order.groupBy("year", "month", "category").agg(F.sum("sign").alias("orders"), _added("units"), _added("revenue"))


def category_month_mart(sums: DataFrame) -> DataFrame:
    return sums.select(
        "year", "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), MONTH_NAME).alias("month_name"),
        "category", F.col("orders").alias("num_orders"), F.col("units").cast("long").alias("units_sold"),
        money.to_double(F.round("revenue", 2)).alias("gross_revenue"),
        money.to_double(money.ratio(F.col("revenue"), F.col("orders"), 2)).alias("avg_order_value"))


def revenue_by_category_month(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and net revenue per (year, month, category)."""
    return category_month_mart(category_month_sums(enriched, products))


def store_customer_sums(enriched: DataFrame) -> DataFrame:
    """Orders and revenue per (store, customer); a store's customers are those with an order left."""
    per_order = (_signed(enriched).groupBy("store_id", "order_id", "customer_id", "sign")
                 .agg(sum_cents("line_total").alias("revenue")))
    return per_order.groupBy("store_id", "customer_id").agg(F.sum("sign").alias("orders"), _added("revenue"))


def store_mart(sums: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = sums.groupBy("store_id").agg(
        F.sum("orders").alias("total_orders"), F.count("customer_id").alias("unique_customers"), F.sum("revenue").alias("revenue"))
    dim = stores.select("store_id", F.col("name").alias("store_name"), "city", "state", "region")
    return per_store.join(dimension(dim), "store_id").select(
        "store_id", "store_name", "city", "state", "region", "total_orders", "unique_customers",
        money.to_double(F.round("revenue", 2)).alias("total_revenue"),
        money.to_double(money.ratio(F.col("revenue"), F.col("total_orders"), 2)).alias("avg_basket_size"))


def store_kpis(enriched: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, distinct customers, revenue and basket size per store."""
    return store_mart(store_customer_sums(enriched), stores)


def product_sums(enriched: DataFrame) -> DataFrame:
    """Orders, units, revenue, discounts and lines per product, as sums that can be added up."""
    per_order = (_signed(enriched).groupBy("product_id", "order_id", "sign")
                 .agg(F.sum("quantity").alias("units"), sum_cents("line_total").alias("revenue"),
                      F.sum(money.rate("discount")).alias("discounts"), F.count(F.lit(1)).alias("lines")))
    return per_order.groupBy("product_id").agg(F.sum("sign").alias("orders"), *map(_added, ("units", "revenue", "discounts", "lines")))


def product_mart(sums: DataFrame, products: DataFrame) -> DataFrame:
    dim = products.select("product_id", F.col("name").alias("product_name"), "category", "brand",
                          F.col("price").alias("list_price"), "cost", "margin_pct")
    profit = F.col("revenue") - money.price("cost") * F.col("units").cast(money.COUNT)
    return sums.join(dimension(dim), "product_id").select(
        "product_id", "product_name", "category", "brand", "list_price", "cost", "margin_pct",
        F.col("orders").alias("num_orders"), F.col("units").cast("long").alias("units_sold"),
        money.to_double(F.round("revenue", 2)).alias("gross_revenue"),
        money.to_double(F.round(profit, 2)).alias("gross_profit"),
        money.to_double(money.ratio(F.col("discounts"), F.col("lines"), 1, factor=100)).alias("avg_discount_pct"))


def product_performance(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, revenue, profit and mean discount per product."""
    return product_mart(product_sums(enriched), products)


def star_mart(facts: DataFrame, dim: DataFrame, on: str, group_by: Sequence[str], id_col: str,
              sum_col: str, where: Column | None = None, names: Sequence[str] = ("num_ids", "total", "avg")
              ) -> DataFrame:
    """Generic star mart: optional filter, one dimension join, then per group
    the distinct ``id_col`` count, the rounded sum of ``sum_col`` and its
    rounded mean per fact row. NULL group values form their own groups."""
    if where is not None:
        facts = facts.where(where)
    joined = facts.join(dimension(dim), on)
    per_id = joined.groupBy(*group_by, id_col).agg(
        F.sum(_cents(sum_col)).alias("_s"), F.count(F.lit(1)).alias("_n"))
    grouped = per_id.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("_ids"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    n_ids, total, avg = names
    return grouped.select(
        *group_by, F.col("_ids").alias(n_ids),
        money.to_double(F.round("_s", 2)).alias(total),
        money.to_double(money.ratio(F.col("_s"), F.col("_n"), 2)).alias(avg))


def region_channel_mart(enriched: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed lines per (store region, order channel)."""
    channel = orders.select("order_id", "channel")
    facts = enriched.join(channel, "order_id")
    return star_mart(facts, stores.select("store_id", "region"), "store_id", ["region", "channel"],
                     "order_id", "line_total", names=("num_orders", "total", "avg_line"))


def customer_order_summary(enriched: DataFrame) -> DataFrame:
    """Per buyer (NULL buyer included): last order date, distinct orders, spend."""
    per_order = (enriched.groupBy("customer_id", "order_id")
                         .agg(F.max("order_date").alias("d"), sum_cents("line_total").alias("revenue")))
    return per_order.groupBy("customer_id").agg(
        F.max("d").alias("last_order_date"), F.count(F.lit(1)).alias("frequency"),
        money.to_double(F.round(F.sum("revenue"), 2)).alias("monetary"))


def order_totals(items: DataFrame) -> DataFrame:
    """The sum of the lines of every order, whatever its status."""
    return items.groupBy("order_id").agg(sum_cents("line_total").alias("revenue"))


def summary_of_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """The :func:`customer_order_summary` of orders whose :func:`order_totals` are known."""
    completed = orders.where(F.col("status") == "completed").select("order_id", "customer_id", "order_date")
    return completed.join(totals, "order_id").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("frequency"),
        money.to_double(F.round(F.sum("revenue"), 2)).alias("monetary"))


def customer_day_sums(enriched: DataFrame) -> DataFrame:
    """Orders and spend per (buyer, day), as sums that can be added up."""
    per_order = (_signed(enriched).groupBy("customer_id", "order_date", "order_id", "sign")
                 .agg(sum_cents("line_total").alias("revenue")))
    return per_order.groupBy("customer_id", "order_date").agg(F.sum("sign").alias("orders"), _added("revenue"))


def summary_of_days(sums: DataFrame) -> DataFrame:
    """The :func:`customer_order_summary` that the sums of :func:`customer_day_sums` add up to."""
    return sums.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.sum("orders").alias("frequency"),
        money.to_double(F.round(F.sum("revenue"), 2)).alias("monetary"))
