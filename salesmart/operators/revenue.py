"""Where revenue goes between raw lines and marts, and why it changes from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.operators import silver
from salesmart.operators.marts import sum_cents

#: What a line must match, and the marts that join it.
MARTS_BY_DIMENSION = {"product": ("gold_revenue_by_category_month", "gold_product_performance"),
                      "store": ("gold_store_kpis",), "customer": ("gold_customer_rfm",)}


def _order_states(bronze_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known order: why its lines drop out (NULL if they don't), its store and its customer."""
    known = bronze_orders.where("order_id IS NOT NULL").select("order_id").distinct()
    lost = F.when(F.col("status").isNull(), "rejected_order").when(F.col("status") != "completed", "not_completed")
    return known.join(orders.select("order_id", "status", "store_id", "customer_id"), "order_id", "left").select(
        "order_id", F.coalesce(lost, F.lit("")).alias("state"), "store_id", "customer_id")


def revenue_leakage(bronze_items: DataFrame, bronze_orders: DataFrame, orders: DataFrame, products: DataFrame,
                    stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Per mart, how many raw order lines it keeps or loses for which reason, and their revenue.

    Each line counts once per mart, under the first reason that holds. Lines are
    resolved by key in one aggregate, and added up per product, store and
    customer before they meet the dimensions, so that a best seller is one row there.
    """
    entity = silver.ORDER_ITEMS
    items = bronze_items.select(*entity.columns)
    total = money.line_total("unit_price", "quantity", "discount")
    versions = silver.key_versions(items.where(entity.valid_filter()), entity.key, F.count(F.lit(1)).alias("n"), F.sum(total).alias("cents"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    lines = versions.select(F.when(~same, "ambiguous_line").alias("flaw"), F.col("_lo.order_id").alias("order_id"),
                            F.col("_lo.product_id").alias("product_id"), "n", "cents",
                            money.line_total("_lo.unit_price", "_lo.quantity", "_lo.discount").alias("one"))
    placed = lines.join(_order_states(bronze_orders, orders), "order_id", "left")
    reason = F.coalesce("flaw", F.when(F.col("state").isNull(), "unknown_order").when(F.col("state") != "", F.col("state")))
    again = F.when(F.col("flaw").isNull(), F.col("n") - 1).otherwise(0)
    again_cents = F.when(F.col("flaw").isNull(), F.col("cents") - F.col("one")).otherwise(0)
    ids = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_id").cast("long").alias("id")) for d in MARTS_BY_DIMENSION])
    summed = (placed.select(reason.alias("reason"), F.inline(ids), (F.col("n") - again).alias("n"), (F.col("cents") - again_cents).alias("cents"),
                            again.alias("again"), again_cents.alias("again_cents"))
              .groupBy("dimension", F.when(F.col("reason").isNull(), F.col("id")).alias("id"), "reason")
              .agg(*[F.sum(c).alias(c) for c in ("n", "cents", "again", "again_cents")]))
    known = None
    for name, table in (("product", products), ("store", stores), ("customer", customers)):
        own = table.select(F.lit(name).alias("dimension"), F.col(f"{name}_id").cast("long").alias("id"), F.lit("kept").alias("found"))
        known = own if known is None else known.union(own)

    def entry(reason: Column, n: str, cents: str) -> Column:
        return F.struct(reason.alias("reason"), F.col(n).alias("n"), F.col(cents).alias("cents"))

    first = F.coalesce("reason", "found", F.lit("no_match"))
    valid = summed.join(known, ["dimension", "id"], "left").select(
        "dimension", F.inline(F.array(entry(first, "n", "cents"), entry(F.lit("repeated_line"), "again", "again_cents"))))
    invalid = (items.where(~entity.is_valid()).agg(F.count(F.lit(1)).alias("n"))
               .select(F.explode(F.array(*map(F.lit, MARTS_BY_DIMENSION))).alias("dimension"), F.lit("invalid_line").alias("reason"), "n", F.lit(None).alias("cents")))
    tables = F.create_map(*[x for d, names in MARTS_BY_DIMENSION.items() for x in (F.lit(d), F.array(*map(F.lit, names)))])
    return (valid.union(invalid).where("n > 0").groupBy("dimension", "reason").agg(F.sum("n").alias("line_count"), money.to_double(F.sum("cents")).alias("revenue"))
            .select(F.explode(tables[F.col("dimension")]).alias("table_name"), "reason", "line_count", "revenue"))


def revenue_drivers(enriched: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Per category, the change in revenue from the year before: units, prices, launched and dropped products.

    Each product's new units at its old price part the change in units from
    the change in price, so the four effects add up to the whole change.
    """
    def in_year(wanted: int, value: Column) -> Column:
        return F.when(F.year("order_date") == wanted, value)

    lines = enriched.where(F.year("order_date").isin(year - 1, year))
    sums = lines.groupBy("product_id").agg(*[f(in_year(y, F.col(c))).alias(f"{age}_{name}") for age, y in (("old", year - 1), ("new", year))
                                             for name, c, f in (("units", "quantity", F.sum), ("revenue", "line_total", sum_cents))])
    at_old_price = F.try_divide(F.col("old_revenue").cast("decimal(18,2)") * F.col("new_units").cast("decimal(10,0)"), F.col("old_units").cast("decimal(10,0)"))
    both = F.col("old_units").isNotNull() & F.col("new_units").isNotNull()
    effects = {"old_revenue": F.col("old_revenue"), "new_revenue": F.col("new_revenue"),
               "volume_effect": F.when(both, at_old_price - F.col("old_revenue")), "price_effect": F.when(both, F.col("new_revenue") - at_old_price),
               "launched": F.when(F.col("old_units").isNull(), F.col("new_revenue")), "dropped": F.when(F.col("new_units").isNull(), -F.col("old_revenue"))}
    return sums.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
        *[money.to_double(money.round_half_up(F.coalesce(F.sum(value), F.lit(0)), 2)).alias(name) for name, value in effects.items()])
