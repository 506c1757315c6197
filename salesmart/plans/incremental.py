"""Gold refresh after change batches, by the difference that they make.

Beside the marts lie the sums that they are finished from. A changed order's
lines are taken out of these sums as the order was, and put back as it is now;
nothing else is read from the silver tables. Sums are kept in parts by a hash of
their key, and only the parts that the difference touches are written again. RFM
scores are global quintiles, so any change may move every buyer: all are scored
again, from their stored days with orders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import marts, rfm, silver
from salesmart.plans import pipeline
from salesmart.plans.layers import Layers
from salesmart.session import run_concurrently
from salesmart.sources import parts
from salesmart.sources.bronze import Bronze
from salesmart.sources.lakehouse import Lakehouse

SUMS = {"category_month_sums": ("year", "month", "category"), "store_customer_sums": ("store_id", "customer_id"),
        "product_sums": ("product_id",), "customer_day_sums": ("customer_id", "order_date")}
CHANGES = "silver_order_changes"


def merge_change_batches(lake: Lakehouse, bronze: Bronze, load_ts: _dt.datetime | None = None) -> None:
    """Apply order and customer change batches to stored silver."""
    orders, _ = silver.apply_changes(lake.read("silver_orders"), bronze.order_updates(), silver.ORDERS,
                                     required=("order_date",), load_ts=load_ts, source="order_updates")
    customers, _ = silver.apply_changes(lake.read("silver_customers"), bronze.customer_updates(),
                                        silver.CUSTOMERS, load_ts=load_ts, source="customer_updates")
    pipeline.replace_silver(lake, orders, "silver_orders")
    pipeline.replace_silver(lake, customers, "silver_customers")


def apply_change_batches(lake: Lakehouse, bronze: Bronze, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Apply both change batches; returns the changed order rows (old and new
    versions) as ``(order_id, old, new)``. Only orders of a batch are compared."""
    before = lake.read("silver_orders")
    merge_change_batches(lake, bronze, load_ts)
    row = F.struct(*[c for c in silver.ORDERS.columns if c != "order_id"])
    named = bronze.order_updates().select("order_id").distinct()
    old, new = (orders.join(named, "order_id", "left_semi").select("order_id", row.alias(side))
                for orders, side in ((before, "old"), (lake.read("silver_orders"), "new")))
    both = old.join(new, "order_id", "full_outer")
    return lake.replace(both.where(~F.col("old").eqNullSafe(F.col("new"))), CHANGES)


def order_differences(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of changed orders, with sign -1 as the order was and 1 as it is now, if completed."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("order")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("order")))
    versions = (changes.select("order_id", F.inline(sides)).where("order.status = 'completed'")
                .select("order_id", "sign", "order.customer_id", "order.store_id", "order.order_date"))
    return items.join(versions, "order_id")


def _sums(lines: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    return {"category_month_sums": marts.category_month_sums(lines, products),
            "store_customer_sums": marts.store_customer_sums(lines), "product_sums": marts.product_sums(lines),
            "customer_day_sums": marts.customer_day_sums(lines)}


def _write_marts(lake: Lakehouse, lay: Layers) -> None:
    """Finish the four marts from the stored sums."""
    category_month, store_customer, product, customer_day = (parts.read(lake, name) for name in SUMS)
    fresh = {"gold_revenue_by_category_month": lambda: marts.category_month_mart(category_month),
             "gold_store_kpis": lambda: marts.store_mart(store_customer, lay.stores),
             "gold_product_performance": lambda: marts.product_mart(product, lay.products),
             "gold_customer_rfm": lambda: rfm.customer_rfm(
                 rfm.rfm_scores(marts.summary_of_days(customer_day), lay.reference_date), lay.customers)}
    run_concurrently({name: (lambda name=name, make=make: pipeline.write_mart(lake, name, make())) for name, make in fresh.items()})


def start_gold(lake: Lakehouse) -> None:
    """Build the sums and the marts from all of silver."""
    lay = pipeline.silver_layers(lake)
    with pipeline.kept(lay.enriched) as lines:
        run_concurrently({name: (lambda name=name, df=df: parts.write(lake, df, name, SUMS[name]))
                          for name, df in _sums(lines, lay.products).items()})
    _write_marts(lake, lay)


def refresh_gold(lake: Lakehouse) -> None:
    """Apply the difference that the stored order changes make to the sums, and finish the marts from them.

    A refresh that is run again, whole or after a failure halfway, counts no change twice.
    """
    batch = lake.location(CHANGES).rstrip("/").rsplit("/", 1)[-1]
    lay = pipeline.silver_layers(lake)
    lines = lake.replace(order_differences(lake.read(CHANGES), lay.order_items), "changed_order_lines")

    def add(name: str, difference: DataFrame) -> None:
        keys = list(SUMS[name])
        sums = [c for c in difference.columns if c not in keys]

        def merged(old: DataFrame, new: DataFrame) -> DataFrame:
            added = old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).cast(old.schema[c].dataType).alias(c) for c in sums])
            return added.where(F.col("orders") != 0)

        parts.merge(lake, difference, name, keys, merged, batch)

    run_concurrently({name: (lambda name=name, df=df: add(name, df)) for name, df in _sums(lines, lay.products).items()})
    _write_marts(lake, lay)


def incremental_refresh(lake: Lakehouse, bronze: Bronze, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Build silver and gold, apply both change batches, refresh gold by the
    difference; returns the refreshed revenue mart."""
    pipeline.silver_refresh(lake, bronze, load_ts)
    start_gold(lake)
    apply_change_batches(lake, bronze, load_ts)
    refresh_gold(lake)
    return lake.read("gold_revenue_by_category_month")


def full_rebuild(lake: Lakehouse) -> Layers:
    """Gold plans over the stored silver, for comparison with the refresh."""
    return pipeline.silver_layers(lake)
