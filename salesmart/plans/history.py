"""Tables that keep what earlier runs left: monitoring figures, and versions of silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import monitor, silver
from salesmart.plans.layers import Layers
from salesmart.session import run_concurrently
from salesmart.sources import parts
from salesmart.sources.lakehouse import Lakehouse
from salesmart.sources.versions import VersionedTable

PROFILE_HISTORY = "gold_customer_rfm_profile_metrics"
DRIFT_HISTORY = "gold_customer_rfm_drift_metrics"


def record_run(lake: Lakehouse, run: int, mart: DataFrame, before: DataFrame | None) -> None:
    """Keep the column profile of a mart and its drift since the run before; a repeated run replaces its own rows."""
    parts.put_batch(lake, monitor.profile_figures(mart).select(F.lit(run).alias("run"), "*"), PROFILE_HISTORY, run)
    if before is not None:
        parts.put_batch(lake, monitor.drift_figures(before, mart).select(F.lit(run).alias("run"), "*"), DRIFT_HISTORY, run)


def recorded_runs(lake: Lakehouse) -> DataFrame:
    tables = [parts.read(lake, name).select("run", F.lit(kind).alias("kind"), "item", "metric", "value")
              for kind, name in (("profile", PROFILE_HISTORY), ("drift", DRIFT_HISTORY)) if lake.exists(name)]
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def _batches(*changes: DataFrame) -> list[int]:
    """The numbers of all change batches, a few dozen at most, in order."""
    return sorted({r[0] for df in changes for r in df.select("batch_id").where("batch_id IS NOT NULL").distinct().collect()})


def rfm_history(lake: Lakehouse, lay: Layers) -> DataFrame:
    """Profile and drift of the RFM mart as first built and after each change batch."""
    orders, totals, customers = run_concurrently({
        "orders": lambda: lake.replace(lay.orders, "silver_orders"), "totals": lambda: lake.replace(lay.order_totals, "order_totals"),
        "customers": lambda: lake.replace(lay.customers, "silver_customers")}).values()
    order_updates, customer_updates = lay.bronze.order_updates(), lay.bronze.customer_updates()
    batches = [None, *_batches(order_updates, customer_updates)]

    def mart(run: int) -> DataFrame:
        now, known = orders, customers
        if run:
            seen = F.col("batch_id") <= batches[run]
            now, _ = silver.apply_changes(orders, order_updates.where(seen), silver.ORDERS, required=("order_date",))
            known, _ = silver.apply_changes(customers, customer_updates.where(seen), silver.CUSTOMERS)
        built = Layers.from_silver(lake.spark, orders=now, order_totals=totals, customers=known)
        return lake.replace(built.customer_rfm, f"customer_rfm_run_{run}")

    runs = range(len(batches))
    marts = run_concurrently({run: (lambda run=run: mart(run)) for run in runs}, max_workers=4)
    record_run(lake, 0, marts[0], None)
    if len(batches) > 1:
        record_run(lake, 1, marts[1], marts[0])
    run_concurrently({run: (lambda run=run: record_run(lake, run, marts[run], marts[run - 1])) for run in runs[2:]}, max_workers=4)
    return recorded_runs(lake)


def order_versions(lake: Lakehouse, lay: Layers, keep: int = 2) -> DataFrame:
    """Write a version of silver orders per change batch, then expire all but the newest ones.

    Each version holds what all batches up to its own make of the first one; a
    batch writes only the parts with an order that it changes.
    """
    key, entity = silver.ORDERS.key, silver.ORDERS
    first = lake.replace(lay.orders, "silver_orders_base")
    changes = lake.replace(lay.bronze.order_updates().where(F.col(key).isNotNull() & F.col("order_date").isNotNull()), "order_changes")
    table, batches = VersionedTable(lake, "silver_orders", [key], first), _batches(lay.bronze.order_updates())
    for batch in batches:
        touched = changes.where(F.col("batch_id") == batch).select(key).distinct()

        def merged(old: DataFrame, ids: DataFrame, batch: int = batch) -> DataFrame:
            known = changes.where(F.col("batch_id") <= batch).join(ids, key, "left_semi")
            fresh, _ = silver.apply_changes(first.join(ids, key, "left_semi"), known, entity, source="order_updates")
            return old.join(ids, key, "left_anti").unionByName(fresh)

        table.change(touched, merged)
    counts = run_concurrently({v: (lambda v=v: tuple(table.read(v).agg(F.count("*"), F.count_if(F.col("status") == "completed")).first()))
                               for v in range(len(table.versions))})
    table.expire(keep)
    rows = [(v, batch, *counts[v], table.versions[v] is not None) for v, batch in enumerate([None, *batches])]
    return lake.spark.createDataFrame(rows, "version int, batch_id int, row_count long, completed_count long, readable boolean")
