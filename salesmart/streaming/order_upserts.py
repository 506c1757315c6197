"""Order change batches applied to silver orders as they arrive.

Silver orders are kept merge-on-read, so a micro-batch never rewrites the
whole table:

* ``silver_orders_base`` holds the orders as first loaded from bronze; it is
  written once.
* ``order_change_state`` holds the changes seen so far. A micro-batch adds its
  own and reads and rewrites none of the others, so it costs as much as it
  brings, however many came before.
* :func:`silver_orders` reads the base overlaid with the state. Of an order's
  changes the greatest (updated_at, batch_id) counts, so a change arriving
  late never beats a later one that came first. An order
  whose latest change is unambiguous and valid takes that change, every
  other order keeps its base row, exactly as applying all batches at once
  would. :func:`compact` writes that view out as a plain table.

Equal changes count once, so replaying a micro-batch after a failure changes
no order, and the stream's checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import silver
from salesmart.sources.lakehouse import Lakehouse

STATE_TABLE = "order_change_state"
BASE_TABLE = "silver_orders_base"
SILVER_TABLE = "silver_orders"
STATE_COLUMNS = (*silver.ORDERS.columns, *silver.CHANGE_ORDER)


def start_from(lake: Lakehouse, base_orders: DataFrame) -> None:
    """Seed the base table with silver orders loaded from bronze and an
    empty change state."""
    lake.replace(base_orders, BASE_TABLE)
    empty = lake.spark.createDataFrame([], schemas.ORDER_UPDATES).select(*STATE_COLUMNS)
    lake.replace(empty, STATE_TABLE)


def apply_batch(lake: Lakehouse, batch: DataFrame) -> None:
    """Add one batch of order changes to the change state."""
    changes = (batch.where(F.col(silver.ORDERS.key).isNotNull() & F.col("order_date").isNotNull())
                    .select(*STATE_COLUMNS))
    changes.write.mode("append").parquet(lake.location(STATE_TABLE))
    lake.spark.catalog.refreshTable(lake.qualified(STATE_TABLE))


def silver_orders(lake: Lakehouse, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Silver orders as of the state: base rows overlaid with each order's
    latest change when that change is unambiguous and valid."""
    entity = silver.ORDERS
    latest, _ = silver.latest_changes(lake.read(STATE_TABLE), entity.key)
    accepted = silver.with_audit(latest.where(entity.valid_filter()).select(*entity.columns), "order_updates",
                                 load_ts)
    return silver.merge_by_key(lake.read(BASE_TABLE), accepted, entity.key)


def compact(lake: Lakehouse, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Write the overlaid silver orders out as a plain table."""
    return lake.replace(silver_orders(lake, load_ts), SILVER_TABLE)


def stream_order_updates(spark: SparkSession, folder: str, lake: Lakehouse, checkpoint: str,
                         glob: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Apply every change file not yet taken, then stop; returns silver orders."""
    reader = spark.readStream.schema(schemas.ORDER_UPDATES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(folder).writeStream
             .foreachBatch(lambda df, epoch: apply_batch(lake, df))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return silver_orders(lake)
