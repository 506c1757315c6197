"""Running totals over rows in a given order, without moving a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored
from salesmart.session import default_partitions


def running_totals(rows: DataFrame, order: Sequence[Column], amount: str | None = None,
                   group: str | None = None, name: str = "before") -> DataFrame:
    """Add the sum of ``amount`` (or the number) of the rows that come earlier in ``order``.

    With a ``group`` column each of its values has totals of its own, null
    included. Rows are dealt by ranges of group and order, so a large group
    spreads over many tasks; each range then needs only the sums of the ranges
    before it. Ranges are stored first, because a recomputation could cut them
    elsewhere. Rows equal in ``order`` come in any order; nulls come first.
    """
    amount = F.col(amount) if amount else F.lit(1)
    grouped = F.col(f"`{group}`") if group else F.lit(0)
    ranges = stored(rows.withColumn("range group", grouped)
                    .repartitionByRange(default_partitions(rows.sparkSession), "range group", *order)
                    .withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("sum group").orderBy("sum range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (ranges.groupBy(F.col("range group").alias("sum group"), F.col("range").alias("sum range")).agg(F.sum(amount).alias("sum"))
            .select("sum group", "sum range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum before")))
    within = Window.partitionBy("range group", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.join(sums, F.col("range group").eqNullSafe(F.col("sum group")) & (F.col("range") == F.col("sum range")))
            .withColumn(name, F.col("sum before") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("range group", "range", "sum group", "sum range", "sum before"))
