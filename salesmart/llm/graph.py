"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller and equal) neighbours on its smallest one."""
    if larger:
        sided = edges.union(edges.select("b", "a").toDF("a", "b"))
    else:
        sided = edges
    least = sided.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = sided.join(least, F.col("a") == F.col("node"))
    if larger:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return hung.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as (node, component).

    ``edges`` has two columns of one orderable type; isolated nodes are not
    returned. Alternates large-star and small-star steps, which keep the
    number of edges and end in one star per component after a few rounds.
    Every step is a minimum per node and a join, so no node's neighbours are
    ever gathered in one place.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        mark, now = seen, stored(_star(_star(now, True), False))
