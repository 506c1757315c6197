"""Distinct customers for any group of stores and months, from one summary per store and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch keeps up to 2 ** 14 hashes, for a standard error of 0.8 %; with fewer customers it is exact.
LG_ENTRIES = 14
SUMMARY_KEY = ("store_id", "month")


def customer_summaries(enriched: DataFrame) -> DataFrame:
    """Orders and a sketch of the customers per store and month (its first day).

    New orders change only the summaries of their own store and month.
    """
    per_order = enriched.select("store_id", F.trunc("order_date", "month").alias("month"), "order_id", "customer_id").distinct()
    return per_order.groupBy(*SUMMARY_KEY).agg(F.count("*").alias("orders"), F.theta_sketch_agg("customer_id", LG_ENTRIES).alias("customers"))


def reached(summaries: DataFrame, *groups: str) -> DataFrame:
    """Orders and estimated distinct customers per group of summaries; a customer of several counts once."""
    return summaries.groupBy(*groups).agg(F.sum("orders").alias("total_orders"),
                                          F.theta_sketch_estimate(F.theta_union_agg("customers", LG_ENTRIES)).alias("est_customers"))


def customer_reach(summaries: DataFrame, stores: DataFrame) -> DataFrame:
    """Reach of each region and of all stores, by month, by year and in total."""
    scopes = F.array(F.struct(F.lit("region").alias("scope"), "region"), F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("region")))
    periods = F.array(F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all"))
    placed = summaries.join(stores.select("store_id", "region"), "store_id").select("orders", "customers", "month", F.inline(scopes))
    return reached(placed.withColumn("period", F.explode(periods)), "scope", "region", "period")
