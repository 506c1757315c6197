"""Silver and gold layers as lazy plans over one folder of raw tables.

:class:`Layers` wires the operators together the way the pipeline does,
without writing anything: each property is a DataFrame whose plan starts at
the raw Parquet scans. Jobs that must persist a layer write these frames
through :class:`salesmart.sources.lakehouse.Lakehouse`; reports and checks
that only read a layer use them directly.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts, rfm, silver
from salesmart.sources.bronze import Bronze


class Layers:
    """Silver tables, the shared fact and the four marts of one bronze folder."""

    def __init__(self, spark: SparkSession, data_dir: str, load_ts: _dt.datetime | None = None,
                 bronze: Bronze | None = None):
        self.spark = spark
        self.bronze = bronze or Bronze(spark, data_dir)
        self.load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)

    @classmethod
    def from_silver(cls, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame) -> Layers:
        """Layers whose named silver tables (``orders``, ``order_items``,
        ``products``, ``stores``, ``customers``) or later frames
        (``enriched``, ``order_totals``) are given; the rest are still built from the raw tables of ``data_dir``."""
        lay = cls(spark, data_dir or "")
        lay.__dict__.update(frames)
        return lay

    # --- silver ---------------------------------------------------------------
    def silver(self, entity: silver.Entity) -> DataFrame:
        return silver.silver_rows(self.bronze.table(entity.bronze_table), entity, self.load_ts)

    @cached_property
    def customers(self) -> DataFrame:
        return self.silver(silver.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.silver(silver.PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.silver(silver.STORES)

    @cached_property
    def orders(self) -> DataFrame:
        return self.silver(silver.ORDERS)

    @cached_property
    def order_items(self) -> DataFrame:
        return self.silver(silver.ORDER_ITEMS)

    # --- the shared fact and the marts ----------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return marts.enriched_items(self.orders, self.order_items)

    @cached_property
    def revenue_by_category_month(self) -> DataFrame:
        return marts.revenue_by_category_month(self.enriched, self.products)

    @cached_property
    def store_kpis(self) -> DataFrame:
        return marts.store_kpis(self.enriched, self.stores)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.enriched, self.products)

    @cached_property
    def order_totals(self) -> DataFrame:
        return marts.order_totals(self.order_items)

    @cached_property
    def customer_order_summary(self) -> DataFrame:
        """From the joined lines if these are there already, else from the total of each order."""
        if "enriched" in self.__dict__:
            return marts.customer_order_summary(self.enriched)
        return marts.summary_of_orders(self.orders, self.order_totals)

    @cached_property
    def reference_date(self) -> DataFrame:
        return marts.reference_date(self.orders)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return rfm.rfm_scores(self.customer_order_summary, self.reference_date)

    @cached_property
    def customer_rfm(self) -> DataFrame:
        return rfm.customer_rfm(self.rfm_scores, self.customers)
