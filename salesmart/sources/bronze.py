"""Scans of the raw (bronze) tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. The declared schema is applied on read, so a file that drifted in
type fails loudly instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can read, be the table one file or a folder of files.

    A stream takes a single file only by a pattern; this one matches no other name.
    """
    return table_path(data_dir, name).removesuffix("t") + "[t]"


def read_bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    schema = schemas.BRONZE[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Bronze:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_bronze(self.spark, self.data_dir, name)

    def customers(self) -> DataFrame:
        return self.table("bronze_customers")

    def products(self) -> DataFrame:
        return self.table("bronze_products")

    def stores(self) -> DataFrame:
        return self.table("bronze_stores")

    def orders(self) -> DataFrame:
        return self.table("bronze_orders")

    def order_items(self) -> DataFrame:
        return self.table("bronze_order_items")

    def order_updates(self) -> DataFrame:
        return self.table("bronze_order_updates")

    def customer_updates(self) -> DataFrame:
        return self.table("bronze_customer_updates")

    def landed_lines(self) -> DataFrame:
        return self.table("landed_order_files")


class CatalogBronze(Bronze):
    """Raw tables held as catalog tables of a namespace (for example, tables
    written by the generators) instead of Parquet files in a folder."""

    def __init__(self, lake):
        super().__init__(lake.spark, "")
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        return self.lake.read(name)
