"""Declared schemas of the raw (bronze) tables and names of the layers."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(("customer_id", LongType()), ("full_name", StringType()), ("email", StringType()),
                    ("city", StringType()), ("state", StringType()), ("signup_date", DateType()),
                    ("segment", StringType()), ("age", LongType()))
PRODUCTS = _schema(("product_id", LongType()), ("name", StringType()), ("category", StringType()),
                   ("brand", StringType()), ("cost", DoubleType()), ("price", DoubleType()))
STORES = _schema(("store_id", LongType()), ("name", StringType()), ("city", StringType()),
                 ("state", StringType()), ("region", StringType()), ("opened_date", DateType()))
ORDERS = _schema(("order_id", LongType()), ("customer_id", LongType()), ("store_id", LongType()),
                 ("order_date", DateType()), ("status", StringType()), ("channel", StringType()))
ORDER_ITEMS = _schema(("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
                      ("quantity", LongType()), ("unit_price", DoubleType()), ("discount", DoubleType()))
CHANGE_COLUMNS = (("batch_id", IntegerType()), ("updated_at", TimestampType()))
ORDER_UPDATES = _schema(*CHANGE_COLUMNS, *[(f.name, f.dataType) for f in ORDERS.fields])
CUSTOMER_UPDATES = _schema(*CHANGE_COLUMNS, *[(f.name, f.dataType) for f in CUSTOMERS.fields])
LANDED_LINES = _schema(("file_name", StringType()), ("arrived_at", TimestampType()),
                       ("line_no", IntegerType()), ("body", StringType()))
LANDED_FILES = _schema(("file_name", StringType()), ("arrived_at", TimestampType()), ("content", StringType()))
DATES = _schema(("date_id", LongType()), ("date", DateType()), ("year", LongType()), ("quarter", LongType()),
                ("month", LongType()), ("month_name", StringType()), ("week_of_year", LongType()),
                ("day_of_week", LongType()), ("day_name", StringType()), ("is_weekend", BooleanType()))

BRONZE = {
    "bronze_customers": CUSTOMERS,
    "bronze_products": PRODUCTS,
    "bronze_stores": STORES,
    "bronze_orders": ORDERS,
    "bronze_order_items": ORDER_ITEMS,
    "bronze_order_updates": ORDER_UPDATES,
    "bronze_customer_updates": CUSTOMER_UPDATES,
    "landed_order_files": LANDED_LINES,
    "landed_customer_files": LANDED_FILES,
}

# The four gold marts and the columns that lay out their files (the order a
# reader filters on most).
GOLD_CLUSTERING = {
    "gold_revenue_by_category_month": ("year", "month", "category"),
    "gold_store_kpis": ("region", "store_id"),
    "gold_product_performance": ("category", "product_id"),
    "gold_customer_rfm": ("rfm_segment", "customer_id"),
}
GOLD_KEYS = {
    "gold_revenue_by_category_month": ("year", "month", "category"),
    "gold_store_kpis": ("store_id",),
    "gold_product_performance": ("product_id",),
    "gold_customer_rfm": ("customer_id",),
}
# Monitoring tables live beside the marts but are never published.
METRIC_TABLE_SUFFIXES = ("_profile_metrics", "_drift_metrics")
