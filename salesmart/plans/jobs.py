"""Runnable jobs: each takes a session and the folder of raw tables.

Every function here reads the raw tables of ``data_dir`` (or data Spark
derives from them), runs one step of the pipeline or one report, and returns
its result as a DataFrame. Jobs that persist tables write them into a new
namespace under the session's shared checkpoint folder, so runs never
collide. Report and check jobs build the layers they read as lazy plans.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import buying, generate, governance, marts, monitor, quality, reach, reports, revenue, rfm, silver
from salesmart.plans import history, incremental, pipeline
from salesmart.plans.layers import Layers
from salesmart.sources import parts, views
from salesmart.sources.bronze import Bronze, stream_path, table_path
from salesmart.sources.lakehouse import Lakehouse
from salesmart.streaming import category_revenue as revenue_stream
from salesmart.streaming import customer_files as customer_stream
from salesmart.streaming import delivered, ingest, order_upserts

DEFAULT_AS_OF = _dt.date(2023, 12, 31)


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, data_dir)


def _lake(spark: SparkSession, label: str) -> Lakehouse:
    return Lakehouse.scratch(spark, label)


def _checkpoint(lake: Lakehouse, name: str) -> str:
    return f"{lake.root}/{lake.namespace}/_streams/{name}"


def _rows(spark: SparkSession, data_dir: str, name: str) -> int:
    return spark.read.parquet(table_path(data_dir, name)).count()


# --- generators: stand-ins as large as the tables they stand in for -------------------

def gen_customers(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    n = n if n is not None else _rows(spark, data_dir, "bronze_customers")
    return generate.conform(generate.gen_customers(spark, n, seed), Bronze(spark, data_dir).customers().schema)


def gen_products(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    n = n if n is not None else _rows(spark, data_dir, "bronze_products")
    return generate.conform(generate.gen_products(spark, n, seed), Bronze(spark, data_dir).products().schema)


def gen_stores(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    n = n if n is not None else _rows(spark, data_dir, "bronze_stores")
    return generate.conform(generate.gen_stores(spark, n, seed), Bronze(spark, data_dir).stores().schema)


def gen_orders(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    n = n if n is not None else _rows(spark, data_dir, "bronze_orders")
    customers = gen_customers(spark, data_dir, seed=seed)
    stores = gen_stores(spark, data_dir, seed=seed)
    return generate.conform(generate.gen_orders(spark, customers, stores, n, seed),
                            Bronze(spark, data_dir).orders().schema)


def gen_order_items(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    orders = gen_orders(spark, data_dir, seed=seed)
    products = gen_products(spark, data_dir, seed=seed)
    return generate.conform(generate.gen_order_items(orders, products, seed),
                            Bronze(spark, data_dir).order_items().schema)


def generate_bronze(spark: SparkSession, data_dir: str, customers: int | None = None, products: int | None = None,
                    stores: int | None = None, orders: int | None = None, seed: int = 42,
                    lake: Lakehouse | None = None) -> DataFrame:
    """Generate and write the five bronze stand-ins and the calendar."""
    lake = lake or _lake(spark, "generate_bronze")
    bronze = Bronze(spark, data_dir)
    n = {"customers": customers, "products": products, "stores": stores, "orders": orders}
    for key, table in (("customers", "bronze_customers"), ("products", "bronze_products"),
                       ("stores", "bronze_stores"), ("orders", "bronze_orders")):
        if n[key] is None:
            n[key] = _rows(spark, data_dir, table)
    cust = lake.replace(generate.conform(generate.gen_customers(spark, n["customers"], seed),
                                         bronze.customers().schema), "bronze_customers")
    prod = lake.replace(generate.conform(generate.gen_products(spark, n["products"], seed),
                                         bronze.products().schema), "bronze_products")
    store = lake.replace(generate.conform(generate.gen_stores(spark, n["stores"], seed),
                                          bronze.stores().schema), "bronze_stores")
    lake.replace(generate.calendar(spark), "bronze_dates")
    order = lake.replace(generate.conform(generate.gen_orders(spark, cust, store, n["orders"], seed),
                                          bronze.orders().schema), "bronze_orders")
    lake.replace(generate.conform(generate.gen_order_items(order, prod, seed), bronze.order_items().schema),
                 "bronze_order_items")
    names = ["bronze_customers", "bronze_products", "bronze_stores", "bronze_dates", "bronze_orders",
             "bronze_order_items"]
    return spark.createDataFrame([(t, lake.read(t).count()) for t in names], "table_name string, row_count bigint")


# --- silver ---------------------------------------------------------------------------

def _silver_job(spark: SparkSession, data_dir: str, entity: silver.Entity) -> DataFrame:
    lake = _lake(spark, entity.silver_table)
    return pipeline.load_silver(lake, Bronze(spark, data_dir).table(entity.bronze_table), entity).table


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, silver.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, silver.PRODUCTS)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, silver.STORES)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, silver.ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, silver.ORDER_ITEMS)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.silver_refresh(_lake(spark, "silver_refresh"), Bronze(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = Bronze(spark, data_dir)
    rows = quality.union_all(silver.rejects(bronze.table(e.bronze_table), e) for e in silver.ENTITIES.values())
    return _lake(spark, "silver_rejects").replace(rows, pipeline.REJECTS_TABLE)


def apply_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "apply_order_updates")
    bronze = Bronze(spark, data_dir)
    current = pipeline.load_silver(lake, bronze.orders(), silver.ORDERS).table
    merged, ambiguous = silver.apply_changes(current, bronze.order_updates(), silver.ORDERS,
                                             required=("order_date",), source="order_updates")
    lake.replace(ambiguous, "order_update_ambiguous_keys")
    return pipeline.replace_silver(lake, merged, "silver_orders")


def apply_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "apply_customer_updates")
    bronze = Bronze(spark, data_dir)
    current = pipeline.load_silver(lake, bronze.customers(), silver.CUSTOMERS).table
    merged, ambiguous = silver.apply_changes(current, bronze.customer_updates(), silver.CUSTOMERS,
                                             source="customer_updates")
    lake.replace(ambiguous, "customer_update_ambiguous_keys")
    return pipeline.replace_silver(lake, merged, "silver_customers")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, bronze = _lake(spark, "customer_history"), Bronze(spark, data_dir)
    versions, ambiguous = silver.history(_layers(spark, data_dir).customers, bronze.customer_updates(), silver.CUSTOMERS)
    lake.replace(ambiguous, "customer_history_ambiguous_changes")
    return lake.replace(versions, "customer_history")


def latest_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = Bronze(spark, data_dir).order_updates()
    latest, tied = silver.latest_changes(updates, "order_id")
    _lake(spark, "latest_order_changes").replace(tied, "order_update_ambiguous_keys")
    return latest.select(*schemas.ORDER_UPDATES.fieldNames())


# --- landed files -------------------------------------------------------------------------

def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "ingest_order_files")
    lines = ingest.ingest_files(spark, stream_path(data_dir, "landed_order_files"), lake, _checkpoint(lake, "landed"))
    return lines.select(*ingest.landed.GOOD_COLUMNS)


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "load_order_files")
    return ingest.load_files(lake, Bronze(spark, data_dir).landed_lines())


def ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "ingest_customer_files")
    arriving = customer_stream.table_stream(spark, stream_path(data_dir, "landed_customer_files"))
    taken = customer_stream.ingest_customers(arriving, lake, _checkpoint(lake, "landed_customers"))
    return taken.select("file_name", *schemas.CUSTOMERS.fieldNames())


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take both landed tables into bronze tables without a schema; one row per record with its fields as text."""
    lake = _lake(spark, "ingest_files")
    orders = spark.readStream.schema(schemas.LANDED_LINES).parquet(stream_path(data_dir, "landed_order_files"))
    customers = spark.readStream.schema(schemas.LANDED_FILES).parquet(stream_path(data_dir, "landed_customer_files"))
    taken = {"landed_orders": delivered.ingest_lines(orders, lake, "landed_orders", _checkpoint(lake, "orders")),
             "landed_customers": delivered.ingest_contents(customers, lake, "landed_customers", _checkpoint(lake, "customers"))}

    def listed(name: str, table: DataFrame) -> DataFrame:
        fields = [F.concat(F.lit(f"{c}="), F.col(f"`{c}`")) for c in table.columns if c != delivered.FILE]
        return table.select(F.lit(name).alias("table_name"), F.col(delivered.FILE).alias("file_name"),
                            F.array_sort(F.array_compact(F.array(*fields))).alias("fields"))

    return quality.union_all(listed(name, table) for name, table in taken.items())


# --- shared fact, calendar, marts ------------------------------------------------------------

def enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).enriched


def order_lines_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return marts.order_lines_with_dimensions(lay.enriched, lay.products, lay.stores, lay.customers)


def rfm_reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).reference_date


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.date_dimension(_layers(spark, data_dir).orders)


def _mart_job(spark: SparkSession, data_dir: str, name: str, attr: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return pipeline.write_mart(_lake(spark, name), name, getattr(lay, attr))


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "gold_revenue_by_category_month", "revenue_by_category_month")


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "gold_store_kpis", "store_kpis")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "gold_product_performance", "product_performance")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "gold_customer_rfm", "customer_rfm")


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).customer_order_summary


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).rfm_scores


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.gold_marts(_lake(spark, "gold_marts"), _layers(spark, data_dir))


def region_channel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return marts.region_channel_mart(lay.enriched, lay.orders, lay.stores)


def _built_lake(spark: SparkSession, data_dir: str, label: str) -> tuple[Lakehouse, Bronze]:
    lake, bronze = _lake(spark, label), Bronze(spark, data_dir)
    pipeline.silver_refresh(lake, bronze)
    pipeline.gold_marts(lake)
    return lake, bronze


def publish_gold(spark: SparkSession, data_dir: str, mask: bool = True) -> DataFrame:
    """Gate, then publish to a serving namespace; no rows when the gate fails."""
    lake, bronze = _built_lake(spark, data_dir, "publish_gold")
    _, passed = pipeline.run_quality_gate(lake, bronze, raise_on_failure=False)
    if not passed:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return pipeline.publish_gold(lake, _lake(spark, "serving"), gate_passed=True, mask=mask)


def sync_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the marts, apply the change batches, rebuild, and send what changed."""
    lake, bronze = _built_lake(spark, data_dir, "sync_gold_tables")
    served = _lake(spark, "served")
    pipeline.sync_gold(lake, served)
    incremental.merge_change_batches(lake, bronze)
    pipeline.gold_marts(lake)
    return pipeline.sync_gold(lake, served)


def maintain_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "maintain_gold_tables")
    lay = _layers(spark, data_dir)
    pipeline.gold_marts(lake, lay)
    lake.replace(monitor.profile_table(lake.read("gold_customer_rfm")), "gold_customer_rfm_profile_metrics")
    return pipeline.maintain_tables(lake, "gold_")


def _stored_buying(lake: Lakehouse, lay: Layers) -> dict[str, DataFrame]:
    """What several RFM marts are built from, stored by the key that it is joined by: orders, the total of each, and customers."""
    keys = {"orders": "order_id", "order_totals": "order_id", "customers": "customer_id"}
    return {name: lake.replace_divided(getattr(lay, name), name, key) for name, key in keys.items()}


def _rfm_after_order_updates(spark: SparkSession, data_dir: str, lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """The RFM mart before and after the order updates."""
    lay = _layers(spark, data_dir)
    stored = _stored_buying(lake, lay)
    updated, _ = silver.apply_changes(stored["orders"], lay.bronze.order_updates(), silver.ORDERS, required=("order_date",))
    updated = lake.replace_divided(updated, "updated_orders", "order_id")
    return tuple(lake.replace(Layers.from_silver(spark, data_dir, **stored | {"orders": orders}).customer_rfm, name)
                 for name, orders in (("rfm_before", stored["orders"]), ("rfm_after", updated)))


def gold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    before, after = _rfm_after_order_updates(spark, data_dir, _lake(spark, "gold_changes"))
    changes = pipeline.table_changes(before, after, "customer_id")
    return changes.select("customer_id", "change_type", "rfm_segment", "rfm_score", "monetary", "recency_days",
                          "frequency")


def cluster_silver_orders(spark: SparkSession, data_dir: str, files: int = 32) -> DataFrame:
    lake = _lake(spark, "cluster_silver_orders")
    pipeline.load_silver(lake, Bronze(spark, data_dir).orders(), silver.ORDERS)
    laid = pipeline.cluster_table(lake, "silver_orders", ["order_date", "customer_id"], "order_id", files)
    return laid.select(*silver.ORDERS.columns)


def masked_customer_rfm(spark: SparkSession, data_dir: str, viewer_groups: Iterable[str] = ()) -> DataFrame:
    m5 = governance.tag_personal(_layers(spark, data_dir).customer_rfm)
    return governance.mask_personal(m5, viewer_groups).select(
        "customer_id", "full_name", "email", "bronze_segment", "rfm_score", "rfm_segment", "monetary")


def masked_rfm_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM mart through a catalog view that masks personal columns by who is asking."""
    lake = _lake(spark, "masked_rfm_view")
    lake.replace(governance.tag_personal(_layers(spark, data_dir).customer_rfm), "gold_customer_rfm")
    return views.create_masked_view(lake, "gold_customer_rfm", "customer_rfm_masked")


def end_to_end_run(spark: SparkSession, data_dir: str, namespace: str | None = None,
                   publish_to: str | None = None, fail_on_gate: bool = False) -> DataFrame:
    lake = Lakehouse(spark, Lakehouse.default_root(spark), namespace) if namespace else _lake(spark, "end_to_end")
    target = Lakehouse(spark, lake.root, publish_to) if publish_to else None
    return pipeline.end_to_end_run(spark, Bronze(spark, data_dir), lake, target, fail_on_gate)


# --- checks ----------------------------------------------------------------------------------

def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, bronze = _built_lake(spark, data_dir, "quality_scorecard")
    pairs = [(e.silver_table.removeprefix("silver_"), bronze.table(e.bronze_table), lake.read(e.silver_table))
             for e in silver.ENTITIES.values()]
    return quality.quality_scorecard(pairs, lake.read("gold_product_performance"), lake.read("gold_customer_rfm"))


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return quality.silver_checks(lay.bronze.customers(), lay.customers, lay.products, lay.orders)


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_total_check(_layers(spark, data_dir).order_items)


def price_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return quality.price_band_check(lay.order_items, lay.products)


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "gold_checks")
    pipeline.gold_marts(lake, _layers(spark, data_dir))
    return quality.gold_checks(lake.read("gold_revenue_by_category_month"), lake.read("gold_product_performance"),
                               lake.read("gold_customer_rfm"),
                               pipeline.change_tracking_enabled(lake, "gold_store_kpis"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return quality.revenue_reconciliation(lay.store_kpis, lay.enriched)


def rfm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return quality.rfm_coverage(lay.orders, lay.customer_rfm)


def quality_gate(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    lake, bronze = _built_lake(spark, data_dir, "quality_gate")
    report, _ = pipeline.run_quality_gate(lake, bronze, raise_on_failure)
    return report


def rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = monitor.profile_table(_layers(spark, data_dir).customer_rfm)
    return _lake(spark, "rfm_profile").replace(profile, "gold_customer_rfm_profile_metrics")


def segment_drift(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    lake = _lake(spark, "segment_drift")
    drift = monitor.segment_drift(*_rfm_after_order_updates(spark, data_dir, lake), threshold=threshold)
    return lake.replace(drift, "gold_customer_rfm_drift_metrics")


def category_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_domain_check(_layers(spark, data_dir).revenue_by_category_month)


def segment_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segment_domain_check(_layers(spark, data_dir).customer_rfm)


# --- reports ------------------------------------------------------------------------------------

def product_margins(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    return reports.product_margins(_layers(spark, data_dir).product_performance, categories)


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.margin_distribution(reports.product_margins(product_performance(spark, data_dir)))


def approx_margin_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_margin_quartiles(reports.product_margins(_layers(spark, data_dir).product_performance))


def category_profit(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    return reports.category_profit(_layers(spark, data_dir).product_performance, categories)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(_layers(spark, data_dir).customer_rfm)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.filter_domains(lay.store_kpis, lay.product_performance)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.format_report(_layers(spark, data_dir).store_kpis)


def mom_growth(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    return reports.mom_growth(_layers(spark, data_dir).revenue_by_category_month, categories)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(_layers(spark, data_dir).revenue_by_category_month)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue_share(category_revenue(spark, data_dir))


def segment_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_customer_share(_layers(spark, data_dir).customer_rfm)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_profile(segment_summary(spark, data_dir))


def revenue_kpis(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    return reports.revenue_kpis(_layers(spark, data_dir).revenue_by_category_month, categories)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_kpis(_layers(spark, data_dir).customer_rfm)


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_summary(_layers(spark, data_dir).store_kpis)


def product_kpis(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    return reports.product_kpis(_layers(spark, data_dir).product_performance, categories)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_layers(spark, data_dir).revenue_by_category_month)


def category_month_series(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    return reports.category_month_series(_layers(spark, data_dir).revenue_by_category_month, categories)


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_pivot(_layers(spark, data_dir).revenue_by_category_month)


def store_listing(spark: SparkSession, data_dir: str, regions: Iterable[str] = ()) -> DataFrame:
    return reports.store_listing(_layers(spark, data_dir).store_kpis, regions)


def region_summary(spark: SparkSession, data_dir: str, regions: Iterable[str] = ()) -> DataFrame:
    return reports.region_summary(_layers(spark, data_dir).store_kpis, regions)


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, lay = _lake(spark, "kpi_tiles"), _layers(spark, data_dir)
    pipeline.gold_marts(lake, lay)
    return reports.kpi_tiles(reports.revenue_kpis(lake.read("gold_revenue_by_category_month")),
                             reports.customer_kpis(lake.read("gold_customer_rfm")),
                             reports.store_summary(lake.read("gold_store_kpis")),
                             reports.product_kpis(lake.read("gold_product_performance")), lay.enriched)


def top_categories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return reports.top_categories(_layers(spark, data_dir).revenue_by_category_month, n)


def top_products(spark: SparkSession, data_dir: str, by: str = "gross_revenue", n: int = 25,
                 categories: Iterable[str] = ()) -> DataFrame:
    m3 = _layers(spark, data_dir).product_performance
    return reports.top_products(m3, reports.product_margins(m3), by, n, categories)


def top_stores(spark: SparkSession, data_dir: str, by: str = "total_revenue", n: int = 15,
               regions: Iterable[str] = ()) -> DataFrame:
    return reports.top_stores(_layers(spark, data_dir).store_kpis, by, n, regions)


def customer_lookup(spark: SparkSession, data_dir: str, segment: str | None = None, n: int = 200,
                    viewer_groups: Iterable[str] = ()) -> DataFrame:
    return reports.customer_lookup(_layers(spark, data_dir).customer_rfm, segment, n, viewer_groups)


def leading_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leading_region(top_stores(spark, data_dir))


def top_category_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_category_last_month(_layers(spark, data_dir).revenue_by_category_month)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_making_products(_layers(spark, data_dir).product_performance)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_report(segment_summary(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return buying.cohort_retention(_layers(spark, data_dir).enriched)


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return buying.product_returns(lay.orders, lay.order_items, lay.products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return buying.products_bought_together(_layers(spark, data_dir).enriched)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return buying.demand_forecast(lay.enriched, lay.products)


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return revenue.revenue_leakage(lay.bronze.table("bronze_order_items"), lay.bronze.table("bronze_orders"), lay.orders,
                                   lay.products, lay.stores, lay.customers)


def revenue_drivers(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    lay = _layers(spark, data_dir)
    return revenue.revenue_drivers(lay.enriched, lay.products, year)


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per region and period, from stored summaries per store and month."""
    lay = _layers(spark, data_dir)
    summaries = parts.write(_lake(spark, "customer_reach"), reach.customer_summaries(lay.enriched), "store_month_customers", reach.SUMMARY_KEY)
    return reach.customer_reach(summaries, lay.stores)


def rfm_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rfm_history(_lake(spark, "rfm_profile_history"), _layers(spark, data_dir))


def expire_table_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    return history.order_versions(_lake(spark, "expire_table_versions"), _layers(spark, data_dir), keep)


# --- streaming and incremental ---------------------------------------------------------------------

def streaming_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "streaming_order_upserts")
    order_upserts.start_from(lake, _layers(spark, data_dir).orders)
    order_upserts.stream_order_updates(spark, stream_path(data_dir, "bronze_order_updates"), lake,
                                       _checkpoint(lake, "order_updates"))
    return order_upserts.compact(lake)


def _streamed_revenue(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """The revenue mart as first built from the bronze lines, and after all landed lines."""
    lake, lay = _lake(spark, label), _layers(spark, data_dir)
    orders = pipeline.replace_silver(lake, lay.orders, "silver_orders")
    products = lake.replace(lay.products, "silver_products")
    revenue_stream.start_from(lake, lay.order_items, orders, products)
    first = spark.read.parquet(lake.location(revenue_stream.MART))
    return first, revenue_stream.stream_category_revenue(spark, stream_path(data_dir, "landed_order_files"), lake,
                                                         _checkpoint(lake, "landed"), orders, products)


def streaming_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_revenue(spark, data_dir, "streaming_category_revenue")[1]


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_stream.restatement(*_streamed_revenue(spark, data_dir, "late_line_restatement"))


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "incremental_gold_refresh")
    return incremental.incremental_refresh(lake, Bronze(spark, data_dir))


# --- RFM history and approximations --------------------------------------------------------------------

def _rfm_as_of(spark: SparkSession, data_dir: str, as_of: _dt.date, known: dict[str, DataFrame]) -> DataFrame:
    past = Layers.from_silver(spark, data_dir, **known | {"orders": rfm.orders_as_of(known["orders"], as_of)})
    return past.customer_rfm.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                                    "m_score", "rfm_score", "rfm_segment")


def rfm_as_of(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    lay = _layers(spark, data_dir)
    return _rfm_as_of(spark, data_dir, as_of, {"orders": lay.orders, "order_totals": lay.order_totals, "customers": lay.customers})


def segment_migration(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    stored = _stored_buying(_lake(spark, "segment_migration"), _layers(spark, data_dir))
    return monitor.segment_migration(_rfm_as_of(spark, data_dir, as_of, stored),
                                     Layers.from_silver(spark, data_dir, **stored).customer_rfm)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return rfm.approx_rfm_scores(lay.customer_order_summary, lay.reference_date)


def approx_store_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct orders and customers per store from HyperLogLog++ sketches."""
    lay = _layers(spark, data_dir)
    per_store = lay.enriched.groupBy("store_id").agg(
        F.approx_count_distinct("order_id", rsd).alias("est_orders"),
        F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
        marts.sum_cents("line_total").alias("_rev"))
    stores = marts.dimension(lay.stores.select("store_id"))
    return per_store.join(stores, "store_id").select(
        "store_id", "est_orders", "est_customers", F.round("_rev", 2).cast("double").alias("total_revenue"))
