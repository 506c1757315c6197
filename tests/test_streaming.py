"""Streaming jobs: restarts neither lose nor repeat, and end equal to batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import marts, silver
from salesmart.plans import jobs
from salesmart.plans.layers import Layers
from salesmart.sources import landed
from salesmart.sources.bronze import Bronze
from salesmart.sources.lakehouse import Lakehouse
from salesmart.streaming import category_revenue, ingest, order_upserts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(df, folder, parts):
    """Append each part as its own files, in the given order."""
    for cond in parts:
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_restarts_without_loss_or_repeat(spark, mid_dir, scratch):
    lake = Lakehouse(spark, scratch, "ingest_restart")
    rows = Bronze(spark, mid_dir).landed_lines()
    files = sorted(r[0] for r in rows.select("file_name").distinct().collect())
    half = files[: len(files) // 2]
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    _land(rows, landing, [F.col("file_name").isin(half)])
    ingest.ingest_files(spark, landing, lake, ckpt, max_files_per_trigger=1)
    first = lake.read(ingest.LINES_TABLE).count()
    # the rest arrives, and the first half is delivered a second time
    _land(rows, landing, [~F.col("file_name").isin(half), F.col("file_name").isin(half)])
    ingest.ingest_files(spark, landing, lake, ckpt, max_files_per_trigger=1)
    ingest.ingest_files(spark, landing, lake, ckpt)
    streamed = lake.read(ingest.LINES_TABLE)
    batch = ingest.load_files(Lakehouse(spark, scratch, "ingest_batch"), rows)
    assert 0 < first < streamed.count()
    assert _rows(streamed) == _rows(batch)
    assert streamed.groupBy(*landed.LINE_KEY).count().where("count > 1").count() == 0


def test_order_updates_stream_equals_batch_even_out_of_order(spark, mid_dir, scratch):
    lake = Lakehouse(spark, scratch, "order_stream")
    bronze = Bronze(spark, mid_dir)
    updates = bronze.order_updates()
    order_upserts.start_from(lake, Layers(spark, mid_dir).orders)
    landing, ckpt = f"{scratch}/updates", f"{scratch}/ckpt"
    _land(updates, landing, [F.col("batch_id") == b for b in range(12, 6, -1)])
    order_upserts.stream_order_updates(spark, landing, lake, ckpt)
    _land(updates, landing, [F.col("batch_id") == b for b in range(6, 0, -1)])
    streamed = order_upserts.stream_order_updates(spark, landing, lake, ckpt)
    state_rows = lake.read(order_upserts.STATE_TABLE).count()
    assert 0 < state_rows <= updates.count()
    order_upserts.stream_order_updates(spark, landing, lake, ckpt)
    assert lake.read(order_upserts.STATE_TABLE).count() == state_rows
    streamed = order_upserts.compact(lake)
    batch = jobs.apply_order_updates(spark, mid_dir)
    cols = list(silver.ORDERS.columns)
    assert _rows(streamed.select(*cols)) == _rows(batch.select(*cols))


def test_an_order_change_batch_rewrites_no_earlier_one(spark, scratch):
    lake = Lakehouse(spark, scratch, "order_state")
    day, at = dt.date(2024, 1, 5), dt.datetime(2024, 2, 1)
    base = spark.createDataFrame([(k, k, 1, day, "completed", "web") for k in (1, 2, 3)], schemas.ORDERS)
    order_upserts.start_from(lake, silver.with_audit(base))

    def change(batch, order, status):
        row = {"batch_id": batch, "updated_at": at + dt.timedelta(days=batch), "order_id": order, "customer_id": order,
               "store_id": 1, "order_date": day, "status": status, "channel": "web"}
        return spark.createDataFrame([tuple(row[c] for c in schemas.ORDER_UPDATES.fieldNames())], schemas.ORDER_UPDATES)

    order_upserts.apply_batch(lake, change(2, 1, "returned"))
    files = set(lake.read(order_upserts.STATE_TABLE).inputFiles())
    late = change(1, 1, "cancelled").union(change(1, 2, "cancelled"))
    for _ in range(2):  # the second time as after a failure
        order_upserts.apply_batch(lake, late)
    assert files < set(lake.read(order_upserts.STATE_TABLE).inputFiles())
    found = order_upserts.silver_orders(lake).select("order_id", "status")
    assert _rows(found) == [(1, "returned"), (2, "cancelled"), (3, "completed")]


def test_category_revenue_stream_equals_batch(spark, mid_dir, scratch):
    lake = Lakehouse(spark, scratch, "revenue_stream")
    lay = Layers(spark, mid_dir)
    orders = lake.replace(lay.orders, "silver_orders")
    products = lake.replace(lay.products, "silver_products")
    category_revenue.start_from(lake, lay.order_items, orders, products)
    rows = lay.bronze.landed_lines()
    files = sorted(r[0] for r in rows.select("file_name").distinct().collect())
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    _land(rows, landing, [F.col("file_name").isin(files[:3]), ~F.col("file_name").isin(files[:3])])
    streamed = category_revenue.stream_category_revenue(spark, landing, lake, ckpt, orders, products,
                                                        max_files_per_trigger=1)
    assert lake.read(category_revenue.MART).count() == streamed.count()
    compacted = category_revenue.compact(lake)
    parsed = landed.good_lines(landed.parse_lines(landed.distinct_lines(rows)))
    landed_silver, _ = silver.silver_batch(landed.as_order_items(parsed), silver.ORDER_ITEMS)
    all_lines = silver.merge_by_key(lay.order_items.drop("_load_ts", "_source"), landed_silver, "order_item_id")
    want = marts.revenue_by_category_month(marts.enriched_items(lay.orders, all_lines), lay.products)
    assert _rows(streamed) == _rows(want)
    assert _rows(compacted.drop("_load_ts", "_source")) == _rows(all_lines.drop("_load_ts", "_source"))
    old = lay.revenue_by_category_month
    changed = category_revenue.restatement(old, streamed)
    assert changed.count() > 0
    assert changed.where(F.col("delta") < 0).count() == 0


def test_tables_of_one_file_and_of_several_stream_alike(spark, small_dir, scratch):
    folder = f"{scratch}/tables"
    for name in ("landed_order_files", "bronze_order_updates", "bronze_orders"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    spark.range(5).write.parquet(f"{folder}/landed_order_files.parquet.bak")
    for job in (jobs.ingest_order_files, jobs.streaming_order_upserts):
        one, several = job(spark, small_dir), job(spark, folder)
        columns = [c for c in one.columns if c != "_load_ts"]
        assert one.count() > 0 and one.select(columns).exceptAll(several.select(columns)).count() == 0
        assert one.count() == several.count()


def test_a_line_that_lands_for_two_orders_leaves_both_months(spark, scratch):
    """Made-up orders of two months; the second file gives the first one's line id to the other order."""
    lake, day = Lakehouse(spark, scratch, "two_orders"), dt.datetime(2025, 1, 1)
    orders = lake.replace(spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, 5), "completed"), (2, 1, 1, dt.date(2024, 5, 5), "completed")],
                                                "order_id long, customer_id long, store_id long, order_date date, status string"), "silver_orders")
    products = lake.replace(spark.createDataFrame([(1, "Sports")], "product_id long, category string"), "silver_products")
    lines = silver.silver_rows(spark.createDataFrame([(10, 1, 1, 1, 10.0, 0.0)], schemas.ORDER_ITEMS), silver.ORDER_ITEMS)
    category_revenue.start_from(lake, lines, orders, products)
    body = '{"order_item_id": 11, "order_id": %d, "product_id": 1, "quantity": 1, "unit_price": 5, "discount": 0}'
    for number in (1, 2):
        spark.createDataFrame([(f"f{number}", day, 1, body % number)], schemas.LANDED_LINES).write.mode("append").parquet(f"{scratch}/land")
        mart = category_revenue.stream_category_revenue(spark, f"{scratch}/land", lake, f"{scratch}/ckpt", orders, products)
        assert {r["month"]: r["gross_revenue"] for r in mart.collect()} == {1: 15.0 if number == 1 else 10.0}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_landed_lines_add_to_the_sums_of_their_orders_only(spark, scratch):
    lake, day = Lakehouse(spark, scratch, "revenue_sums"), dt.date(2024, 1, 5)
    orders = spark.createDataFrame([(k, k, 1, day, "completed", "web") for k in (1, 2, 3)], schemas.ORDERS)
    products = spark.createDataFrame([(1, "Lamp", "Home & Garden", "B", 1.0, 2.0)], schemas.PRODUCTS)

    def lines(*rows):
        return spark.createDataFrame([(item, order, 1, n, 2.0, 0.0) for item, order, n in rows], schemas.ORDER_ITEMS)

    base = silver.with_audit(silver.add_derived(lines((10, 1, 1), (20, 2, 1), (30, 3, 1), (31, None, 1)), silver.ORDER_ITEMS))
    category_revenue.start_from(lake, base, orders, products)
    # line 20 leaves order 2 for order 1, and order 3 gets another line
    lake.replace(lines((20, 1, 5), (40, 3, 2)), ingest.LINES_TABLE)
    found = category_revenue.current_sums(lake, orders, products).select("orders", "units", F.col("revenue").cast("double"))
    assert _rows(found) == [(2, 9, 18.0)]
    assert _rows(lake.read("orders_with_landed_lines")) == [(1,), (2,), (3,)]
