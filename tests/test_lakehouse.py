"""Table writes: upsert law, replace with metadata, clustering, change sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import silver
from salesmart.plans import pipeline
from salesmart.sources.lakehouse import CHANGE_TRACKING, Lakehouse


@pytest.fixture()
def lake(spark, scratch):
    return Lakehouse(spark, scratch, "t_" + scratch.rsplit("-", 1)[-1].lower())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_whole_rows_and_returns_the_source_count(spark, lake):
    schema = "sku string, stock int, note string"
    assert lake.upsert(spark.createDataFrame([("x9", 4, "old"), ("y2", 0, None)], schema), "stock", "sku") == 2
    change = spark.createDataFrame([("x9", None, "recount"), ("z5", 8, "new")], schema)
    for _ in range(2):  # the same batch again changes nothing
        assert lake.upsert(change, "stock", "sku") == 2
        assert {r["sku"]: (r["stock"], r["note"]) for r in lake.read("stock").collect()} == {
            "x9": (None, "recount"), "y2": (0, None), "z5": (8, "new")}
    assert lake.upsert(change.limit(0), "stock", "sku") == 0


@pytest.mark.parametrize("keys", [["x9", None], ["x9", "q1", "x9"]])
def test_upsert_refuses_null_and_repeated_keys(spark, lake, keys):
    lake.upsert(spark.createDataFrame([("x9", 1)], "sku string, stock int"), "stock", "sku")
    with pytest.raises(ValueError, match="sku"):
        lake.upsert(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "sku string, stock int"), "stock", "sku")
    assert _rows(lake.read("stock")) == [("x9", 1)]


def test_rebuilding_a_commented_table_repoints_it(spark, lake, monkeypatch):
    df = spark.createDataFrame([(1, 2.0)], "id bigint, total double")
    lake.replace(df, "gold_x", column_comments={"total": "net"})
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (statements.append(text), run(self, text, *a, **k))[1])
    lake.replace(df, "gold_x", column_comments={"total": "net"})
    assert not [s for s in statements if s.startswith("DROP")]


def test_replace_keeps_metadata_and_personal_tags(spark, lake):
    from salesmart.operators.governance import personal_columns, tag_personal
    df = tag_personal(spark.createDataFrame([(1, "Ann", "a@b.c")], "customer_id bigint, full_name string, email string"))
    lake.replace(df, "gold_x", comment="mart", properties={CHANGE_TRACKING: "true"},
                 column_comments={"customer_id": "key"})
    assert lake.properties("gold_x")[CHANGE_TRACKING] == "true"
    assert set(personal_columns(lake.read("gold_x"))) == {"full_name", "email"}
    desc = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {lake.qualified('gold_x')}").collect()}
    assert desc["customer_id"] == "key"


def test_silver_load_collapses_repeats_and_drops_ambiguous_keys(spark, lake):
    schema = "store_id bigint, name string, city string, state string, region string, opened_date date"
    raw = spark.createDataFrame([(1, "A", "x", "CA", "West", None), (1, "A", "x", "CA", "West", None),
                                 (2, "B", "y", "NY", "East", None), (2, "B2", "y", "NY", "East", None),
                                 (None, "C", "z", "TX", "South", None), (3, "D", "w", "OR", None, None)], schema)
    result = pipeline.load_silver(lake, raw, silver.STORES)
    assert sorted(r["store_id"] for r in result.table.collect()) == [1, 3]
    assert [r["store_id"] for r in result.ambiguous.collect()] == [2]
    assert result.batch_rows == 2
    rejects = sorted(((r["record_key"] or -1), r["reason"]) for r in silver.rejects(raw, silver.STORES).collect())
    assert rejects == [(-1, "null_key"), (2, "ambiguous_key"), (2, "ambiguous_key")]


def test_silver_rerun_is_idempotent_apart_from_load_time(spark, lake, small_dir):
    from salesmart.sources.bronze import Bronze
    bronze = Bronze(spark, small_dir)
    pipeline.silver_refresh(lake, bronze)
    first = {t: _rows(lake.read(t).drop("_load_ts")) for t in silver.ENTITIES}
    pipeline.silver_refresh(lake, bronze)
    assert {t: _rows(lake.read(t).drop("_load_ts")) for t in silver.ENTITIES} == first


def test_table_changes_turn_old_into_new(spark):
    schema = "customer_id bigint, seg string, score int"
    old = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3), (4, "d", None)], schema)
    new = spark.createDataFrame([(1, "a", 1), (2, "b", 5), (3, None, 3), (5, "e", 5), (4, "d", None)], schema)
    changes = pipeline.table_changes(old, new, "customer_id")
    kinds = sorted((r["customer_id"], r["change_type"]) for r in changes.collect())
    assert kinds == [(2, "update"), (5, "insert")]
    old2 = spark.createDataFrame([(1, "a", 1), (9, "z", 9)], schema)
    changes2 = pipeline.table_changes(old2, new, "customer_id")
    assert _rows(pipeline.apply_table_changes(old2, changes2, "customer_id")) == _rows(new)


@pytest.mark.parametrize("files", [16, 21])
def test_clustered_files_are_skipped_by_either_column(spark, lake, mid_dir, files):
    from salesmart.sources.bronze import Bronze
    pipeline.load_silver(lake, Bronze(spark, mid_dir).orders(), silver.ORDERS)
    before = _rows(lake.read("silver_orders"))
    laid = pipeline.cluster_table(lake, "silver_orders", ["order_date", "customer_id"], "order_id", files)
    assert _rows(laid) == before
    kept = laid.withColumn("f", F.input_file_name()).persist()
    sizes = [r["count"] for r in kept.groupBy("f").count().collect()]
    assert len(sizes) == files and max(sizes) <= 2 * len(before) / files
    for c in ("order_date", "customer_id"):
        ranges = kept.groupBy("f").agg(F.min(c).alias("lo"), F.max(c).alias("hi"))
        values = kept.select(F.col(c).alias("v")).where("v IS NOT NULL").distinct()
        holding = values.join(ranges, F.col("v").between(F.col("lo"), F.col("hi"))).count() / values.count()
        assert holding <= files / 2
    kept.unpersist()


def test_a_new_column_does_not_drop_the_table(spark, lake, monkeypatch):
    lake.replace(spark.createDataFrame([(1, 2.0)], "id bigint, total double"), "gold_x")
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (statements.append(text), run(self, text, *a, **k))[1])
    grown = lake.replace(spark.createDataFrame([("a", 3, 4.0)], "grade string, id bigint, total double"), "gold_x")
    assert [r.asDict() for r in grown.collect()] == [{"id": 3, "total": 4.0, "grade": "a"}]
    assert not [s for s in statements if s.startswith("DROP")]


def test_write_bronze_parses_dates_and_replaces_schema(spark, lake):
    import datetime as dt
    df = spark.createDataFrame([(1, "2024-02-29"), (2, "2024-13-01"), (3, None)], "id bigint, d string")
    out = lake.write_bronze(df, "bronze_x", ["d"])
    assert dict(out.dtypes)["d"] == "date"
    assert sorted((r["id"], r["d"]) for r in out.collect()) == [(1, dt.date(2024, 2, 29)), (2, None), (3, None)]
    again = lake.write_bronze(spark.createDataFrame([(9,)], "other bigint"), "bronze_x")
    assert again.columns == ["other"]


def test_dedup_latest_and_clean_entity(spark):
    import datetime as dt
    schema = "id bigint, ts timestamp, email string"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    df = spark.createDataFrame([(1, t1, "a@x"), (1, t2, "b@x"), (2, t1, "c@x"), (2, t2, "bad"), (None, t2, "z@x"),
                                (3, None, "d@x"), (3, t1, "e@x")], schema)
    latest = {r["id"]: r["email"] for r in silver.dedup_latest(df, "id", ("ts",)).collect()}
    assert latest == {1: "b@x", 2: "bad", 3: "e@x"}
    cleaned = silver.clean_entity(df, "id", ("ts",), ("ts",), (F.col("email").contains("@"),))
    assert sorted((r["id"], r["email"]) for r in cleaned.collect()) == [(1, "b@x"), (3, "e@x")]
    assert cleaned.columns[-2:] == ["_load_ts", "_source"]


def test_only_repeated_keys_are_aggregated(spark, capsys):
    lines = [(k, k % 7, 1, 1, 2.5, 0.0) for k in range(1000)]
    repeats = [(5, 5, 1, 1, 2.5, 0.0), (6, 6, 1, 2, 2.5, 0.0), (None, 1, 1, 1, 2.5, 0.0)]
    rows, ambiguous = silver.silver_batch(spark.createDataFrame(lines + repeats, schemas.ORDER_ITEMS), silver.ORDER_ITEMS)
    assert [r[0] for r in ambiguous.collect()] == [6]
    assert sorted(r[0] for r in rows.select("order_item_id").collect()) == [k for k in range(1000) if k != 6]
    once = rows.where("order_item_id = 5").collect()
    assert len(once) == 1 and once[0]["line_total"] == 2.5
    capsys.readouterr()
    rows.explain()
    assert "LeftAnti" in capsys.readouterr().out


def test_stored_orders_and_lines_are_joined_where_they_lie(spark, lake, small_dir, capsys):
    from salesmart.sources.bronze import Bronze
    bronze = Bronze(spark, small_dir)
    for entity in (silver.ORDERS, silver.ORDER_ITEMS):
        pipeline.load_silver(lake, bronze.table(entity.bronze_table), entity)
    joined = lake.read("silver_order_items").hint("merge").join(lake.read("silver_orders"), "order_id")
    capsys.readouterr()
    joined.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert joined.count() > 0


def test_a_divided_table_is_repointed_and_can_be_laid_out_otherwise(spark, lake, monkeypatch):
    first = spark.createDataFrame([(k, k % 3) for k in range(20)] + [(None, 7)], "id long, n long")
    assert _rows(lake.replace_divided(first.where("id IS NOT NULL"), "stock", "id")) == _rows(first.where("id IS NOT NULL"))
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (statements.append(text), run(self, text, *a, **k))[1])
    assert lake.replace_divided(first, "stock", "id").exceptAll(first).isEmpty() and lake.read("stock").count() == 21
    assert f"DROP TABLE IF EXISTS {lake.qualified('stock')}" not in statements
    assert lake.list_tables() == ["stock"]
    assert lake.replace(first.where("id < 5"), "stock", ["n"]).count() == 5 and lake.division("stock") is None


def test_columns_made_from_others_are_not_moved_when_lines_are_first_stored(spark, lake, monkeypatch):
    lines = spark.createDataFrame([(k, k % 7, k % 3, 2, 2.5, 0.1) for k in range(30)], schemas.ORDER_ITEMS)
    moved, repartition = [], type(lines).repartition
    monkeypatch.setattr(type(lines), "repartition", lambda self, *a: (moved.append(self.columns), repartition(self, *a))[1])
    first = pipeline.load_silver(lake, lines, silver.ORDER_ITEMS).table
    assert moved[-1] == schemas.ORDER_ITEMS.fieldNames()
    stored = _rows(first.drop("_load_ts"))
    assert stored == [(k, k % 7, k % 3, 2, 2.5, 0.1, 4.5, "bronze") for k in range(30)]
    again = pipeline.load_silver(lake, lines, silver.ORDER_ITEMS).table  # now merged into the stored table
    assert again.schema == first.schema and _rows(again.drop("_load_ts")) == stored
