"""The batch pipeline: silver loads, gold marts, quality gate, publishing,
maintenance and change sets, each persisting through a :class:`Lakehouse`.

Running the pipeline twice on the same bronze leaves every table with the
same rows apart from ``_load_ts``: silver upserts replace matched keys whole
and gold marts are rebuilt in full.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import governance, quality, silver
from salesmart.plans.layers import Layers
from salesmart.session import run_concurrently
from salesmart.sources.bronze import Bronze
from salesmart.sources.lakehouse import CHANGE_TRACKING, Lakehouse

SILVER_CLUSTERING = {
    "silver_customers": ("customer_id",),
    "silver_products": ("product_id", "category"),
    "silver_stores": ("store_id", "region"),
    "silver_orders": ("order_date", "customer_id"),
    "silver_order_items": ("order_id", "product_id"),
}
# Large tables are divided by the key that they are joined by, so that they are moved once, when they are written.
SILVER_DIVISION = {"silver_customers": "customer_id", "silver_orders": "order_id", "silver_order_items": "order_id"}
REJECTS_TABLE = "silver_rejects"
GATE_REPORT_TABLE = "quality_gate_report"

GOLD_COMMENTS = {
    "gold_revenue_by_category_month": (
        "Orders, units and net revenue per product category and calendar month, completed orders only.",
        {"num_orders": "Distinct completed orders with a line in the category and month",
         "units_sold": "Sum of line quantities",
         "gross_revenue": "Sum of line totals, net of discounts, rounded to cents",
         "avg_order_value": "Revenue per distinct order, rounded to cents"}),
    "gold_store_kpis": (
        "Orders, distinct customers, revenue and basket size per store, completed orders only.",
        {"total_orders": "Distinct completed orders", "unique_customers": "Distinct non-NULL buyers",
         "total_revenue": "Sum of line totals, rounded to cents",
         "avg_basket_size": "Revenue per order, rounded to cents"}),
    "gold_product_performance": (
        "Sales, revenue, profit and mean discount per product, completed orders only.",
        {"margin_pct": "List margin of the product in percent",
         "gross_profit": "Revenue less cost times units, rounded to cents",
         "avg_discount_pct": "Mean line discount in percent, each line weighted equally"}),
    "gold_customer_rfm": (
        "Recency, frequency and monetary quintile scores and named segment per known customer.",
        {"full_name": "Personal data", "email": "Personal data",
         "recency_days": "Days from the last completed order to the reference date",
         "rfm_segment": "Named segment, first matching rule wins"}),
}


@dataclass
class SilverResult:
    table: DataFrame
    batch_rows: int
    ambiguous: DataFrame


def ambiguous_table(entity: silver.Entity) -> str:
    return f"{entity.silver_table}_ambiguous_keys"


def load_silver(lake: Lakehouse, bronze: DataFrame, entity: silver.Entity,
                load_ts: _dt.datetime | None = None) -> SilverResult:
    """Validate one bronze batch and upsert it into its silver table.

    Creates the table on first use; matched keys are replaced whole, others
    kept, nothing deleted. Keys with differing valid rows are written to a
    quarantine table of their own.
    """
    def derive(rows: DataFrame) -> DataFrame:
        rows = silver.with_audit(silver.add_derived(rows, entity), "bronze", load_ts)
        return governance.tag_personal(rows) if entity is silver.CUSTOMERS else rows

    batch, ambiguous = silver.collapse_repeats(silver.valid_rows(bronze, entity), entity.key)
    batch_rows = lake.upsert(batch, entity.silver_table, entity.key, SILVER_CLUSTERING[entity.silver_table], unique=True,
                             divide_by=SILVER_DIVISION.get(entity.silver_table), derive=derive)
    return SilverResult(lake.read(entity.silver_table), batch_rows, lake.replace(ambiguous, ambiguous_table(entity)))


def replace_silver(lake: Lakehouse, df: DataFrame, name: str) -> DataFrame:
    """Replace a silver table, laid out as the loads lay it out."""
    if name in SILVER_DIVISION:
        return lake.replace_divided(df, name, SILVER_DIVISION[name], SILVER_CLUSTERING[name])
    return lake.replace(df, name, SILVER_CLUSTERING[name])


def silver_refresh(lake: Lakehouse, bronze: Bronze, load_ts: _dt.datetime | None = None) -> DataFrame:
    """All five silver loads in one run, the reject quarantine, and the
    batch pass rate of each entity (written as ``silver_pass_rates``)."""
    load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)
    entities = list(silver.ENTITIES.values())
    results = run_concurrently({e.silver_table: (lambda e=e: load_silver(lake, bronze.table(e.bronze_table), e, load_ts))
                                for e in entities})
    rejects = [silver.rejects(bronze.table(e.bronze_table), e, results[e.silver_table].ambiguous) for e in entities]
    rejected = lake.replace(quality.union_all(rejects), REJECTS_TABLE)
    rows = [bronze.table(e.bronze_table).agg(F.count(F.lit(1)).alias("bronze_rows"))
            .select(F.lit(e.silver_table).alias("entity"), "bronze_rows") for e in entities]
    return lake.replace(silver.pass_rates(quality.union_all(rows), rejected), "silver_pass_rates")


def silver_layers(lake: Lakehouse) -> Layers:
    """Gold plans over the silver tables stored in ``lake``."""
    return Layers.from_silver(
        lake.spark, orders=lake.read("silver_orders"), order_items=lake.read("silver_order_items"),
        products=lake.read("silver_products"), stores=lake.read("silver_stores"),
        customers=lake.read("silver_customers"))


def write_mart(lake: Lakehouse, name: str, df: DataFrame) -> DataFrame:
    comment, cols = GOLD_COMMENTS[name]
    if name == "gold_customer_rfm":
        df = governance.tag_personal(df)
    return lake.replace(df, name, schemas.GOLD_CLUSTERING[name], comment=comment,
                        properties={CHANGE_TRACKING: "true", "quality": "gold"},
                        column_comments={c: t for c, t in cols.items() if c in df.columns})


@contextmanager
def kept(lines: DataFrame) -> Iterator[DataFrame]:
    """Completed lines, computed once and kept (memory, spilling to disk) while marts are built from them.

    They stay divided by order, as the join has left them, so that sums per
    order need no further shuffle.
    """
    lines = lines.select("order_id", "customer_id", "store_id", "order_date", "product_id", "quantity", "discount",
                         "line_total").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines.count()
        yield lines
    finally:
        lines.unpersist()


def gold_marts(lake: Lakehouse, layers: Layers | None = None) -> DataFrame:
    """Rebuild the four marts in full; one row per mart with its row count.

    Orders are joined to their lines once, for all marts.
    """
    layers = layers or silver_layers(lake)
    with kept(layers.enriched) as lines:
        layers = Layers.from_silver(lake.spark, orders=layers.orders, products=layers.products, stores=layers.stores,
                                    customers=layers.customers, enriched=lines)
        marts = {"gold_revenue_by_category_month": layers.revenue_by_category_month,
                 "gold_store_kpis": layers.store_kpis,
                 "gold_product_performance": layers.product_performance,
                 "gold_customer_rfm": layers.customer_rfm}
        written = run_concurrently({name: (lambda name=name, df=df: write_mart(lake, name, df).count())
                                    for name, df in marts.items()})
    counts = [(name, written[name]) for name in marts]
    return lake.spark.createDataFrame(counts, "table_name string, row_count bigint")


def change_tracking_enabled(lake: Lakehouse, name: str) -> bool:
    return lake.exists(name) and lake.properties(name).get(CHANGE_TRACKING) == "true"


def quality_report(lake: Lakehouse, bronze: Bronze) -> DataFrame:
    """Every silver and gold check over the stored tables, as one report."""
    lay = silver_layers(lake)
    m1, m2 = lake.read("gold_revenue_by_category_month"), lake.read("gold_store_kpis")
    m3, m5 = lake.read("gold_product_performance"), lake.read("gold_customer_rfm")
    return quality.gate_rows(
        quality.silver_checks(bronze.customers(), lay.customers, lay.products, lay.orders),
        quality.line_total_check(lay.order_items),
        quality.price_band_check(lay.order_items, lay.products),
        quality.gold_checks(m1, m3, m5, change_tracking_enabled(lake, "gold_store_kpis")),
        quality.revenue_reconciliation(m2, lay.enriched),
        quality.rfm_coverage(lay.orders, m5))


def run_quality_gate(lake: Lakehouse, bronze: Bronze, raise_on_failure: bool = True) -> tuple[DataFrame, bool]:
    """Run all checks, write the report, then decide. Raises
    :class:`QualityGateFailed` after writing when asked to and any check failed."""
    report = lake.replace(quality_report(lake, bronze), GATE_REPORT_TABLE)
    passed = quality.gate_verdict(report)
    if raise_on_failure and not passed:
        raise quality.QualityGateFailed(f"quality gate failed; see {lake.qualified(GATE_REPORT_TABLE)}")
    return report, passed


def publishable_tables(lake: Lakehouse) -> list[str]:
    return lake.list_tables("gold_", exclude_suffixes=schemas.METRIC_TABLE_SUFFIXES)


def publish_gold(lake: Lakehouse, target: Lakehouse, gate_passed: bool, mask: bool = True,
                 fail_after_staging: bool = False) -> DataFrame:
    """Copy every gold mart to the serving namespace.

    All tables are first written as new versions (staging); only then is
    each served table repointed to its new version, one table at a time,
    which a reader sees as a switch from the old version to the new. A
    failure before the swaps leaves every served table unchanged. Personal
    columns are masked unless ``mask`` is False.
    """
    if not gate_passed:
        raise quality.QualityGateFailed("publishing refused: the quality gate did not pass")
    staged = {}
    for name in publishable_tables(lake):
        df = lake.read(name)
        if mask:
            df = governance.mask_personal(df, viewer_groups=())
        staged[name] = target.write_version(df, name)
    if fail_after_staging:
        raise RuntimeError("stopped after staging")
    rows = []
    for name, path in staged.items():
        target.point(name, path)
        rows.append((name, target.read(name).count()))
    return target.spark.createDataFrame(rows, "table_name string, row_count bigint")


def maintain_tables(lake: Lakehouse, prefix: str = "gold_") -> DataFrame:
    """Rewrite every ``prefix`` table laid out by its clustering columns and
    refresh table and column statistics; contents do not change."""
    rows = []
    for name in lake.list_tables(prefix):
        before = lake.read(name)
        n_before = before.count()
        cols = schemas.GOLD_CLUSTERING.get(name, (before.columns[0],))
        props = lake.properties(name)
        path = lake.write_version(before, name, cols)
        lake.point(name, path, properties=props)
        lake.analyze(name)
        rows.append((name, n_before, lake.read(name).count()))
    return lake.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def curve_position(df: DataFrame, cols: Sequence[str], bits: int = 6) -> Column:
    """Where a row lies on a Z-order curve through the ranks of ``cols``.

    Each column is cut at 2 ** bits - 1 approximate quantiles, so busy days and
    large customers take as much room as they have rows. A row's place in each
    column, bit by bit in turn, gives its position. Nulls come first.
    """
    cuts = 2 ** bits
    bounds = df.agg(*[F.percentile_approx(c, [k / cuts for k in range(1, cuts)], 10 * cuts).alias(c) for c in cols]).first()
    places = [F.coalesce(sum((F.col(c) > F.lit(v)).cast("int") for v in bounds[c] or []), F.lit(0)) for c in cols]
    position = F.lit(0)
    for bit in reversed(range(bits)):
        for place in places:
            position = position * 2 + F.shiftright(place, bit).bitwiseAND(F.lit(1))
    return position


def cluster_table(lake: Lakehouse, name: str, cols: Sequence[str], key: str, files: int = 32) -> DataFrame:
    """Rewrite a table in ``files`` files of about equal size, so that a filter on any one of ``cols`` skips most of them.

    Rows at one position of the curve are divided by ``key``, so a value that
    very many rows share spans several files.
    """
    df = lake.read(name)
    places = df.withColumn("_place", curve_position(df, cols))
    laid = places.repartitionByRange(files, "_place", key).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in cols]).drop("_place")
    path = lake.new_version(name)
    laid.write.parquet(path)
    lake.point(name, path, properties=lake.properties(name))
    return lake.read(name)


def table_changes(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Insert, update and delete rows turning ``old`` into ``new``.

    A key in both differs if any column differs (NULL equals NULL). Inserts
    and updates carry the new row, deletes the old one; unchanged keys are
    absent. Keys are unique and not NULL.
    """
    cols = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*cols).alias("_o"))
    n = new.select(*keys, F.struct(*cols).alias("_n"))
    joined = o.join(n, list(keys), "full_outer")
    kind = (F.when(F.col("_o").isNull(), F.lit("insert"))
             .when(F.col("_n").isNull(), F.lit("delete"))
             .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("update")))
    changed = joined.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
    row = F.when(F.col("change_type") == "delete", F.col("_o")).otherwise(F.col("_n"))
    return changed.select(*keys, "change_type", row.alias("_r")).select(*keys, "change_type", "_r.*")


def apply_table_changes(old: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`table_changes` rows to ``old``."""
    kept = old.join(changes.select(*keys), list(keys), "left_anti").select(*old.columns)
    upserts = changes.where(F.col("change_type") != "delete").select(*old.columns)
    return kept.unionByName(upserts)


def sync_gold(lake: Lakehouse, served: Lakehouse) -> DataFrame:
    """Bring the served copy of each mart up to date by its changed rows.

    Personal columns are masked before the comparison, so a change that the
    mask hides is none. The change set is written first (``<mart>_changes``)
    and the copy is rebuilt from it, so both hold the same rows. A mart not
    served yet is copied whole. One row per mart with its counts.
    """
    def sync(name: str) -> tuple[str, int, int, int, int]:
        keys, fresh = schemas.GOLD_KEYS[name], governance.mask_personal(lake.read(name))
        if not served.exists(name):
            served.replace(fresh.where(F.lit(False)), name)
        copy = served.read(name)
        changes = served.replace(table_changes(copy, fresh, *keys), f"{name}_changes")
        n = {r["change_type"]: r["count"] for r in changes.groupBy("change_type").count().collect()}
        inserted, updated, deleted = (n.get(kind, 0) for kind in ("insert", "update", "delete"))
        unchanged = copy.count() - updated - deleted
        if n:
            served.replace(apply_table_changes(copy, changes, *keys), name)
        return name, inserted, updated, deleted, unchanged

    done = run_concurrently({name: (lambda name=name: sync(name)) for name in schemas.GOLD_KEYS})
    return lake.spark.createDataFrame(
        [done[name] for name in schemas.GOLD_KEYS],
        "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint")


def end_to_end_run(spark: SparkSession, bronze: Bronze, lake: Lakehouse, target: Lakehouse | None = None,
                   fail_on_gate: bool = False, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Silver, gold, gate, then publishing only after a passed gate.

    Returns one row per silver and gold table written with its row count and
    the gate's verdict. With ``fail_on_gate`` a failed gate raises after the
    report is written; either way nothing is published after a failure.
    """
    silver_refresh(lake, bronze, load_ts)
    gold_marts(lake)
    _, passed = run_quality_gate(lake, bronze, raise_on_failure=False)
    names = [e.silver_table for e in silver.ENTITIES.values()] + list(schemas.GOLD_CLUSTERING)
    counts = run_concurrently({n: (lambda n=n: lake.read(n).count()) for n in names})
    rows = [(n, counts[n], passed) for n in names]
    summary = spark.createDataFrame(rows, "table_name string, row_count bigint, gate_passed boolean")
    if not passed and fail_on_gate:
        raise quality.QualityGateFailed("quality gate failed; nothing was published")
    if passed and target is not None:
        publish_gold(lake, target, gate_passed=True)
    return summary
