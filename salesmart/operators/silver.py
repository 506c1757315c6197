"""Validation of raw rows and the silver loads built on it.

Each entity has an ordered list of rules. A rule is a test the row must
pass; a NULL in a tested field fails it, so a rule never lets a NULL
through. The first failing rule names the reject reason.

Loading an entity into silver then:

1. keeps the rows that pass every rule,
2. counts rows identical in all columns once,
3. leaves out a key that still has two or more differing rows (ambiguous),
4. adds derived columns and the audit columns ``_load_ts`` and ``_source``.

Steps 2 and 3 first count the rows of each key. Only the rows of repeated keys
are then aggregated (least and greatest row of a key), all others pass without
being moved. Both steps combine map-side, so a key repeated many times costs no
more than its partial aggregates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from salesmart import schemas
from salesmart.functions import money
from salesmart.session import checkpoint_root, default_partitions

# Up to so many repeated keys are broadcast to tell their rows from the others.
BROADCAST_KEYS = 4_000_000

VALID_STATUSES = ("completed", "returned", "cancelled")


def _number(c: str, test: Column) -> Column:
    """A numeric test that NaN never passes."""
    return test & ~F.isnan(F.col(c))


@dataclass(frozen=True)
class Entity:
    """How one raw table becomes one silver table."""

    silver_table: str
    bronze_table: str
    key: str
    columns: tuple[str, ...]
    rules: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())
    derived: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())

    def reject_reason(self) -> Column:
        """The first failing rule's name, NULL for a valid row."""
        expr = F.when(F.col(self.key).isNull(), F.lit("null_key"))
        for reason, test in self.rules:
            expr = expr.when(~F.coalesce(test(), F.lit(False)), F.lit(reason))
        return expr

    def valid_filter(self) -> Column:
        """The rules as one conjunction for a filter, where NULL drops the
        row; plain comparisons, so the scan can take them as pushed filters."""
        cond = F.col(self.key).isNotNull()
        for _, test in self.rules:
            cond = cond & test()
        return cond

    def is_valid(self) -> Column:
        """True or false for every row (NULL counts as invalid)."""
        return F.coalesce(self.valid_filter(), F.lit(False))


CUSTOMERS = Entity(
    "silver_customers", "bronze_customers", "customer_id", tuple(schemas.CUSTOMERS.fieldNames()),
    rules=(("bad_email", lambda: F.col("email").contains("@")),
           ("bad_age", lambda: F.col("age").between(18, 100))))

PRODUCTS = Entity(
    "silver_products", "bronze_products", "product_id", tuple(schemas.PRODUCTS.fieldNames()),
    rules=(("bad_cost", lambda: _number("cost", F.col("cost") > 0)),
           ("price_not_above_cost", lambda: _number("price", F.col("price") > F.col("cost")))),
    derived=(("margin_pct", lambda: money.to_double(money.ratio(
        money.price("price") - money.price("cost"), money.price("price"), 2, factor=100))),))

STORES = Entity("silver_stores", "bronze_stores", "store_id", tuple(schemas.STORES.fieldNames()))

ORDERS = Entity(
    "silver_orders", "bronze_orders", "order_id", tuple(schemas.ORDERS.fieldNames()),
    rules=(("null_date", lambda: F.col("order_date").isNotNull()),
           ("bad_status", lambda: F.col("status").isin(*VALID_STATUSES))))

ORDER_ITEMS = Entity(
    "silver_order_items", "bronze_order_items", "order_item_id", tuple(schemas.ORDER_ITEMS.fieldNames()),
    rules=(("bad_quantity", lambda: F.col("quantity") > 0),
           ("bad_price", lambda: _number("unit_price", F.col("unit_price") > 0)),
           ("bad_discount", lambda: _number("discount", F.col("discount").between(0, 1)))),
    derived=(("line_total", lambda: money.to_double(money.line_total("unit_price", "quantity", "discount"))),))

ENTITIES = {e.silver_table: e for e in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS)}


def with_audit(df: DataFrame, source: str = "bronze", load_ts: _dt.datetime | None = None) -> DataFrame:
    """Add ``_load_ts`` (one instant for the whole run) and ``_source``."""
    ts = F.lit(load_ts).cast("timestamp") if load_ts is not None else F.current_timestamp()
    return df.withColumn("_load_ts", ts).withColumn("_source", F.lit(source))


def key_versions(rows: DataFrame, key: str, *further: Column) -> DataFrame:
    """Per non-NULL key, its least and greatest row (``_lo``, ``_hi``), and ``further`` aggregates.

    One aggregate that combines map-side; a key is resolved when both are
    equal (all its rows identical) and ambiguous otherwise. Rows of numbers
    and dates only are compared column by column, which Spark aggregates by
    hashing instead of sorting; a column with some NULLs counts as differing.
    """
    others = [c for c in rows.columns if c != key]
    grouped = rows.where(F.col(key).isNotNull()).groupBy(key)
    if all(isinstance(rows.schema[c].dataType, (NumericType, DateType)) for c in others):
        filled = [F.when(F.count(c) == F.count(F.lit(1)), F.max(c)).alias(c) for c in others]
        return grouped.agg(F.struct(*[F.min(c).alias(c) for c in others]).alias("_lo"), F.struct(*filled).alias("_hi"), *further)
    return grouped.agg(F.min(F.struct(*others)).alias("_lo"), F.max(F.struct(*others)).alias("_hi"), *further)


def _same() -> Column:
    return F.col("_lo").eqNullSafe(F.col("_hi"))


def resolved_rows(versions: DataFrame, entity_or_cols) -> DataFrame:
    """One row per key whose rows are all identical, in the original column order."""
    cols = entity_or_cols.columns if isinstance(entity_or_cols, Entity) else entity_or_cols
    key = versions.columns[0]
    return versions.where(_same()).select(key, "_lo.*").select(*cols)


def ambiguous_keys(versions: DataFrame, key: str) -> DataFrame:
    return versions.where(~_same()).select(key)


def resolve_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Collapse identical rows and split keys into resolved and ambiguous.

    Returns (one row per key whose rows are all identical, keys with two or
    more differing rows). NULL keys are dropped.
    """
    versions = key_versions(rows, key)
    return resolved_rows(versions, list(rows.columns)), ambiguous_keys(versions, key)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys that more than one row has.

    Keys are divided before they are counted: a count of keys that hardly
    repeat saves nothing earlier, and would hold all keys of a large file in
    the memory of one task.
    """
    divided = rows.select(key).repartition(default_partitions(rows.sparkSession), key)
    return divided.groupBy(key).count().where("count > 1").select(key)


def collapse_repeats(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """What :func:`resolve_keys` returns, for rows of which most have a key of their own.

    Counting the keys moves nothing but keys, and runs at once; the repeated
    ones are stored. Further columns are moved for their rows only.
    """
    checkpoint_root(rows.sparkSession)
    known = rows.where(F.col(key).isNotNull())
    repeated = repeated_keys(known, key).checkpoint(eager=True)
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    resolved, ambiguous = resolve_keys(known.join(repeated, key, "left_semi").select(*rows.columns), key)
    return known.join(repeated, key, "left_anti").select(*rows.columns).unionByName(resolved), ambiguous


def valid_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    return bronze.select(*entity.columns).where(entity.valid_filter())


def add_derived(df: DataFrame, entity: Entity) -> DataFrame:
    for name, expr in entity.derived:
        df = df.withColumn(name, expr())
    return df


def silver_batch(bronze: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Rows of one bronze batch that enter silver, and the ambiguous keys."""
    resolved, ambiguous = collapse_repeats(valid_rows(bronze, entity), entity.key)
    return add_derived(resolved, entity), ambiguous


def silver_rows(bronze: DataFrame, entity: Entity, load_ts: _dt.datetime | None = None,
                source: str = "bronze") -> DataFrame:
    """The silver table built from an empty start: one row per valid key."""
    rows, _ = silver_batch(bronze, entity)
    return with_audit(rows, source, load_ts)


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert as a plan: matched keys replaced whole, new keys added, none deleted."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def rejects(bronze: DataFrame, entity: Entity, ambiguous: DataFrame | None = None) -> DataFrame:
    """Every bronze row that does not enter silver, with its reason.

    Failing rows give their first failing rule; valid rows of an ambiguous
    key give ``ambiguous_key``. Repeated rows each give a row. The ambiguous
    keys are recomputed unless given.
    """
    scored = bronze.select(*entity.columns).withColumn("_reason", entity.reject_reason())
    if ambiguous is None:
        _, ambiguous = collapse_repeats(scored.where(F.col("_reason").isNull()).drop("_reason"), entity.key)
    marked = scored.join(ambiguous.select(entity.key, F.lit("ambiguous_key").alias("_ambiguous")), entity.key, "left")
    return marked.select(F.lit(entity.silver_table).alias("entity"), F.col(entity.key).alias("record_key"),
                         F.coalesce("_reason", "_ambiguous").alias("reason")).where(F.col("reason").isNotNull())


def pass_rates(bronze_rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per entity: bronze rows, rows passing the rules, and their percentage.

    ``bronze_rows`` holds (entity, bronze_rows) and ``rejected`` the rows of
    :func:`rejects`. Rows of ambiguous keys pass the rules.
    """
    failed = rejected.where(F.col("reason") != "ambiguous_key").groupBy("entity").agg(F.count(F.lit(1)).alias("_failed"))
    passed = F.col("bronze_rows") - F.coalesce(F.col("_failed"), F.lit(0))
    return bronze_rows.join(failed, "entity", "left").select("entity", "bronze_rows", passed.alias("passed")).withColumn(
        "pass_rate", money.to_double(money.ratio(F.col("passed"), F.col("bronze_rows"), 1, factor=100)))


# --- change batches -----------------------------------------------------------

CHANGE_ORDER = ("updated_at", "batch_id")


def top_changes(changes: DataFrame, key: str, order: tuple[str, ...] = CHANGE_ORDER) -> DataFrame:
    """Rows holding the greatest ``order`` of their key (ties all kept).

    The greatest ``order`` per key comes from a map-side-combined aggregate;
    the rows holding it are then matched on (key, order), which spreads a key
    with very many changes over many tasks.
    """
    changes = changes.where(F.col(key).isNotNull())
    top = changes.groupBy(F.col(key).alias("_k")).agg(F.max(F.struct(*order)).alias("_top"))
    cond = F.col(key) == F.col("_k")
    for c in order:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_top.{c}"))
    return changes.join(top, cond).select(*changes.columns)


def latest_changes(changes: DataFrame, key: str, order: tuple[str, ...] = CHANGE_ORDER
                   ) -> tuple[DataFrame, DataFrame]:
    """The change with the greatest ``order`` per key, and keys tied there.

    Identical rows count once; distinct rows sharing the greatest pair make
    the key ambiguous, and it gets no row.
    """
    return resolve_keys(top_changes(changes, key, order), key)


def apply_changes(current: DataFrame, changes: DataFrame, entity: Entity,
                  required: tuple[str, ...] = (), load_ts: _dt.datetime | None = None,
                  source: str = "change_batch") -> tuple[DataFrame, DataFrame]:
    """Apply change batches to a silver table, latest change per key winning.

    Rows with a NULL key or NULL ``required`` field are dropped first. The
    latest change of a key is validated by the entity's rules; an invalid
    or ambiguous latest change leaves the key's current row as it is (it
    does not fall back to an earlier change). Returns (silver afterwards,
    ambiguous keys).
    """
    cols = list(entity.columns)
    kept = changes
    for c in (entity.key, *required):
        kept = kept.where(F.col(c).isNotNull())
    latest, ambiguous = latest_changes(kept.select(*cols, *CHANGE_ORDER), entity.key)
    accepted = add_derived(latest.where(entity.valid_filter()).select(*cols), entity)
    accepted = with_audit(accepted, source, load_ts)
    return merge_by_key(current, accepted, entity.key), ambiguous


def history(first: DataFrame, changes: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Every version of each key with the time it was valid, and the
    ambiguous changes as (key, updated_at).

    ``first`` holds the version each key starts with, valid from NULL. Of a
    key's changes at one instant only those of the greatest batch count; if
    these differ, the instant is skipped. Invalid changes, and changes equal
    to the version before them, give no version. The versions of one key are
    put in order within one task, sorted on disk if need be.
    """
    key, cols = entity.key, list(entity.columns)
    others = [c for c in cols if c != key]
    per_batch = (changes.where(F.col(key).isNotNull()).groupBy(key, "updated_at", "batch_id")
                        .agg(F.min(F.struct(*others)).alias("_lo"), F.max(F.struct(*others)).alias("_hi")))
    top = (per_batch.groupBy(key, "updated_at").agg(F.max(F.struct("batch_id", "_lo", "_hi")).alias("_top"))
                    .select(key, "updated_at", "_top.*"))
    valid = top.where(_same()).select(key, "_lo.*", F.col("updated_at").alias("valid_from")).where(entity.valid_filter())
    rows = first.select(*cols, F.lit(None).cast("timestamp").alias("valid_from")).unionByName(valid)
    by_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    row = F.struct(*others)
    versions = rows.withColumn("_before", F.lag(row).over(by_time)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(row))
    dated = versions.select(*cols, F.row_number().over(by_time).alias("version"), "valid_from",
                            F.lead("valid_from").over(by_time).alias("valid_to"))
    return (dated.select(key, "version", *others, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")),
            top.where(~_same()).select(key, "updated_at"))


def dedup_latest(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """The row with the greatest ``order`` per key (NULL keys dropped).

    One map-side-combined aggregate of the greatest (order, row) struct, so
    a key with very many rows costs only its partial aggregates; rows tied
    on ``order`` are settled by the rest of the row, deterministically.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    top = (df.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.max(F.struct(*order, *rest)).alias("_top")))
    return top.select(key, "_top.*").select(*df.columns)


def clean_entity(df: DataFrame, key: str, required: tuple[str, ...], order: tuple[str, ...],
                 rules: tuple[Column, ...] = (), source: str = "bronze",
                 load_ts: _dt.datetime | None = None) -> DataFrame:
    """Generic cleaning recipe, in this order: drop rows with a NULL key or
    NULL required field, keep the latest row per key, apply the rules, stamp
    the audit columns. An invalid latest row therefore removes its key."""
    kept = df.dropna(subset=[key, *required])
    latest = dedup_latest(kept, key, order)
    for rule in rules:
        latest = latest.where(rule)
    return with_audit(latest, source, load_ts)
