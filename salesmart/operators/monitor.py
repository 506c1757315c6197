"""Monitoring of the RFM mart: a column profile and segment-mix drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, NumericType, StringType

from salesmart.functions.ranking import exact_quantiles

PROFILE_COLUMNS = ("column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value",
                   "mean", "stddev", "q1", "median", "q3")


def _plain_number(x: Column) -> Column:
    """Decimal text without exponent or trailing fractional zeros."""
    text = x.cast(DecimalType(38, 10)).cast("string")
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: counts, NULLs, distinct values, range as text and,
    for numeric columns, mean, sample standard deviation and exact
    interpolated quartiles.

    The table is unfolded into (column, value) rows so that every statistic
    is a grouped aggregate over one long table; distinct counts and
    quartiles then scale with the rows instead of with one wide aggregate.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            num, txt = F.col(f.name).cast(DecimalType(38, 10)), F.lit(None).cast("string")
        elif isinstance(f.dataType, DateType):
            num, txt = F.lit(None).cast(DecimalType(38, 10)), F.date_format(f.name, "yyyy-MM-dd")
        elif isinstance(f.dataType, StringType):
            num, txt = F.lit(None).cast(DecimalType(38, 10)), F.col(f.name)
        else:
            num, txt = F.lit(None).cast(DecimalType(38, 10)), F.col(f.name).cast("string")
        fields.append(F.struct(F.lit(f.name).alias("column_name"), num.alias("num"), txt.alias("txt")))
    long = df.select(F.inline(F.array(*fields)))
    present = F.col("num").isNotNull() | F.col("txt").isNotNull()

    per_value = long.groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("_c"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("_c").alias("row_count"),
        F.sum(F.when(~present, F.col("_c")).otherwise(0)).alias("null_count"),
        F.count_if(present).alias("distinct_count"),
        F.min("num").alias("_nmin"), F.max("num").alias("_nmax"),
        F.min("txt").alias("_tmin"), F.max("txt").alias("_tmax"))
    moments = long.where(F.col("num").isNotNull()).groupBy("column_name").agg(
        F.avg(F.col("num").cast("double")).alias("mean"),
        F.stddev_samp(F.col("num").cast("double")).alias("stddev"))
    quart = exact_quantiles(long.where(F.col("num").isNotNull()).select("column_name", "num"), "num",
                            [0.25, 0.5, 0.75], groups=["column_name"], names=["q1", "median", "q3"]).drop("n")
    out = (stats.join(moments, "column_name", "left").join(quart, "column_name", "left")
                .select("column_name", F.col("row_count").cast("long"), F.col("null_count").cast("long"),
                        F.col("distinct_count").cast("long"),
                        F.coalesce(_plain_number(F.col("_nmin")), F.col("_tmin")).alias("min_value"),
                        F.coalesce(_plain_number(F.col("_nmax")), F.col("_tmax")).alias("max_value"),
                        "mean", "stddev", "q1", "median", "q3"))
    is_numeric = F.col("column_name").isin(*numeric) if numeric else F.lit(False)
    for c in ("mean", "stddev", "q1", "median", "q3"):
        out = out.withColumn(c, F.when(is_numeric, F.col(c)))
    return out


def _figures(df: DataFrame, item: str, metrics: Sequence[str]) -> DataFrame:
    """One row per item and metric, rounded to six places."""
    named = [F.struct(F.lit(m).alias("metric"), F.round(F.col(m).cast("double"), 6).alias("value")) for m in metrics]
    return df.select(F.col(item).alias("item"), F.inline(F.array(*named)))


def profile_figures(df: DataFrame) -> DataFrame:
    """The column profile as figures; columns that aren't numeric have only counts."""
    profile, counts = profile_table(df), ("row_count", "null_count", "distinct_count")
    numeric = F.col("column_name").isin([f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])
    return _figures(profile.where(numeric), "column_name", PROFILE_COLUMNS[1:]).unionByName(_figures(profile.where(~numeric), "column_name", counts))


def drift_figures(baseline: DataFrame, current: DataFrame, col: str = "rfm_segment") -> DataFrame:
    """The segment drift as figures; an alert is 1."""
    return _figures(segment_drift(baseline, current, col), col, ("base_share", "cur_share", "share_change", "chi_square", "js_distance", "alert"))


def segment_drift(baseline: DataFrame, current: DataFrame, col: str = "rfm_segment",
                  threshold: float = 0.1) -> DataFrame:
    """Shift in the share of each segment between two snapshots.

    Per segment: both shares and their change. Repeated on every row: the
    chi-square statistic of the current counts against the baseline shares
    (segments absent from the baseline left out), the Jensen-Shannon
    distance (base-2) between the two share vectors, and whether it exceeds
    ``threshold``.
    """
    base = baseline.groupBy(col).agg(F.count(F.lit(1)).alias("_bc"))
    cur = current.groupBy(col).agg(F.count(F.lit(1)).alias("_cc"))
    base_total = baseline.select(F.count(F.lit(1)).cast("double")).scalar()
    cur_total = current.select(F.count(F.lit(1)).cast("double")).scalar()
    joined = base.join(cur, base[col].eqNullSafe(cur[col]), "full_outer").select(
        F.coalesce(base[col], cur[col]).alias(col),
        F.coalesce(F.col("_bc"), F.lit(0)).alias("_bc"), F.coalesce(F.col("_cc"), F.lit(0)).alias("_cc"))
    shares = joined.select(
        col, "_cc",
        F.coalesce(F.try_divide(F.col("_bc").cast("double"), base_total), F.lit(0.0)).alias("base_share"),
        F.coalesce(F.try_divide(F.col("_cc").cast("double"), cur_total), F.lit(0.0)).alias("cur_share"))
    p, q = F.col("base_share"), F.col("cur_share")
    m = (p + q) / 2

    def kl_term(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    expected = p * cur_total
    terms = shares.select(
        F.when(p > 0, F.pow(F.col("_cc") - expected, 2) / expected).otherwise(F.lit(0.0)).alias("_chi"),
        (0.5 * kl_term(p) + 0.5 * kl_term(q)).alias("_js"))
    chi = terms.select(F.sum("_chi")).scalar()
    js = F.sqrt(F.greatest(terms.select(F.sum("_js")).scalar(), F.lit(0.0)))
    return shares.select(col, "base_share", "cur_share", (q - p).alias("share_change"),
                         chi.alias("chi_square"), js.alias("js_distance"), (js > threshold).alias("alert"))


def segment_migration(old: DataFrame, new: DataFrame, col: str = "rfm_segment",
                      new_label: str = "New Buyer", gone_label: str = "Gone") -> DataFrame:
    """Customers moving from one segment to another between two snapshots."""
    o = old.select("customer_id", F.col(col).alias("_from"), F.lit(True).alias("_in_old"))
    n = new.select("customer_id", F.col(col).alias("_to"), F.lit(True).alias("_in_new"))
    pairs = o.join(n, "customer_id", "full_outer").select(
        F.when(F.col("_in_old").isNull(), F.lit(new_label)).otherwise(F.col("_from")).alias("from_segment"),
        F.when(F.col("_in_new").isNull(), F.lit(gone_label)).otherwise(F.col("_to")).alias("to_segment"))
    moves = pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    per_from = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moves.select("from_segment", "to_segment", "customers",
                        (F.col("customers") / per_from * 100).alias("share_pct"))
