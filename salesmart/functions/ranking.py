"""Exact global ranks, tiles and quantiles without a single-partition window.

``Window.orderBy(x)`` with no partition moves every row to one task. Here
the rows are range-partitioned on the sort key instead, numbered inside each
partition, and shifted by the row counts of the partitions before them. The
range-partitioned frame is checkpointed first, so that the counting pass and
the numbering pass see the same partition boundaries (range bounds are
sampled, and a recomputation could draw different ones).

Ranking *within groups* works the same way with the group columns leading
the sort key, so one hot group spreads over many partitions instead of
landing in one task.

Tiles need no ranks: :func:`with_tiles` finds the last row of each tile by
counting, and compares every row with these few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root, default_partitions, run_concurrently

# Offsets tables up to this many rows are broadcast to the ranking join.
# The table has at most one row per (group, partition) pair, so its size is
# bounded by the group count plus the partition count.
OFFSETS_BROADCAST_ROWS = 2_000_000

# Equal steps that a range of values is counted in while the last row of a tile is looked for.
STEPS = 4096

_LOCAL_BITS = (1 << 33) - 1   # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranked(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (),
           num_partitions: int | None = None, rank_col: str = "_rank",
           size_col: str = "_group_rows") -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` within ``groups`` and the group size.

    ``order`` must make the order total (end it with a unique key) for the
    ranks to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or default_partitions(spark)
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_col(c) for c in order]
    staged = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("__rk_pid", F.spark_partition_id())
                .withColumn("__rk_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
                .checkpoint(eager=True))

    if not groups:
        return _rank_ungrouped(staged, rank_col, size_col)
    gkeys = [f"__rk_g{i}" for i in range(len(groups))]
    counts = (staged.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, gkeys)], "__rk_pid")
                    .agg(F.count(F.lit(1)).alias("__rk_cnt"), F.min("__rk_pos").alias("__rk_first")))
    by_group = Window.partitionBy(*gkeys)
    offsets = counts.select(
        *gkeys, "__rk_pid", "__rk_first",
        F.coalesce(F.sum("__rk_cnt").over(by_group.orderBy("__rk_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__rk_before"),
        F.sum("__rk_cnt").over(by_group).alias(size_col))
    if offsets.count() <= OFFSETS_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    cond = F.col("__rk_pid") == F.col("__rk_opid")
    for g, k in zip(groups, gkeys):
        cond = cond & staged[g].eqNullSafe(F.col(k))
    joined = staged.join(offsets.withColumnRenamed("__rk_pid", "__rk_opid"), cond)
    return (joined.withColumn(rank_col, (F.col("__rk_before") + F.col("__rk_pos") - F.col("__rk_first") + 1))
                  .drop("__rk_pid", "__rk_opid", "__rk_pos", "__rk_first", "__rk_before", *gkeys))


def _rank_ungrouped(staged: DataFrame, rank_col: str, size_col: str) -> DataFrame:
    """Global ranks from the row count of each range partition.

    Only one number per partition reaches the driver; the offsets go back
    as a literal array indexed by partition id, so no join is needed.
    """
    counts = {r[0]: r[1] for r in staged.groupBy("__rk_pid").count().collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    before = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("__rk_pid") + 1)
    return (staged.withColumn(rank_col, before + F.col("__rk_pos") + 1)
                  .withColumn(size_col, F.lit(total).cast("long"))
                  .drop("__rk_pid", "__rk_pos"))


def tile(rank: Column, rows: Column, tiles: int) -> Column:
    """NTILE(tiles) from a 1-based rank over ``rows`` rows.

    The first ``rows mod tiles`` tiles hold one row more than the others.
    """
    q = F.floor(rows / tiles).cast("long")
    r = (rows % tiles).cast("long")
    big = r * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = r + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def _minus(column: Column, low: float, high: float) -> Column:
    """``column`` less ``low``, as a double; exact unless the range is wider than a double's digits."""
    if isinstance(low, int) and high - low >= 1 << 53:
        return column.cast("double") - F.lit(float(low))
    return (column - F.lit(low)).cast("double")


def _less_than(number: float) -> float:
    return number - 1 if isinstance(number, int) else number - max(1.0, abs(number))


def _last_of_tiles(df: DataFrame, tiles: int) -> list[tuple]:
    """The last ``(value, tie)`` of every tile but the last filled one, in ascending order.

    Each pass counts the rows of the ranges still in question in ``STEPS``
    steps, by value or, where one value is left, by tie, and keeps the step
    that holds the row. The driver gets at most ``STEPS`` + 1 counts a tile.
    """
    value, tie = F.col("value"), F.col("tie")
    bounds = [f(c).alias(f"{name}_{c}") for c in ("value", "tie") for name, f in (("low", F.min), ("high", F.max))]
    rows, *whole = df.agg(F.count(F.lit(1)), *bounds).first()
    sizes = [rows // tiles + (k < rows % tiles) for k in range(tiles)]
    wanted = {sum(sizes[:k]) for k in range(1, tiles)} - {0, rows}
    searched, found = [(rank, tuple(whole)) for rank in wanted], []
    while searched:
        ranges = sorted({r for _, r in searched})
        step = F.lit(None)
        for i, (low, high, first, last) in enumerate(ranges):
            column, start, end = (value, low, high) if low < high else (tie, first, last)
            inside = value.between(low, high) if low < high else (value == low) & tie.between(first, last)
            at = F.floor(_minus(column, start, end) / F.lit(float(max(end - start, 1e-300))) * STEPS) if start < end else F.lit(0)
            here = F.struct(F.lit(i).alias("range"), at.cast("int").alias("step"))
            step = F.when(inside, here) if i == 0 else step.when(inside, here)
        counts = (df.select(step.alias("step"), "value", "tie").where(F.col("step").isNotNull())
                  .groupBy("step").agg(F.count(F.lit(1)).alias("rows"), *bounds).orderBy("step").collect())
        still = []
        for rank, span in searched:
            for (i, _), n, *held in counts:
                if ranges[i] != span:
                    continue
                if rank <= n:
                    break
                rank -= n
            low, high, first, last = held
            if low == high and first == last:
                found.append((low, first))
            else:
                still.append((rank, tuple(held)))
        searched = still
    return sorted(found)


def with_tiles(df: DataFrame, orders: dict[str, Column], tie: str, tiles: int) -> DataFrame:
    """Add NTILE(``tiles``) columns, each by a number ascending and then by ``tie``, nulls first.

    ``orders`` maps each new column to its number, and ``tie`` is a column of
    whole numbers that tells rows apart. Nothing is sorted: the rows are
    stored once and counted in a few passes, and a row's tile follows from the
    last rows of the tiles. With fewer rows than tiles, the last ones stay empty.
    """
    checkpoint_root(df.sparkSession)
    stored = df.select("*", *[c.alias(f"_{name}_value") for name, c in orders.items()]).checkpoint(eager=True)
    columns = [tie, *[f"_{name}_value" for name in orders]]
    least = stored.agg(*[F.min(f"`{c}`").alias(c) for c in columns]).first()
    key = {c: F.coalesce(F.col(f"`{c}`"), F.lit(_less_than(least[c] or 0))) for c in columns}
    cuts = run_concurrently({name: (lambda name=name: _last_of_tiles(
        stored.select(key[f"_{name}_value"].alias("value"), key[tie].alias("tie")), tiles)) for name in orders})

    def tile_of(name: str) -> Column:
        value, passed = key[f"_{name}_value"], F.lit(1)
        for last, last_tie in cuts[name]:
            passed += ((value > last) | ((value == last) & (key[tie] > last_tie))).cast("int")
        return passed.alias(name)

    return stored.select(*[f"`{c}`" for c in df.columns if c not in orders], *map(tile_of, orders))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position p * (n - 1) per group.

    NULL values are ignored. Returns one row per group with ``names``
    columns (default ``q<p>``) and ``n``, the number of values. Equal values
    are counted first and the counts summed up in value order, so a value
    that most rows share is one row here.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    names = list(names or [f"q{p}" for p in probs])
    keys = [f"_g{i}" for i in range(len(groups))]
    counted = (df.where(F.col(value).isNotNull())
                 .groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)], F.col(value).cast("double").alias("_v"))
                 .agg(F.count(F.lit(1)).alias("_c")))
    staged = (counted.repartitionByRange(default_partitions(spark), *[F.col(k).asc_nulls_first() for k in keys], "_v")
                     .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    by_group = Window.partitionBy(*keys)
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged.groupBy(*keys, "_part").agg(F.sum("_c").alias("_rows")).select(
        *[F.col(k).alias(f"{k}_of") for k in keys], F.col("_part").alias("_part_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(by_group).alias("_n"))
    same = F.col("_part") == F.col("_part_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_of"))
    last = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "_part").orderBy("_v"))
    ranks = staged.join(parts, same).withColumn("_last", last)
    aggs = [F.max("_n").alias("n")]
    for p, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(p)
        for end, rank in (("lo", F.floor(pos) + 1), ("hi", F.ceil(pos) + 1)):
            holds = (rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_c"))
            aggs.append(F.max(F.when(holds, F.col("_v"))).alias(f"_{name}_{end}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_f"))
    picked = ranks.groupBy(*keys).agg(*aggs)
    out = [*[F.col(k).alias(g) for g, k in zip(groups, keys)], "n"]
    for name in names:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + (hi - lo) * fr).alias(name))
    return picked.select(*out)
