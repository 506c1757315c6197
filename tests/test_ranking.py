"""Distributed ranks, tiles and quantiles against single-task references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.functions.ranking import exact_quantiles, ranked, tile, with_tiles


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 23, 59, 120])
@pytest.mark.parametrize("parts", [1, 3, 8])
def test_tiles_equal_ntile(spark, n, parts):
    rows = [(i, (i * 7) % 5) for i in range(n)]   # many ties in the value
    df = spark.createDataFrame(rows, "id long, v int")
    rk = ranked(df, [F.col("v").desc(), F.col("id").asc()], num_partitions=parts)
    got = {r["id"]: r["t"] for r in rk.select("id", tile(F.col("_rank"), F.col("_group_rows"), 5).alias("t"))
           .collect()}
    want = {r["id"]: r["t"] for r in df.select(
        "id", F.ntile(5).over(Window.orderBy(F.col("v").desc(), F.col("id").asc())).alias("t")).collect()}
    assert got == want


@pytest.mark.parametrize("rows", [
    [],
    [(None, 1, 0.5)],
    [(i, 0, 1.0) for i in range(3)],
    [(i * 3 - 50, (i * i) % 4, None if i % 9 == 0 else (i * 7919 % 101) / 100) for i in range(103)] + [(None, 2, 0.5)],
    [(i, 1 if i % 3 else i, 10.0 ** (i % 17)) for i in range(20_000)],
    [((-1) ** i * ((1 << 62) + i), 7, 1e15 + i % 2) for i in range(50)],
])
def test_tiles_by_counting_equal_ntile(spark, rows):
    df = spark.createDataFrame(rows, "id long, many long, amount double")
    got = with_tiles(df, {"a": -F.col("many"), "b": F.col("amount")}, "id", 5)
    assert got.columns == ["id", "many", "amount", "a", "b"]

    def ntile(order):
        return F.ntile(5).over(Window.orderBy(order, F.col("id").asc_nulls_first()))

    want = df.select("*", ntile((-F.col("many")).asc_nulls_first()).alias("a"), ntile(F.col("amount").asc_nulls_first()).alias("b"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_group_ranks_with_a_dominant_group(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, x long")
    rk = ranked(df, [F.col("x").desc()], groups=["g"], num_partitions=6)
    got = sorted((r["g"] or "", r["x"], r["_rank"], r["_group_rows"]) for r in rk.collect())
    w = Window.partitionBy("g").orderBy(F.col("x").desc())
    want = sorted((r["g"] or "", r["x"], r["r"], r["n"]) for r in df.select(
        "g", "x", F.row_number().over(w).alias("r"), F.count("*").over(Window.partitionBy("g")).alias("n")).collect())
    assert got == want


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(7)
    values = {"a": rng.normal(size=101).round(3), "b": rng.integers(0, 5, size=8).astype(float),
              "c": np.array([4.2]), "d": np.array([3.0] * 400 + [1.0, 9.0] * 150)}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["q1"], r["q2"], r["q3"])
           for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["q1", "q2", "q3"]).collect()}
    for g, vs in values.items():
        n, *qs = got[g]
        assert n == len(vs)
        assert qs == pytest.approx(list(np.quantile(vs, [0.25, 0.5, 0.75], method="linear")))
