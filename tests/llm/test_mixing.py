"""Mixing of sources: targets by hand, the draw by its laws."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from salesmart.llm.mixing import mix_sources, source_targets

SCHEMA = "doc_id long, source string, text string, size int, key string"


def plain_targets(sizes: dict, weights: tuple, budget: float, epochs: float) -> dict:
    """Give out the budget by weight, cap, and give out what is left again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, fixed = set(names), {}
    while True:
        left = budget * sum(sizes.values()) - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if target[s] > epochs * sizes[s]}
        if not above:
            return fixed | target
        fixed |= {s: epochs * sizes[s] for s in above}
        open_ -= above


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "c": 10, "é": 40, None: 500, "": 3}, {"a": 5}, {"a": 0, "b": 0}, {"a": 0, "b": 7, "B": 1}])
def test_targets_match_repeated_sharing(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2)
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2))


def test_words_taken(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, "word \t two\n\x0bx" * (i % 37), 7, "x") for i in range(600)]
    rows += [(1000, "long", "w " * 100_000, 7, "x"), (None, "a", "one two", 7, "x"), (5, "a", None, 7, "x"), (5, "a", " ", 7, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    quality = spark.createDataFrame([(1, 3.0), (1, 2.0), (2, 0.0), (3, None), (None, 5.0)], "doc_id long, weight double")
    found = mix_sources(docs, quality=quality).collect()
    assert sorted((r["doc_id"] or 0, r["source"] or "", r["size"]) for r in found) == sorted(
        (d or 0, s or "", len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for d, s, t, *_ in rows)
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        if r["target"] >= r["source_size"]:
            assert r["taken"] >= r["size"]
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    assert target == pytest.approx(plain_targets(dict(sizes), (3, 1, 2), 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mix_sources(docs.repartition(7), quality=quality).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "a", "one two", 0, "") for i in range(2000)], SCHEMA)
    quality = docs.where("doc_id % 2 = 1").selectExpr("doc_id", "9 AS weight")
    found = mix_sources(docs, budget=0.25, quality=quality).where("taken > 0").collect()
    assert len(found) == 500 and sum(r["doc_id"] % 2 for r in found) > 400
