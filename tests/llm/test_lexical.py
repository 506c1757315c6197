"""Ranked search against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from salesmart.llm.lexical import rank_documents, shared_sums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_ranking(docs: list[tuple], items: dict, top: int) -> list[tuple]:
    held = [(d, Counter(terms(text))) for d, text in docs]
    n_docs, words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    found = []
    for item, texts in items.items():
        scores = []
        for d, counts in held:
            norm = 75 + 25 * sum(counts.values()) * n_docs // max(1, words)
            score = 0
            for term in terms(" ".join(texts)):
                if counts[term]:
                    holding = sum(1 for _, c in held if term in c)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * norm))
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        found += [(item, rank, d, -score) for rank, (score, _, _, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_ranking_matches_scoring_every_pair(spark, block_bytes):
    rng = random.Random(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "é1", "delta-x", "eta's", "of", "42", "Zürich", *[f"w{i}" for i in range(40)]]
    prose = lambda n: " ".join(rng.choice(vocabulary[:1 + rng.randrange(len(vocabulary))]) for _ in range(n))
    docs = [(i, prose(rng.randrange(60))) for i in range(150)] + [(200 + i, "same w3 text w4") for i in range(9)]
    docs += [(None, "w3 w4"), (300, None), (301, ""), (302, "--- "), (303, prose(30_000)), (5, "w3 w4")]
    asked = [(i, prose(rng.randrange(1, 30))) for i in range(30)] + [(40, "w3 w4 w3"), (40, "w3 w4 w3"), (40, "beta"), (41, None), (42, "!"), (None, "w7")]
    items = defaultdict(set)
    for item, text in asked:
        items[item].add(text or "")
    found = rank_documents(spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, rank int, item string").repartition(5),
                           spark.createDataFrame(asked, "item_id long, text string"), top=6, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
    assert [r["item_id"] for r in rank_documents(docs, items).collect()] == ["a"]


def test_shared_sums_add_up_to_the_queries():
    rng = random.Random(2)
    queries = [[rng.randrange(12) for _ in range(rng.randrange(1, 30))] for _ in range(50)]
    rounds, rest = shared_sums([list(q) for q in queries], 12)
    whole = {t: Counter([t]) for t in range(12)}
    for left, right in (pair for pairs in rounds for pair in pairs):
        whole[len(whole)] = whole[left] + whole[right]
    assert [sum((whole[x] for x in q), Counter()) for q in rest] == [Counter(q) for q in queries]
    assert sum(map(len, rest)) + sum(map(len, rounds)) < 0.6 * sum(map(len, queries))
