"""The dataset manifest against a plain recursive tree, odd rows included."""

from __future__ import annotations

from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from salesmart.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf int, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests, and each one's siblings level by level."""
    paths, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, above = [], []
        for low in range(0, len(digests), 3):
            run = digests[low:low + 3]
            for k in range(len(run)):
                for leaf in owners[low + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(digest("".join(run)))
            above.append(sum(owners[low:low + 3], []))
        digests, owners = parents, above
    return digests[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    return sorted((leaf, trees[g][0], root, tuple(path + above[i]))
                  for i, g in enumerate(order) for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("height", [0, 2, 6])
def test_paths_and_roots_match_a_plain_tree(spark, height):
    sizes = {"hot": 88, "b": 1, "é": 2, None: 10, "": 4, "B": 28}
    rows = [(i, g, f"text {i}\n", 0, "x") for g, n in sizes.items() for i in range(n)]
    rows += [(None, "hot", None, 0, "x"), (5, "hot", "text 5\n", 0, "x"), (5, "hot", "other", 0, "x"), (7, "b", "x" * 100_000, 0, "x")]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, height=height)
    got = found.withColumn("again", manifest.folded("leaf", "path")).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in got) == plain_manifest(rows)
    assert all(r["again"] == r["root"] for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "x", 0, "x")], SCHEMA)
    row = manifest.build_manifest(one, COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == plain_leaf((1, "a", "x")) and row["path"] == []
    assert manifest.build_manifest(one.limit(0), COLUMNS).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"line\n{i}", 0, "x") for i in range(12)], SCHEMA)
    forged = manifest.row_digest(["doc_id", "source", F.replace("text", F.lit("\n"))])
    found = manifest.build_manifest(docs.withColumn("forged", forged), COLUMNS, carry=["forged"])
    assert found.where(manifest.folded("forged", "path") == F.col("root")).count() == 0
