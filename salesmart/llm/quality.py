"""Quality classifier: what a document says about itself, weighed with its site.

A small logistic model gives each document a probability of being acceptable.
Hierarchical empirical Bayes adds what is known about the place it comes from:
the mean of a path is drawn to that of its host, and a host's to the global
mean, the more so the fewer documents it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored
from salesmart.llm.texts import find_words, lists, map_texts

#: Labelled documents the model is fitted on, at most; all are used where there are fewer.
TRAINING_ROWS = 20_000
#: Words the model may weigh, the most telling ones first.
MARKERS = 2_000

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 0x41) & (_BYTES <= 0x5A), "digit": (_BYTES >= 0x30) & (_BYTES <= 0x39),
    "space": np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), "stop": np.isin(_BYTES, [0x2C, 0x2E]),
}
_CLASSES["mark"] = (_BYTES < 0x80) & ~_CLASSES["upper"] & ~_CLASSES["digit"] & ~_CLASSES["space"] & ~_CLASSES["stop"] & ~(
    (_BYTES >= 0x61) & (_BYTES <= 0x7A))


@dataclass
class Model:
    """Weights of single words (by hash, sorted) and of the features made of them."""

    markers: np.ndarray
    marker_weights: np.ndarray
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]


def features(data: np.ndarray, offsets: np.ndarray, markers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row for each text: the summed weights of its marker words, and its shape."""
    words = find_words(data, offsets)
    n_texts, n_words = len(offsets) - 1, np.maximum(words.counts, 1)
    size = np.maximum(np.diff(offsets), 1)
    shape = []
    for members in _CLASSES.values():
        sums = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        shape.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    told = np.zeros(n_texts)
    if len(markers):
        place = np.minimum(np.searchsorted(markers, words.hashes), len(markers) - 1)
        at = np.flatnonzero(markers[place] == words.hashes)
        once = np.unique(words.owners()[at].astype(np.int64) * len(markers) + place[at])
        told = np.bincount(once // len(markers), weights[once % len(markers)], n_texts)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])])
    return np.column_stack([told, *shape, distinct / n_words ** 0.8, np.log1p(words.counts), size / n_words])


def _markers(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words that are far more frequent among the texts of one label, with their log odds for good."""
    def make():
        def distinct(data, offsets):
            words = find_words(data, offsets)
            own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            return [lists(np.concatenate(own).view(np.int64), np.array([len(x) for x in own]))]
        return distinct

    totals = {r["good"]: r["count"] for r in sample.groupBy("good").count().collect()}
    good, bad = totals.get(True, 0), totals.get(False, 0)
    counted = (map_texts(sample, "text", make, "words array<long>", ["good"]).select("good", F.explode("words").alias("word"))
               .groupBy("word").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    weight = F.log((F.col("good") + 0.5) / (good + 1)) - F.log((F.col("bad") + 0.5) / (bad + 1))
    told = (counted.where("good + bad >= 8").withColumn("weight", weight).where("abs(weight) > 1.5")
            .orderBy(F.desc(F.abs("weight") * F.sqrt(F.col("good") + F.col("bad"))), "word").limit(MARKERS).select("word", "weight").collect())
    words = np.array([r["word"] for r in told], np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([r["weight"] for r in told], float)[order]


def _regression(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method; intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "good") -> Model | None:
    """Fit the document model on up to ``TRAINING_ROWS`` labelled documents.

    Equal texts count once, marker words are learned on one half and weighed on
    the other. Returns None where the labels do not show both kinds. A key
    labelled in two ways is taken as bad; null keys and labels are left out.
    """
    picked = (labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{good}`").alias("good")).dropna().groupBy("key").agg(F.min("good").alias("good"))
              .orderBy(F.xxhash64("key"), "key").limit(TRAINING_ROWS))
    sample = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).join(F.broadcast(picked), "key")
    halved = stored(sample.groupBy(F.xxhash64("text").alias("print")).agg(F.min("good").alias("good"), F.any_value("text").alias("text"))
                    .withColumn("half", F.pmod("print", F.lit(2))))
    markers, marker_weights = _markers(halved.where("half = 0"))

    def make():
        return lambda data, offsets: [pa.array(list(features(data, offsets, markers, marker_weights)), pa.list_(pa.float64()))]

    rows = map_texts(halved.where("half = 1"), "text", make, "x array<double>", ["good"]).collect()
    y = np.array([r["good"] for r in rows], float)
    if not len(y) or y.min() == y.max():
        return None
    x = np.array([r["x"] for r in rows])
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    model = Model(markers, marker_weights, np.zeros(x.shape[1] + 1), center, scale)
    model.weights = _regression(np.clip((x - center) / scale, -8, 8), y)
    return model


def _evidence(docs: DataFrame, text: str, model: Model | None, carry: list[str] | None) -> DataFrame:
    def make():
        def judge(data, offsets):
            if model is None:
                return [pa.array(np.zeros(len(offsets) - 1))]
            return [pa.array(model.log_odds(features(data, offsets, model.markers, model.marker_weights)))]
        return judge

    return map_texts(docs, text, make, "evidence double", carry, limit=1 << 20)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _site_shifts(evidence: DataFrame, levels: list[str]) -> DataFrame:
    """By how much each site moves the log odds of its documents.

    Sums per site at the finest level give those of all coarser ones. The
    strength of the pull to the level above follows from how far the sites of
    a level differ (method of moments for a beta distribution).
    """
    p = _chance(F.col("evidence"))
    sums = stored(evidence.groupBy(*levels).agg(F.sum(p).alias("good"), F.count("*").alias("n")))
    whole = sums.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = min(max((whole["good"] or 0) / max(whole["n"] or 1, 1), 1e-4), 1 - 1e-4)
    result, parent = sums, F.lit(overall)
    for depth in range(1, len(levels) + 1):
        names = levels[:depth]
        level = sums.groupBy(*names).agg(F.sum("good").alias("site good"), F.sum("n").alias("site n"))
        share = F.col("site good") / F.col("site n")
        spread = level.where("`site n` > 1").agg(F.sum("site n").alias("n"), F.count("*").alias("sites"),
                           F.sum(F.col("site n") * (share - overall) ** 2).alias("s")).first()
        chance = overall * (1 - overall)
        between = ((spread["s"] or 0) - (spread["sites"] or 0) * chance) / max(spread["n"] or 1, 1)
        strength = min(max(chance / between - 1, 1.0), 1e4) if between > 0 else 1e4
        level = level.select(*[F.col(f"`{c}`").alias(f"site {c}") for c in names], "site good", "site n")
        same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`site {c}`")) for c in names]
        mean = (F.col("site good") + strength * parent) / (F.col("site n") + strength)
        result = result.join(level, same).withColumn(f"mean {depth}", mean).drop(*level.columns)
        parent = F.col(f"mean {depth}")
    shift = F.log(parent / (1 - parent)) - F.lit(float(np.log(overall / (1 - overall))))
    return stored(result.select(*[F.col(f"`{c}`").alias(f"site {c}") for c in levels], shift.alias("site shift")))


def judge_quality(docs: DataFrame, labels: DataFrame, levels: list[str], key: str = "doc_id", text: str = "text",
                  good: str = "good", least: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """Add quality, the probability that a document is acceptable, and kept.

    ``labels`` has a boolean column ``good`` for some keys. ``levels`` names
    the columns that say where a document comes from, host first, then path;
    nulls there are a site of their own. ``carry`` names the columns to
    return, all by default; columns named quality and kept are replaced.
    kept holds where quality is at least ``least``.

    Null texts are judged as empty ones. Where the labels do not show both
    good and bad documents nothing can be learned: all have quality 0.5 and
    are kept. Texts are read twice and never shuffled; the per-site table is
    small, or else joined by a shuffle that can split a large site.
    """
    model = fit(docs, labels, key, text, good)
    shifts = _site_shifts(_evidence(docs, text, model, levels), levels)
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`site {c}`")) for c in levels]
    names = [c for c in (carry or docs.columns) if c.lower() not in ("quality", "kept")]
    judged = _evidence(docs, text, model, list(dict.fromkeys([*names, *levels]))).join(shifts, same, "left")
    quality = _chance(F.col("evidence") + F.coalesce("site shift", F.lit(0.0)))
    return judged.withColumn("quality", quality).select(*[f"`{c}`" for c in names], "quality", (F.col("quality") >= least).alias("kept"))
