"""Mixing sources to target weights by Efraimidis-Spirakis sampling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.ordering import running_totals
from salesmart.llm.scratch import stored
from salesmart.llm.texts import VISIBLE, map_texts


def count_words(docs: DataFrame, text: str, name: str, carry: list[str]) -> DataFrame:
    """Number of words between white space in each text; none in a null."""
    def make():
        def count(data, offsets):
            inside = VISIBLE[data]
            starts = inside.copy()
            starts[1:] &= ~inside[:-1]
            first = offsets[:-1][offsets[:-1] < len(data)]
            starts[first] = inside[first]
            totals = np.zeros(len(data) + 1, np.int64)
            np.cumsum(starts, out=totals[1:])
            return [pa.array(totals[offsets[1:]] - totals[offsets[:-1]])]
        return count

    return map_texts(docs, text, make, f"`{name}` long", carry)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, epochs: float) -> DataFrame:
    """The words that each source gives (columns source and source_size, with target added).

    Sources take the weights in turn, in the order of their names by code
    point, null last. The budget is a multiple of all sizes. No source gives
    more than ``epochs`` times its size; what it can't give goes to the others
    by weight, until none is above. The driver keeps only a few sums.
    """
    named = sizes.withColumns({"null source": F.isnull("source").cast("int"), "most": F.col("source_size") * F.lit(float(epochs))})
    order = [F.col("null source"), F.col("source")]
    turn = (F.col("turn") % len(weights)).cast("int")
    weighed = stored(running_totals(named, order, name="turn").withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    wanted = budget * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    share = -1.0
    while True:  # words for each unit of weight, rising as sources reach their limit
        full = F.col("most") <= F.col("weight") * share
        given, left = weighed.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (given or 0)) / left if left else share
        if raised <= share:
            break
        share = raised
    return weighed.select("source", "source_size", F.least(F.col("most"), F.col("weight") * share).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, epochs: float = 2, key: str = "doc_id",
                source: str = "source", text: str = "text", quality: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """How many words of each document go into a mix of all sources.

    Targets follow from :func:`source_targets`. A source whose target is its
    size or more gives whole epochs first. For the rest its documents are
    drawn without replacement: each gets an exponential key divided by its
    weight, and in the order of these keys documents are taken until their
    words reach the target; the last one is cut there. ``quality`` holds the
    weights (columns ``key`` and weight); a document that it lacks weighs 1, and
    of several weights the least counts.

    Returns the key, size (in words), source, source_size, target and taken.
    The draw depends only on keys and ``seed``, so runs agree. Nulls: a null text
    has no words, a null source is a source, a null key or weight weighs 1; a weight of
    0 or less is drawn last. Rows that repeat a key count one by one. An empty
    table gives no rows.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), F.col(f"`{text}`").alias("text"))
    sized = stored(count_words(rows, "text", "size", ["key", "source"]))
    weights_of = (quality or docs.limit(0).withColumn("weight", F.lit(1.0))).groupBy(F.col(f"`{key}`").alias("key")).agg(F.min("weight").cast("double").alias("weight"))
    weighed = sized.join(weights_of, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) * 2.0 ** -53
    drawn = F.when(F.col("weight") > 0, -F.ln(chance) / F.col("weight")).otherwise(F.lit(float("inf")))
    placed = running_totals(weighed.withColumn("drawn", drawn), [F.col("drawn"), F.col("key"), F.col("size")], "size", "source")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target") - whole * F.col("source_size")).cast("long") - F.col("before")))
    return (placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), "size", "source", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken")))
