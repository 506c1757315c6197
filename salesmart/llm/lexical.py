"""Ranked lexical search for many queries at once.

Queries have terms in common, and a document's score is a sum over terms. So
the term sets that queries share are mined first, and each shared sum is
computed once per document: a shared pair of terms, then pairs of such pairs,
up to the whole queries. The graph of these sums is small and goes to every
task; texts stay where they are.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.llm.texts import ALNUM_BYTES, find_words, text_chunks

#: Sums kept at once while a task works through its documents.
SUMS = 1 << 21


def shared_sums(queries: list[list[int]], n_terms: int) -> tuple[list[list[tuple[int, int]]], list[list[int]]]:
    """Replace what queries have in common by shared sums.

    Takes each query as numbers of terms, repeats included. Returns rounds of
    pairs, where the k-th pair of all is sum n_terms + k and adds up two terms
    or sums of earlier rounds, and the queries as what is left to add up.
    Common terms are put next to each other, then neighbours that stand
    together in several places are joined, the most frequent ones first.
    """
    common = Counter(chain.from_iterable(map(set, queries)))
    queries = [sorted(q, key=lambda t: (-common[t], t)) for q in queries]
    rounds, number = [], n_terms
    while True:
        counts = Counter(chain.from_iterable(zip(q, q[1:]) for q in queries))
        if max(counts.values(), default=0) < 2:
            return rounds, queries
        names: dict[tuple[int, int], int] = {}
        for k, query in enumerate(queries):
            joined, i = [], 0
            while i < len(query):
                n, following = counts[tuple(query[i:i + 2])], counts[tuple(query[i + 1:i + 3])]
                if n > 1 and n >= following:
                    joined.append(names.setdefault((query[i], query[i + 1]), number + len(names)))
                    i += 2
                else:
                    joined.append(query[i])
                    i += 1
            queries[k] = joined
        rounds.append(list(names))
        number += len(names)


class _Terms:
    """The known terms in runs of texts, found by 64-bit hashes of their words."""

    def __init__(self, terms: list[bytes]):
        data = np.frombuffer(b" ".join(terms), np.uint8)
        hashes = find_words(data, np.array([0, len(data)])).hashes
        self.order = np.argsort(hashes)
        self.known = hashes[self.order]

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text, then text, term and number of each pair of a text and a term in it."""
        words = find_words(data, offsets)
        at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        hit = np.flatnonzero(self.known[at] == words.hashes)
        pairs, n = np.unique(words.owners()[hit].astype(np.int64) * len(self.known) + self.order[at[hit]], return_counts=True)
        return words.counts, pairs // len(self.known), pairs % len(self.known), n


def _statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all words, and the documents that hold each term."""
    def count(batches):
        finder, totals, holding = _Terms(terms), np.zeros(2, np.int64), np.zeros(len(terms), np.int64)
        for batch in batches:
            for *_, data, offsets in text_chunks(batch.column(0)):
                lengths, _, found, _ = finder.occurrences(data, offsets)
                totals += [np.count_nonzero(lengths), lengths.sum()]
                holding += np.bincount(found, minlength=len(terms))
        numbers = np.concatenate([totals, holding])
        at = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(numbers[at])], ["at", "n"])

    sums = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[row["at"]] = row["n"]
    return int(sums[0]), int(sums[1]), sums[2:]


class _Scorer:
    """Scores of documents for all queries, over the graph of shared sums."""

    def __init__(self, terms: list[bytes], queries: list[list[int]], docs: int, words: int, holding: np.ndarray):
        self.terms, self.docs, self.words = _Terms(terms), docs, words
        self.weights = np.array([floor(1000 * log((2 * docs + 2) / (2 * n + 1))) for n in holding.tolist()])
        rounds, rest = shared_sums(queries, len(terms))
        self.rounds = [np.array(pairs).T for pairs in rounds]
        self.sums = len(terms) + sum(map(len, rounds))
        self.parts = np.array(list(chain.from_iterable(rest)))
        self.starts = np.cumsum([0, *map(len, rest[:-1])])

    def scores(self, data: np.ndarray, offsets: np.ndarray):
        """Yields the number of the first text and the scores (query, text) for some texts at a time."""
        lengths, texts, terms, n = self.terms.occurrences(data, offsets)
        norm = 75 + 25 * lengths * self.docs // max(1, self.words)
        points = self.weights[terms] * (1_000_000_000 * n // (1000 * n + 12 * norm[texts]))
        step = max(1, SUMS // (self.sums + len(self.parts)))
        for low in range(0, len(lengths), step):
            high = min(low + step, len(lengths))
            sums = np.zeros((self.sums, high - low), np.int64)
            own = slice(*np.searchsorted(texts, [low, high]))
            sums[terms[own], texts[own] - low] = points[own]
            done = len(self.terms.known)
            for left, right in self.rounds:
                sums[done:done + len(left)] = sums[left] + sums[right]
                done += len(left)
            yield low, np.add.reduceat(sums[self.parts], self.starts)


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query, by falling score and then rising key."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("key", "ascending")])
    queries = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(queries)) - np.searchsorted(queries, queries) < top))


def _search(docs: DataFrame, names: pa.Array, queries: list[list[bytes]], top: int, schema: StructType) -> DataFrame:
    """The best documents that each task finds for each query."""
    terms = sorted(set(chain.from_iterable(queries)))
    numbers = {term: k for k, term in enumerate(terms)}
    scorer = _Scorer(terms, [[numbers[t] for t in q] for q in queries], *_statistics(docs, terms))

    def search(batches):
        best, least = None, np.ones(len(queries), np.int64)
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column("text")):
                for low, scores in scorer.scores(data, offsets):
                    query, at = np.nonzero(scores >= least[:, None])
                    if not len(query):
                        continue
                    found = pa.table([pa.array(query), batch.column("key").take(pa.array(first + low + at)), pa.array(scores[query, at])],
                                     ["query", "key", "score"])
                    best = _best(found if best is None else pa.concat_tables([best, found]), top)
                    held = best["query"].to_numpy()
                    last = np.searchsorted(held, np.arange(len(queries)), "right") - 1
                    full = np.bincount(held, minlength=len(queries)) == top
                    least[full] = best["score"].to_numpy()[last[full]]
        if best is not None:
            columns = [names.take(best["query"].combine_chunks()), best["key"], best["score"]]
            yield from pa.table(columns, schema.names).combine_chunks().to_batches()

    return docs.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """The ``top`` documents for each item, ranked by the item's terms they hold.

    Terms are runs of letters and digits in lower case (A-Z only). A document
    scores for each of an item's terms, repeats included: more for a rare
    term, for more occurrences of it, and for a shorter document. Scores are
    whole numbers; equal ones are in the order of the documents' keys, null last.

    Returns the item's key, rank (from 1), the document's key and its score,
    for scores above 0. Null texts have no terms, and items without terms no
    rows. Items that share a key are one item with the terms of all its
    different texts; documents that share one are ranked one by one. An empty
    table gives no rows.

    Items go to the tasks in blocks of about ``block_bytes`` of text, so more
    of them take more passes, not more memory. Terms are told apart by 64-bit
    hashes.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    items = items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").alias("text")).where("text IS NOT NULL").distinct()
    schema = StructType([StructField("item", items.schema["item"].dataType), StructField("key", docs.schema["key"].dataType), StructField("score", LongType())])
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows = part.groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")).toArrow()
        queries = [text.encode().translate(ALNUM_BYTES).split() for text in rows["text"].to_pylist()]
        some = [k for k, terms in enumerate(queries) if terms]
        if some:
            names = rows["item"].combine_chunks().take(pa.array(some))
            found = found.union(_search(docs, names, [queries[k] for k in some], top, schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"))
