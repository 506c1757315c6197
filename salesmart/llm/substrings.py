"""Removal of passages that occur more than once in a corpus.

A passage counts as repeated when a window of consecutive words also starts
anywhere else. To compare only what can be equal, each window is named by its
anchor, the word run inside it with the smallest hash: equal windows have
equal anchors. Consecutive windows with one anchor form a span. Spans under an
anchor that occurs once are settled, and so are equal spans; the remaining
different spans under one anchor go into a compressed full-text index per
shard, which tells which of their windows occur in each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.fmindex import FMIndex, repeated_windows
from salesmart.llm.scratch import stored
from salesmart.llm.texts import VISIBLE, WORD_POWERS, find_words, lists, map_texts, range_hashes, sorted_groups

ANCHOR_WORDS = 10
LONGEST_RUN = 64
#: Words per index, give or take one anchor's spans.
SHARD_WORDS = 1_000_000
#: An anchor with more different spans than this is split over shards, window by window.
CROWDED = 2_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def spans(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Rows (key, anchor, span, start, n): n windows from word ``start`` on share an anchor; span hashes their words.

    A further column, loops, tells whether the anchor stands more than once in the span.
    """
    words_in_anchor = min(ANCHOR_WORDS, window)

    def make():
        def cut(data, offsets):
            words, n_texts = find_words(data, offsets, VISIBLE), len(offsets) - 1
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
            names = ["anchor", "span", "start", "n", "loops"]
            if len(words.hashes) < window:
                return [lists(pa.StructArray.from_arrays([pa.array([], k) for k in kinds], names), np.zeros(n_texts, np.int64))]
            every = np.arange(len(words.hashes) - words_in_anchor + 1)
            runs = range_hashes(words.hashes, every, every + words_in_anchor, WORD_POWERS)
            places = np.arange(window - words_in_anchor + 1)
            least = _least(runs, len(places))
            owner = words.owners()
            at = np.flatnonzero(owner[:len(owner) - window + 1] == owner[window - 1:])
            least, owner = least[at], owner[at]
            new = np.ones(len(at), bool)
            new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            # text that repeats itself keeps one anchor for long; it is cut at a fixed length
            new |= (np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % LONGEST_RUN == 0
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(at)))
            start = at[first]
            span = range_hashes(words.hashes, start, start + n + window - 1, WORD_POWERS)
            begins = (runs[start[:, None] + places] == least[first][:, None]).argmax(axis=1)
            closes = (runs[(start + n - 1)[:, None] + places[::-1]] == least[first][:, None]).argmax(axis=1)
            loops = begins != n - 1 + places[-1] - closes
            columns = [least[first].view(np.int64), span.view(np.int64), (start - words.first[owner[first]]).astype(np.int32), n.astype(np.int32), loops]
            rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], names)
            return [lists(rows, np.bincount(owner[first], minlength=n_texts))]
        return cut

    found = map_texts(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), "text", make,
                      "spans array<struct<anchor: long, span: long, start: int, n: int, loops: boolean>>", ["key"])
    return found.select("key", F.inline("spans"))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _passages(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The words of the wanted spans, as rows (shard, anchor, span, single, first, words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column(0), batch.column(1)):
                words, rows = _words(text.as_py()), []
                for p in places.as_py():
                    own = words[p["start"]:p["start"] + p["n"] + window - 1]
                    if p["crowd"] <= CROWDED:
                        rows.append((None, p["anchor"], p["span"], p["copies"] == 1, 0, b" ".join(own)))
                    else:
                        rows += [(i, p["anchor"], p["span"], p["copies"] == 1, i, b" ".join(own[i:i + window])) for i in range(p["n"])]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())],
                                                 ["piece", "anchor", "span", "single", "first", "words"])

    places = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "span", "start", "n", "copies", "crowd")).alias("places"))
    # rows that are equal in full share a key; one of them is enough
    holders = docs.join(places.hint("merge"), "key").groupBy("key").agg(F.first("text").alias("text"), F.first("places").alias("places"))
    cut = holders.select("text", "places").mapInArrow(
        run, "piece int, anchor long, span long, single boolean, first int, words string")
    return cut.withColumn("shard", F.when(F.col("piece").isNull(), F.col("anchor")).otherwise(F.xxhash64("words"))).drop("piece")


def _search(passages: DataFrame, window: int) -> DataFrame:
    """Index the passages shard by shard; rows (anchor, span, low, high) of repeated windows in single spans."""
    def matches(parts: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(parts).combine_chunks()
        split = pc.ascii_split_whitespace(table["words"].combine_chunks())
        lengths = np.diff(split.offsets.to_numpy()).astype(np.int64)
        codes = split.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        # a separator, 0, follows each passage
        starts = np.cumsum(lengths + 1) - lengths - 1
        symbols = np.insert(codes, np.cumsum(lengths), 0)
        single = np.flatnonzero(table["single"].to_numpy(zero_copy_only=False))
        marks = repeated_windows(FMIndex(symbols, window + 1), starts[single], lengths[single], window)
        edge = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(starts, low, "right") - 1
        first = table["first"].to_numpy()[row] - starts[row]
        return pa.RecordBatch.from_arrays([table["anchor"].take(pa.array(row)).combine_chunks(), table["span"].take(pa.array(row)).combine_chunks(),
                                           pa.array(low + first, pa.int32()), pa.array(high + first, pa.int32())], ["anchor", "span", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for group in sorted_groups(batches, ["shard"]):
            waiting.append(group)
            size += group["words"].nbytes // 6
            if size >= SHARD_WORDS:
                yield matches(waiting)
                waiting, size = [], 0
        if waiting:
            yield matches(waiting)

    return passages.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "anchor long, span long, low int, high int")


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Remove each word covered by a window whose words also start anywhere else.

    Words are separated by white space and compared as they are. A window is
    ``window`` consecutive words of one document; another place in the same
    document counts, and windows are judged on the input. Returns the key, the
    text (kept words joined by one blank), n_words and n_removed.

    Every row stays; a null text is an empty one. Documents shorter than a
    window keep all words. Keys may be null or repeated: rows are told apart by
    a 64-bit hash of key and text, and rows equal in both are copies of each
    other. An empty table gives no rows. Very common passages are counted,
    never gathered.
    """
    source = docs.select(F.xxhash64(f"`{key}`", f"`{text}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("name"))
    every = stored(spans(source, "key", "text", window))
    inside = F.max("loops")
    common = every.groupBy("anchor").agg(((F.count("*") > 1) | inside).alias("open")).where("open").select("anchor")
    shared = stored(every.join(common, "anchor"))
    groups = stored(shared.groupBy("anchor", "span").agg(F.min(F.struct("key", "start", "n")).alias("place"), F.count("*").alias("copies"), inside.alias("loops"))
                    .select("anchor", "span", "place.*", "copies", "loops"))
    crowds = (groups.groupBy("anchor").agg(F.count("*").alias("crowd"), inside.alias("inside"))
              .where("crowd > 1 OR inside").select("anchor", "crowd"))
    found = _search(_passages(source.select("key", "text"), groups.join(crowds, "anchor"), window), window)
    repeated = groups.where("copies > 1").select("anchor", "span", F.lit(0).alias("low"), F.col("n").alias("high")).union(found)
    covered = (shared.join(repeated, ["anchor", "span"])
               .groupBy("key").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + window - 1).alias("high"))).alias("covered")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for whole, ranges in zip(batch.column(1), batch.column(2)):
                words = _words(whole.as_py())
                counts.append(len(words))
                if ranges.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, ranges.values.field("low").to_numpy(), 1)
                    np.add.at(edges, ranges.values.field("high").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                texts.append(b" ".join(words))
                removed.append(counts[-1] - len(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64())], [key, text, "n_words", "n_removed"])

    kind = source.schema["name"].dataType.simpleString()
    return source.join(covered, "key", "left").select("name", "text", "covered").mapInArrow(keep, f"`{key}` {kind}, `{text}` string, n_words long, n_removed long")
