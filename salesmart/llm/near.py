"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.graph import components
from salesmart.llm.scratch import stored
from salesmart.llm.texts import find_words, lists, map_texts, mix, sorted_groups, text_chunks

#: Most members of a candidate group that are compared in one go; larger groups are compared tile by tile.
TILE = 2048


def banding(threshold: float, recall: float) -> tuple[int, int]:
    """Bands and rows so that pairs at the threshold are found with at least this recall.

    Takes the fewest rows for which a pair of half that similarity is a
    candidate in at most a third of all cases.
    """
    for rows in range(1, 65):
        bands = ceil(log(1 - recall) / log(1 - threshold ** rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= 1 / 3:
            return bands, rows
    raise ValueError("no banding for this threshold and recall")


def _ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of each text, their bounds, and a hash of each whole text.

    A text of fewer words, but not none, has one n-gram: all its words.
    """
    words = find_words(data, offsets)
    at, hashes = words.ngrams(n)
    whole = np.zeros(len(offsets) - 1, np.uint64)
    counts = words.counts
    order = words.hashes * (2 * (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)) + 1).astype(np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        whole[full] = mix(np.add.reduceat(mix(order), words.first[full]) + counts[full].astype(np.uint64))
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        where = np.searchsorted(at, words.first[short])
        hashes, at = np.insert(hashes, where, whole[short]), np.insert(at, where, words.first[short])
    return hashes, np.searchsorted(at, words.first), whole


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Columns key, name, whole (a hash of all words) and bands: one hash per band, empty for texts without words."""
    def make():
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

        def sign(data, offsets):
            hashes, bounds, whole = _ngrams(data, offsets, n)
            full = np.flatnonzero(np.diff(bounds))
            keys = np.empty((len(full), bands), np.uint64)
            if len(full):
                for band in range(bands):
                    mixed = np.full(len(full), band + 1, np.uint64)
                    for factor in factors[band * rows:(band + 1) * rows]:
                        mixed = mix(mixed + np.minimum.reduceat(hashes * factor, bounds[full]))
                    keys[:, band] = mixed
            counts = np.zeros(len(whole), np.int64)
            counts[full] = bands
            return [pa.array(whole.view(np.int64)), lists(keys.ravel().view(np.int64), counts)]
        return sign

    return map_texts(docs, "text", make, "whole long, bands array<long>", ["key", "name"], limit=1 << 21)


def _candidates(representatives: DataFrame) -> DataFrame:
    """Rows (hub, tile pair, key, copies, hubs): each text once per group of texts it may resemble.

    A band's bucket is named by its smallest key, its hub. Texts that share
    most buckets then meet under one hub instead of once in every band.
    """
    banded = representatives.select("key", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    hubs = (banded.join(shared, "bucket").groupBy("key")
            .agg(F.collect_list(F.struct("band", "hub")).alias("hubs")))  # one entry per band at most
    members = stored(representatives.select("key", "copies").join(hubs, "key"))
    named = F.transform("hubs", lambda h: F.struct(h["band"], F.xxhash64(h["hub"]))).cast("array<struct<band: int, id: long>>")
    placed = members.select("key", "copies", named.alias("hubs"), F.explode(F.array_distinct("hubs.hub")).alias("hub"))
    tiles = placed.groupBy("hub").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")
    return (placed.join(tiles, "hub").withColumn("tile", tile)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("key", "copies", "hubs", F.xxhash64("hub").alias("hub"), "tile",
                    F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))


def _overlaps(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sizes of the intersections of n sets, given as (element, owner) without repeats."""
    _, element, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[element] > 1
    column = np.cumsum(count > 1)[element[shared]] - 1
    owner, result = owner[shared], np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner, width = column[order], owner[order], max(256, (8 << 20) // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        result += part @ part.T
    return result


def _verify(group: dict, n: int, threshold: float) -> Iterator[tuple]:
    """Compare all texts of one group; yields (key, linked documents, smallest key it hangs on)."""
    keys = group["key"]
    hashes, owner, sizes = [], [], np.zeros(len(keys), np.int64)
    texts = pa.array(group["text"], pa.large_string())
    for low, high, data, offsets in text_chunks(texts):
        found, bounds, _ = _ngrams(data, offsets, n)
        for d in range(high - low):
            own = np.unique(found[bounds[d]:bounds[d + 1]])
            hashes.append(own)
            owner.append(np.full(len(own), low + d))
            sizes[low + d] = len(own)
    common = _overlaps(np.concatenate(hashes), np.concatenate(owner), len(keys))
    alike = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    # a pair that meets in several groups is counted in the one with the smallest hub
    bands = 1 + max(h["band"] for hubs in group["hubs"] for h in hubs)
    hubs = np.full((len(keys), bands), np.iinfo(np.int64).max)
    for i, own in enumerate(group["hubs"]):
        for h in own:
            hubs[i, h["band"]] = h["id"]
    copies, tile = np.array(group["copies"]), np.array(group["tile"])
    links = np.zeros(len(keys), np.int64)
    for i in range(len(keys)):
        j = np.flatnonzero(alike[i])
        if len(j):
            first = np.where(hubs[j] == hubs[i], hubs[j], np.iinfo(np.int64).max).min(axis=1)
            counted = (first == group["hub"][0]) & ((tile[j] != tile[i]) | (group["low"][0] == group["high"][0]))
            links[i] = copies[j[counted]].sum()
    left = np.array([True] * len(keys))
    for i in sorted(range(len(keys)), key=keys.__getitem__):
        if left[i]:
            inside = new = np.arange(len(keys)) == i
            while new.any():
                new = alike[new].any(axis=0) & ~inside
                inside = inside | new
            left &= ~inside
            if inside.sum() > 1:
                yield from ((keys[j], int(links[j]), keys[i]) for j in np.flatnonzero(inside))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8,
                    recall: float = 0.999, row: str | None = None) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns a row for each input row: the key, class_id (the smallest key
    among all documents it is linked to, directly or over others), n_links
    (documents it is directly similar to, copies included) and class_number,
    which differs between any two classes.

    Texts with the same words are one text with a number of copies, so copies
    never meet in pairs. Different texts are compared where a band of their
    MinHash signatures agrees, always on their full n-gram sets. A large group
    is compared in tiles of bounded size over many tasks.

    Words are runs of letters and digits in lower case. A text of fewer than n
    words is one n-gram; null texts and texts without words are linked to
    nothing. Keys may be null or repeated: each row counts as a document, and
    class_id is null where no document of a class has a key. Rows are numbered
    and written once for this, unless the column ``row`` already numbers them.
    An empty table gives no rows.
    """
    bands, rows = banding(threshold, recall)
    source = docs.select((F.col(f"`{row}`") if row else F.monotonically_increasing_id()).alias("key"),
                         F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("name"))
    source = source if row else stored(source)
    signed = stored(signatures(source, n, bands, rows).withColumn("check", F.xxhash64("bands")))
    texts = signed.where(F.size("bands") > 0)
    representatives = stored(texts.groupBy("whole", "check").agg(
        F.min("key").alias("key"), F.min("name").alias("name"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")))
    candidates = _candidates(representatives)
    groups = ["hub", "low", "high"]
    dealt = (source.join(candidates.hint("merge"), "key").repartition(*groups).sortWithinPartitions(*groups)
             .select("key", "text", "copies", "hubs", "tile", *groups))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = None
        for group in sorted_groups(batches, groups):
            key_type = group.schema.field("key").type
            if found := list(_verify(group.to_pydict(), n, threshold)):
                names, links, roots = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(names, key_type), pa.array(links, pa.int64()), pa.array(roots, key_type)],
                                                 ["key", "links", "root"])

    found = stored(dealt.mapInArrow(run, f"key {kind}, links long, root {kind}"))
    classes = components(found.select("key", "root"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    labelled = stored(representatives.drop("bands").join(links, "key", "left")
                      .join(classes, F.col("key") == F.col("node"), "left")
                      .select("whole", "check", "copies", "links", "name", F.coalesce("component", "key").alias("class_number")))
    named = labelled.groupBy("class_number").agg(F.min("name").alias("class_id"))
    return (texts.select("name", "whole", "check").join(labelled.drop("name").join(named, "class_number"), ["whole", "check"])
            .select(F.col("name").alias(key), "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "class_number")
            .union(signed.where(F.size("bands") == 0).select("name", "name", F.lit(0).cast("long"), "key")))
