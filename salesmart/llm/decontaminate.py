"""Benchmark decontamination by a prefix-filtered join of word windows.

A benchmark item is cut into windows of consecutive words. A text that holds
a window holds all its shingles, so it is enough to look for one necessary
shingle per window, and the one that is rarest in the corpus gives the fewest
candidates. Its place in the window fixes where the window would have to
start (the positional bound) and whether it fits into the text (the length
bound); what is left is compared word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import ALNUM_BYTES, WORD_POWERS, Words, find_words, lists, map_texts, range_hashes, text_chunks

SHINGLE = 3
CANDIDATES = 1 << 20  # places compared at once in a task
_FOLDED = np.frombuffer(ALNUM_BYTES, np.uint8)


class _Lookup:
    """Finds which of many 64-bit hashes are among a few known ones."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.known >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and each one's index in ``known``."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        if not len(at) or not len(self.known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        hit = self.known[place] == hashes[at]
        return at[hit], place[hit]


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, laid end to end."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    return words.ngrams(size) if size > 1 else (np.arange(len(words.starts)), words.hashes)


class Windows:
    """The distinct windows of some items, as arrays over the items' words.

    Items of fewer words than a window are one window. Windows too short for
    a shingle use single words instead.
    """

    def __init__(self, items: pa.Table, length: int):
        items = items.sort_by("item")
        keys = items["item"].combine_chunks().dictionary_encode()
        self.keys = keys.dictionary
        data, offsets = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        for _, _, data, offsets in text_chunks(items["text"].combine_chunks(), limit=1 << 62):
            pass  # a single run
        self.words = words = find_words(data, offsets)
        sizes = words.counts
        many = np.where(sizes > 0, np.maximum(sizes - length, 0) + 1, 0)
        at, size = _runs(words.first[:-1], many), np.repeat(np.minimum(sizes, length), many)
        self.item = np.repeat(keys.indices.to_numpy(), many)
        # equal windows have the same hash and the same first word
        hashes = range_hashes(words.hashes, at, at + size, WORD_POWERS)
        order = np.lexsort((self.item, words.hashes[at], hashes))
        ids = np.stack([hashes, words.hashes[at]])[:, order]
        first = np.flatnonzero(np.append(True, (ids[:, 1:] != ids[:, :-1]).any(axis=0))[:len(order)])
        self.item, self.items_from = self.item[order], np.append(first, len(order))
        self.at, self.size, self.hashes = at[order][first], size[order][first], ids[0][first]
        self.shingle = np.where(self.size < SHINGLE, 1, SHINGLE)

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the shingle that starts at each of the items' words."""
        at = np.arange(max(0, len(self.words.starts) - size + 1))
        return range_hashes(self.words.hashes, at, at + size, WORD_POWERS) if size > 1 else self.words.hashes

    def choose_rarest(self, frequency: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Set each window's rarest shingle (``rarest``, a hash) and its place in the window."""
        self.place, self.rarest = np.zeros(len(self.at), np.int64), np.zeros(len(self.at), np.uint64)
        for size, (known, counts) in frequency.items():
            chosen, hashes = np.flatnonzero(self.shingle == size), self.shingles(size)
            often = np.append(counts, 0)[np.where(np.isin(hashes, known), np.searchsorted(known, hashes), len(known))]
            least = np.full(len(chosen), np.iinfo(np.int64).max)
            for i in range(int(self.size[chosen].max()) - size + 1):
                fits = np.flatnonzero(self.size[chosen] >= i + size)
                better = fits[often[self.at[chosen[fits]] + i] < least[fits]]
                least[better] = often[self.at[chosen[better]] + i]
                self.place[chosen[better]] = i
            self.rarest[chosen] = hashes[self.at[chosen] + self.place[chosen]]


def _frequencies(docs: DataFrame, text: str, windows: Windows) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """How often each of the windows' shingles occurs in all the texts: (hashes, counts) by shingle size."""
    lookups = {}
    for size in np.unique(windows.shingle).tolist():
        chosen = windows.shingle == size
        places = np.unique(_runs(windows.at[chosen], windows.size[chosen] - size + 1))
        lookups[size] = _Lookup(windows.shingles(size)[places])

    def make():
        def count(data, offsets):
            words, sizes, hashes, counts = find_words(data, offsets), [], [], []
            for size, lookup in lookups.items():
                n = np.bincount(lookup.find(_hashes(words, size)[1])[1], minlength=len(lookup.known))
                sizes.append(np.full((n > 0).sum(), size, np.int32))
                hashes.append(lookup.known[n > 0].view(np.int64))
                counts.append(n[n > 0])
            # one list for the whole run of texts, on its first row
            rows = np.zeros(len(offsets) - 1, np.int64)
            rows[0] = sum(map(len, sizes))
            found = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (sizes, hashes, counts)], ["size", "hash", "n"])
            return [lists(found, rows)]
        return count

    found = map_texts(docs, text, make, "found array<struct<size: int, hash: long, n: long>>", carry=[])
    totals = found.select(F.inline("found")).groupBy("size", "hash").agg(F.sum("n").alias("n")).toArrow()
    sizes, hashes, counts = (totals[c].to_numpy() for c in ("size", "hash", "n"))
    result = {}
    for size in lookups:
        known, n = hashes[sizes == size].view(np.uint64), counts[sizes == size]
        order = np.argsort(known)
        result[size] = known[order], n[order]
    return result


def _same_words(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether words i of a and j of b are spelt alike, but for case."""
    sizes = a.ends[i] - a.starts[i]
    same = sizes == b.ends[j] - b.starts[j]
    pair = np.repeat(np.flatnonzero(same), sizes[same])
    left, right = _runs(a.starts[i][same], sizes[same]), _runs(b.starts[j][same], sizes[same])
    same[pair[_FOLDED[a.data[left]] != _FOLDED[b.data[right]]]] = False
    return same


def _marker(windows: Windows):
    """The function that finds the windows in a run of texts, by their rarest shingles."""
    def make():
        index = []
        for size in np.unique(windows.shingle).tolist():
            chosen = np.flatnonzero(windows.shingle == size)
            chosen = chosen[np.argsort(windows.rarest[chosen], kind="stable")]
            lookup = _Lookup(windows.rarest[chosen])
            start, end = (np.searchsorted(windows.rarest[chosen], lookup.known, side) for side in ("left", "right"))
            index.append((size, lookup, chosen, start, end - start))

        def confirmed(words: Words, at: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Which windows w start at the words that their shingles at ``at`` call for."""
            text = np.searchsorted(words.first, at, "right") - 1
            low, size = at - windows.place[w], windows.size[w]
            fits = (low >= words.first[text]) & (low + size <= words.first[text + 1])
            low, size, w = low[fits], size[fits], w[fits]
            same = range_hashes(words.hashes, low, low + size, WORD_POWERS) == windows.hashes[w]
            low, size, w = low[same], size[same], w[same]
            if len(w):
                alike = _same_words(words, _runs(low, size), windows.words, _runs(windows.at[w], size))
                same = np.logical_and.reduceat(alike, np.cumsum(size) - size)
                low, w = low[same], w[same]
            return low, w

        def mark(data: np.ndarray, offsets: np.ndarray):
            words = find_words(data, offsets)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for size, lookup, chosen, start, many in index:
                place, hashes = _hashes(words, size)
                at, which = lookup.find(hashes)
                upto = np.cumsum(many[which])
                cuts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, CANDIDATES))).tolist()
                for a, b in zip(cuts, [*cuts[1:], len(at)]):
                    n = many[which[a:b]]
                    found.append(confirmed(words, np.repeat(place[at[a:b]], n), chosen[_runs(start[which[a:b]], n)]))
            low, w = map(np.concatenate, zip(*found))
            edges = np.bincount(low, minlength=len(words.starts) + 1) - np.bincount(low + windows.size[w], minlength=len(words.starts) + 1)
            hit = np.flatnonzero(np.cumsum(edges) > 0)
            text = np.searchsorted(words.first, hit, "right") - 1
            texts = len(offsets) - 1
            places = lists((hit - words.first[text]).astype(np.int32), np.bincount(text, minlength=texts))
            # each text's windows once, then the items that hold them
            pairs = np.unique((np.searchsorted(words.first, low, "right") - 1) * len(windows.at) + w)
            text, w = np.divmod(pairs, max(1, len(windows.at)))
            n = np.diff(windows.items_from)[w]
            pairs = np.unique(np.repeat(text, n) * len(windows.keys) + windows.item[_runs(windows.items_from[w], n)])
            text, item = np.divmod(pairs, max(1, len(windows.keys)))
            return words.counts, places, lists(windows.keys.take(pa.array(item)), np.bincount(text, minlength=texts))
        return mark
    return make


def mark_benchmark_words(docs: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = 10,
                         carry: list[str] | None = None, block_bytes: int = 8 << 20) -> DataFrame:
    """Mark every word that lies in an occurrence of a benchmark window.

    Words are runs of letters and digits in lower case (A-Z only); a window
    is ``window`` consecutive words of an item, or a shorter item as a whole.
    Returns the docs (columns ``carry``, all by default) with n_words,
    hit_words (places of the marked words, from 0, rising) and items (keys of
    the items found, as strings, sorted). Columns of those names are replaced.

    Null texts have no words, and items without words no windows; items
    without a key are left out, and repeated items count once. Without items
    nothing is marked. Items are sent to the tasks in blocks of about
    ``block_bytes`` of text, so a large benchmark takes more passes, not more
    memory; texts stay where they are.
    """
    items = items.select(F.col(f"`{key}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = size // block_bytes + 1
    added = "n_words long, hit_words array<int>, items array<string>"
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = Windows(part.distinct().toArrow(), window)
        windows.choose_rarest(_frequencies(docs, text, windows) if len(windows.at) else {})
        make = _marker(windows)
        keep = [c for c in (carry if carry is not None else docs.columns)]

        def columns(make=make):
            mark = make()

            def compute(data, offsets):
                counts, places, found = mark(data, offsets)
                return [pa.array(counts, pa.int64()), places, found]
            return compute

        if result is None:
            result = map_texts(docs, text, columns, added, keep if blocks == 1 else None)
            continue
        before = [F.col(c).alias(f"{c} before") for c in ("hit_words", "items")]
        rest = [c for c in result.columns if c not in ("n_words", "hit_words", "items")]
        result = map_texts(result.select(*rest, *before), text, columns, added)
        result = result.select(*rest, "n_words", *[F.array_sort(F.array_union(c, f"{c} before")).alias(c) for c in ("hit_words", "items")])
    return result.select(*[f"`{c}`" for c in keep if c.lower() not in ("n_words", "hit_words", "items")], "n_words", "hit_words", "items")
