"""Whole texts inside Arrow tasks: byte chunks, words and word-sequence hashes.

Words are found on UTF-8 bytes. That is exact for both word rules used here,
because every byte of a non-ASCII character lies above 0x7F and counts as part
of a word in either of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
_HASH_BYTES = 1 << 19


def _fold(byte: int) -> int:
    return byte + 32 if 0x41 <= byte <= 0x5A else byte


def _is_alnum(byte: int) -> bool:
    return byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= _fold(byte) <= 0x7A


# Lower-cased letters, digits and all non-ASCII characters; other bytes become a blank.
ALNUM_BYTES = bytes(_fold(b) if _is_alnum(b) else 0x20 for b in range(256))

#: Which bytes belong to a word: letters and digits, or everything but white space.
ALNUM = np.array([_is_alnum(b) for b in range(256)])
VISIBLE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUES = _BYTE_VALUES[[_fold(b) for b in range(256)]]


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
WORD_POWERS = _Powers(0xC2B2AE3D27D4EB4F)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Order-sensitive hash of values[start:end] for each pair of bounds."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of several texts laid end to end.

    ``first[d]`` is the index of text d's first word and ``first[-1]`` the
    number of words; starts and ends are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of n words that stays inside one text."""
        if len(self.starts) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        owner = self.owners()
        at = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
        return at, range_hashes(self.hashes, at, at + n, WORD_POWERS)


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = ALNUM) -> Words:
    """Words of the texts data[offsets[d]:offsets[d + 1]]; ALNUM words hash alike in either case."""
    inside = kind[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    values = _FOLDED_VALUES if kind is ALNUM else _BYTE_VALUES
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):  # short stretches keep the running sums in the processor's cache
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _HASH_BYTES, "right")))
        hashes[i:j] = range_hashes(values[data[low:ends[j - 1]]], starts[i:j] - low, ends[i:j] - low, _BYTE_POWERS)
        i = j
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of rows of about ``limit`` bytes.

    Yields first row, end row, the bytes and each text's offsets in them. A
    null is an empty text; a text longer than the limit forms a run alone.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def map_texts(docs: DataFrame, text: str | Column, make: Callable[[], Callable], added: str,
              carry: list[str] | None = None, limit: int = CHUNK_BYTES) -> DataFrame:
    """Add columns computed from whole texts, without moving any row.

    ``make`` is called once per task and returns a function from (bytes,
    offsets) of a run of texts to the Arrow arrays of the ``added`` columns
    (DDL). ``carry`` names the input columns to keep, all by default; an input
    column with the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in taken]
    source = docs.select(*[F.col(f"`{c}`") for c in kept],
                         (F.col(f"`{text}`") if isinstance(text, str) else text).alias("whole text"))
    schema = StructType([f for f in source.schema if f.name != "whole text"] + list(new))

    def run(batches):
        compute = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for low, high, data, offsets in text_chunks(texts, limit):
                columns = [batch.column(k).slice(low, high - low) for k in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, *compute(data, offsets)], schema.names)

    return source.mapInArrow(run, schema)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists of the given lengths over consecutive values."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def sorted_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Cut the sorted rows of a partition into tables with equal values in ``by``."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in by])
        if not len(values):
            continue
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            now = tuple(values[low].tolist())
            if waiting and now != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(low, high - low))
            last = now
    if waiting:
        yield pa.Table.from_batches(waiting)
