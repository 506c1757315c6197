"""Token sequences of one capacity, packed by the harmonic method.

Each text's tokens are cut into pieces whose lengths are reciprocal shares of
the capacity: whole, a half, a third and so on. A bin of class k always takes
k pieces of capacity // k tokens, so it is full up to a rounding rest and any
worker fills its bins without asking another. What is shorter than the
shortest class, and what is left in open bins at a task's end, is laid end to
end and cut at the capacity; the last stretch is cut into powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import VISIBLE, find_words, text_chunks

CHUNK_BYTES = 4 << 20
CACHED_WORDS = 2_000_000
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_MARK = np.isin(_BYTES, list(b".,;:!?&$%*#|"))
_ALNUM = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
#: Second bytes of the accented Latin letters U+00C0 to U+00FF, whose first byte is 0xC3.
_ACCENTED = (_BYTES >= 0x80) & (_BYTES <= 0xBF) & (_BYTES != 0x97) & (_BYTES != 0xB7)


def _detach_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a blank between a letter or digit and the mark behind it, which never share a token."""
    before = _ALNUM[data]
    before[1:] |= _ACCENTED[data[1:]] & (data[:-1] == 0xC3)
    at = np.flatnonzero(_MARK[data[1:]] & before[:-1]) + 1
    return np.insert(data, at, 0x20), offsets + np.searchsorted(at, offsets)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words over white space.

    Most words come back again and again, so each distinct one is encoded
    once and then copied. ``CACHED_WORDS`` bounds the memory this takes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings inside a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        # words by their 64-bit hashes: sorted, and where each one's ids are
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        place = np.arange(len(hashes)) + len(self.ends) - 1
        known, place = np.concatenate([self.known, hashes]), np.concatenate([self.place, place])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], place[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        plain = np.array([w.isalpha() for w in words], bool)
        letters = [w for w in words if w.isalpha()]
        # many words at once cost less, and a word of letters alone ends with its only closing token
        joined = self._encode_batch([" ".join(letters[i:i + 64]) for i in range(0, len(letters), 64)])
        ids = np.fromiter((i for x in joined for i in x), np.int64)
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) == len(letters):
            self._add(hashes[plain], ids, ends)
            words, hashes = [w for w in words if not w.isalpha()], hashes[~plain]
        each = self._encode_batch(words)
        self._add(hashes, np.fromiter((i for x in each for i in x), np.int64), np.cumsum([len(x) for x in each], dtype=np.int64))

    def _seen(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, hashes)
        return np.append(self.known, np.uint64(0))[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts data[offsets[d]:offsets[d + 1]], and where each text's begin."""
        if not ((data & 0xFE) == 0xCC).any():  # a combining accent may join a capital in another way
            data = _LOWER[data]
        data, offsets = _detach_marks(data, offsets)
        words = find_words(data, offsets, VISIBLE)
        distinct, first, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
        unseen = ~self._seen(distinct)
        if unseen.any() and len(self.known) + unseen.sum() > CACHED_WORDS:
            self._clear()
            unseen[:] = True
        if unseen.any():
            raw, at = data.tobytes(), first[unseen]
            self._learn([raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())], distinct[unseen])
        at = self.place[np.searchsorted(self.known, distinct)] if len(distinct) else np.zeros(0, np.int64)
        begins, lengths = self.ends[at].astype(np.int32), (self.ends[at + 1] - self.ends[at]).astype(np.int32)[codes]
        bounds = np.zeros(len(codes) + 1, np.int32)
        np.cumsum(lengths, out=bounds[1:])
        ids = self.ids[np.arange(bounds[-1], dtype=np.int32) + np.repeat(begins[codes] - bounds[:-1], lengths)]
        return ids, bounds[words.first]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder a Python worker, kept between its tasks with the words it has learned."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


class HarmonicPacker:
    """Packs cut texts into sequences; holds at most k pieces for each class k.

    A piece is (key, start in its text, ids, length of its text). ``packed``
    collects rows of (piece, sequence number, offset in the sequence).
    """

    def __init__(self, capacity: int = 4096, shortest: int = 64):
        self.capacity, self.shortest = capacity, shortest
        self.bins: dict[int, list[tuple]] = {}
        self.rest: list[tuple] = []
        self.rest_length = self.sequences = 0
        self.packed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.packed.append((*piece, self.sequences, offset))
            offset += len(piece[2])
        self.sequences += 1

    def _append(self, piece: tuple) -> None:
        """Lay a piece behind the rest and close a sequence whenever that is full."""
        key, start, ids, total = piece
        while self.rest_length + len(ids) >= self.capacity:
            cut = self.capacity - self.rest_length
            self._close([*self.rest, (key, start, ids[:cut], total)])
            start, ids, self.rest, self.rest_length = start + cut, ids[cut:], [], 0
        if len(ids):
            self.rest.append((key, start, ids, total))
            self.rest_length += len(ids)

    def add(self, key: object, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.shortest:
            pieces = max(1, -(-self.capacity // (total - start)))
            size = self.capacity // pieces
            bin_ = self.bins.setdefault(pieces, [])
            bin_.append((key, start, ids[start:start + size], total))
            start += size
            if len(bin_) == pieces:
                self._close(self.bins.pop(pieces))
        if start < total:
            self._append((key, start, ids[start:], total))

    def finish(self) -> None:
        for pieces in sorted(self.bins):
            for piece in self.bins[pieces]:
                self._append(piece)
        self.bins = {}
        pieces, self.rest, left, self.rest_length = self.rest, [], self.rest_length, 0
        while left:  # lengths that are powers of two need no padding
            size = room = 1 << (left.bit_length() - 1)
            inside = []
            while room:
                key, start, ids, total = pieces.pop(0)
                inside.append((key, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (key, start + room, ids[room:], total))
                room -= len(inside[-1][2])
            self._close(inside)
            left -= size


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096,
         shortest: int = 64, end_id: int = 2) -> DataFrame:
    """Tokenize every text and pack the ids into sequences of ``capacity``.

    ``tokenizer`` is the path of a tokenizer file that each machine has, one
    that splits at white space. ``end_id`` follows each text. Returns a row
    for each piece: the key, start (ids of its text before it), length, ids
    (unsigned 32-bit little-endian), doc_tokens, sequence_id and offset (ids
    before it in the sequence, without gaps). Pad a sequence to the capacity
    unless its length is a power of two.

    A null or empty text is packed as its end id alone. Rows with equal or
    null keys are packed one by one; columns other than key and text are not
    read. An empty table gives no rows. Memory per task is bounded by one run
    of texts and the open bins, whatever the table's size.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer).encode, HarmonicPacker(capacity, shortest)
        task, key_type = TaskContext.get().partitionId() << 40, None

        def rows() -> pa.RecordBatch:
            keys, starts, ids, totals, sequences, offsets = zip(*packer.packed)
            packer.packed = []
            return pa.RecordBatch.from_arrays([
                pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(totals, pa.int64()),
                pa.array([task + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64())],
                [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            key_type = batch.column(0).type
            for low, high, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                ids, bounds = encode(data, offsets)
                for d, name in enumerate(batch.column(0).slice(low, high - low).to_pylist()):
                    # a copy, as a waiting piece would else keep the whole run in memory
                    packer.add(name, np.append(ids[bounds[d]:bounds[d + 1]], np.uint32(end_id)))
                if packer.packed:
                    yield rows()
        packer.finish()
        if packer.packed:
            yield rows()

    return source.mapInArrow(run, schema)
