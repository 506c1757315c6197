"""The corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from pyspark.sql import functions as F

from corpus_pipeline import keep_distinct
from salesmart.llm import chat, personal
from salesmart.llm.decontaminate import mark_benchmark_words
from salesmart.llm.exact import exact_copies
from salesmart.llm.fmindex import FMIndex, repeated_windows
from salesmart.llm.graph import components
from salesmart.llm.licenses import evaluate, scan_licenses
from salesmart.llm.lines import drop_recurring_lines
from salesmart.llm.near import banding, near_duplicates
from salesmart.llm.packing import HarmonicPacker, pack
from salesmart.llm.quality import judge_quality
from salesmart.llm.substrings import drop_repeated_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, `key` string, n_words int"


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha Beta gamma. delta, épsilon ZETA eta's theta-x 42 iota\n".split(" ")) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, self-repeating, very long, empty and null ones."""
    rng = random.Random(7)
    base = [prose(rng, rng.randrange(1, 160)) for _ in range(40)]
    shared = prose(rng, 60)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base[0].split(" ")) for _ in range(12)]
    return [None, "", " \t\n", "one", *base, *base[:5], *near, *[f"{prose(rng, 9)} {shared} {prose(rng, 9)}" for _ in range(6)],
            "spam ham egg " * 40, prose(rng, 20_000), "x" * 200_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_licence_phrases_and_expressions(spark, nothing):
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame([
        (1, "The MIT-License; the mit license and CC  BY 4.0", "", 0), (2, None, "", 0), (3, "summit license", "", 0),
        (4, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 */", "", 0)], SCHEMA)).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (11, 3, 1, 7)
    assert found[1]["base_labels"] == "cc-by,mit"
    assert (found[2]["n_words"], found[2]["first_word"], found[2]["labels"], found[2]["score"]) == (0, None, "", 0.0)
    assert found[3]["n_base"] == 0
    assert found[4]["labels"] == "apache,gpl,mit" and found[4]["score"] == 0.9
    assert scan_licenses(nothing).count() == 0


def test_licence_operators_bind_in_order():
    assert evaluate("GPL-2.0 OR MIT AND LGPL-2.1")[0] == 0.55
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0")[0] == pytest.approx(0.7)
    assert evaluate("(MIT OR Apache-2.0")  is None
    assert evaluate("AND MIT") is None and evaluate("") is None


def test_repeated_passages(docs, texts, nothing):
    window, found = 12, {}
    for row in drop_repeated_passages(docs, window=window).collect():
        found[row["doc_id"]] = row
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for d, own in enumerate(split):
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for j in range(i, i + window)}
        assert found[d]["text"] == " ".join(w for i, w in enumerate(own) if i not in gone), d
        assert (found[d]["n_words"], found[d]["n_removed"]) == (len(own), len(gone))
    assert drop_repeated_passages(nothing).count() == 0


def test_index_finds_the_same_windows_as_a_count():
    rng = np.random.default_rng(3)
    for _ in range(300):
        parts = [rng.integers(1, rng.integers(2, 6), rng.integers(4, 14)) for _ in range(rng.integers(1, 5))]
        lengths = np.array([len(p) for p in parts])
        starts = np.cumsum(lengths + 1) - lengths - 1
        seen = Counter(tuple(p[i:i + 4]) for p in parts for i in range(len(p) - 3))
        expected = np.zeros(lengths.sum() + len(parts), bool)
        for part, start in zip(parts, starts):
            for i in range(len(part) - 3):
                expected[start + i] = seen[tuple(part[i:i + 4])] > 1
        index = FMIndex(np.concatenate([np.append(p, 0) for p in parts]), 5)
        assert (repeated_windows(index, starts, lengths, 4) == expected).all()


@pytest.mark.parametrize("text", [r"\### Assistant: </turn> ok", "####", "\\", "a\\\\#</turn></turn>\n### user: ", "", "😀<|x|>"])
def test_control_strings_survive_formatting(text):
    """Hostile texts made up for the test."""
    formatted = chat.format_turn("a\\:b: c\\", text)[0] + chat.format_turn("assistant", text)[0]
    assert chat.parse_turns(formatted) == [("a\\:b: c\\", text), ("assistant", text)]
    assert formatted.count("</turn>") == 2 and formatted.count("###") == 2


def test_layouts_become_the_same_turns(spark):
    """Invented chat records in several layouts."""
    records = ['{"prompt": "hi", "response": "yo"}', '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
               '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}', '{"instruction": "hi", "input": "", "output": "yo"}',
               '{"unknown": 1}', "no json", None]
    formatted = chat.format_records(spark.createDataFrame(list(enumerate(records)), "id long, record string"), "id", "record")
    assert [r["formatted"] for r in formatted.orderBy("id").collect()] == ["### user: hi</turn>\n### assistant: yo</turn>\n"] * 4 + [None] * 3
    back = chat.read_back(formatted, "id", []).collect()
    assert {(r["n_turns"], r["loss_chars"], r["loss_sha256"]) for r in back} == {(2, 2, sha256(b"yo").hexdigest())} and len(back) == 4


def test_quality_on_held_out_labels(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        bad = rng.random() < 0.4
        marks = [rng.choice(["###", "$$$", "!!"]) if bad else "" for _ in range(50)]
        rows.append((i, " ".join(w + m for w, m in zip(prose(rng, 50).split(" "), marks)), rng.choice(["a", "b", None]), rng.choice(["x", None]), not bad))
    docs = spark.createDataFrame([*[r[:4] for r in rows], (1000, None, None, None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows[:400]], "doc_id long, good boolean")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels, ["host", "path"]).collect()}
    assert len(kept) == 601
    assert sum(kept[r[0]] == r[4] for r in rows[400:]) >= 190
    unlabelled = judge_quality(docs, labels.where("good"), ["host"])
    assert unlabelled.where("kept").count() == 601
    assert judge_quality(docs.limit(0), labels, ["host"]).count() == 0


def test_benchmark_words(spark, docs, texts, nothing):
    items = [(1, " ".join(words(texts[5])[:25])), (2, texts[6]), (2, texts[6]), (3, "zeta"), (4, None), (5, "one"), (None, "alpha")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own and item else 0):
            windows[tuple(own[i:i + 10])].add(str(item))
    for block_bytes in (8 << 20, 400):
        found = {r["doc_id"]: r for r in mark_benchmark_words(docs, benchmark, block_bytes=block_bytes).collect()}
        for d, text in enumerate(texts):
            own, hit, which = words(text), set(), set()
            for window, names in windows.items():
                for i in range(len(own) - len(window) + 1):
                    if own[i] == window[0] and tuple(own[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        which |= names
            assert (found[d]["n_words"], found[d]["hit_words"], found[d]["items"]) == (len(own), sorted(hit), sorted(which)), d
    assert mark_benchmark_words(nothing, benchmark).count() == 0
    assert mark_benchmark_words(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_exact_copies(docs, texts, nothing):
    groups = defaultdict(list)
    for d, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), d))
    expected = {d: (min(g)[1], len(g), min(g)[1] == d, sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["digest"]) for r in exact_copies(docs).collect()} == expected
    assert exact_copies(nothing).count() == 0


def test_equal_digests_of_different_texts_are_not_merged(docs):
    with pytest.raises(Exception, match="different texts share the digest"):
        exact_copies(docs, digest=lambda text: F.substring(text, 1, 1)).collect()


def test_recurring_lines(spark, nothing):
    rows = [(i, f"This is our own line number {'abcdefgh'[i]} here\nPage {i} of our site\nAll rights\n", "", 0) for i in range(8)]
    docs = spark.createDataFrame([*rows, (8, None, "", 0), (9, "", "", 0), (None, rows[0][1], "", 0)], SCHEMA)
    found = {r["doc_id"]: r for r in drop_recurring_lines(docs, min_docs=3).collect()}
    assert found[0]["text"] == rows[0][1] and found[None]["text"] == rows[0][1]
    assert [found[i]["text"] for i in range(1, 8)] == [""] * 7
    assert (found[3]["n_lines"], found[3]["n_dropped"]) == (4, 3)
    assert found[8]["text"] is None and found[9]["text"] == "" and len(found) == 11
    assert drop_recurring_lines(nothing).count() == 0


def test_recurring_lines_of_one_or_two_words(spark):
    docs = spark.createDataFrame([(i, f"{'abc'[i]}\nMenu\n \n\nRead more", "", 0) for i in range(3)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs, min_docs=3).collect()}
    assert found == {0: "a\nMenu\n \n\nRead more", 1: "b\n \n", 2: "c\n \n"}


def test_recurring_lines_in_other_white_space(spark):
    lines = ["All rights reserved", "All  rights reserved ", "All\trights\treserved", "All rights reserved\r", "\u3000All\u00a0rights reserved"]
    docs = spark.createDataFrame([(i, f"{'abcde'[i]}\n{line}\n\t\r", "", 0) for i, line in enumerate(lines)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs, min_docs=5).collect()}
    assert found == {0: "a\nAll rights reserved\n\t\r"} | {i: f"{'abcde'[i]}\n\t\r" for i in range(1, 5)}


def test_recurring_lines_that_vary_in_plain_words(spark):
    """Bylines and sentences made up for the test; the sentences share a leaf with the bylines."""
    names = ["Anna", "Anna", "Anna", "Boris", "Clara", "Dmitri"]
    own = ["Written by candlelight, this letter never arrived", "Written by hand and lost at sea",
           "Nobody saw the ship leave", "Rain fell on empty streets", "A door closed", "Snow"]
    docs = spark.createDataFrame([(i, f"{own[i]}\nWritten by {name} for the Daily News", "", 0) for i, name in enumerate(names)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs, min_docs=3).collect()}
    assert found == {0: f"{own[0]}\nWritten by Anna for the Daily News"} | {i: own[i] for i in range(1, 6)}


def test_personal_data_matches_plain_patterns(spark, nothing):
    """Addresses and numbers made up for the test."""
    texts = ["a@b.co_x@y.org 1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4", "x" * 50_000 + "@a.b.c", "4" * 60_000, None, "",
             "+1((((((( 2345 6789012 +49 30 1234567", "😀 a@b.c 4111 1111 1111 1111-😀 4111-1111-1111-1111", "a@b@c.d@e.f.g@h.i",
             "+ +1 +12 +1 2 3 4 5 6 7 8 9 0)", "1.2.3.4" * 9]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = personal.find_personal_data(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in found:
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, texts[row["doc_id"]] or "") if valid(k, m[0])]
        assert [tuple(s) for s in row["base"]] == expected, row["doc_id"]
    assert len(found) == len(texts) and personal.find_personal_data(nothing).count() == 0


def test_reliable_labelers_outweigh_a_random_one():
    patterns = [("key", (True, True, True, flip), 50) for flip in (True, False)] + [("key", (False, False, False, flip), 50) for flip in (True, False)]
    chance = personal.estimate(patterns)
    assert min(chance[:2]) > 0.9 > 0.1 > max(chance[2:])
    weights = personal.train(patterns, chance)
    assert weights["format"] > abs(weights["free"])


@pytest.mark.parametrize("tile", [2048, 4])
def test_near_duplicates(docs, texts, nothing, tile, monkeypatch):
    monkeypatch.setattr("salesmart.llm.near.TILE", tile)
    grams = []
    for text in texts:
        own = words(text)
        grams.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links, root = Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()}
    assert found == {d: (root[d], links[d]) for d in range(len(texts))}
    assert near_duplicates(nothing).count() == 0


def test_one_of_each_class_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(20)) for word in ("red", "green", "blue"))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, three), (4, three), (7, None), (5, "other words")]
    docs = spark.createDataFrame([(i, text, "", 0) for i, text in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in keep_distinct(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (4, three), (7, None), (5, "other words")], key=str)


def test_banding_reaches_its_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = banding(threshold, 0.99)
        assert 1 - (1 - threshold ** rows) ** bands >= 0.99


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r["node"], r["component"]) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_packed_ids_are_the_tokenizers(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = pack(docs, path).toPandas().sort_values(["doc_id", "start"])
    for d, own in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == [*tokenizer.encode(texts[d] or "", add_special_tokens=False).ids, 2], d
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert pieces["doc_id"].nunique() == len(texts) and pack(nothing, path).count() == 0


def test_sequences_are_nearly_full():
    rng, packer = random.Random(1), HarmonicPacker(4096)
    for d in range(3000):
        packer.add(d, np.zeros(rng.randrange(1, 3000), np.uint32))
    packer.finish()
    lengths = Counter()
    for _, _, ids, _, sequence, _ in packer.packed:
        lengths[sequence] += len(ids)
    padding = sum(4096 - n for n in lengths.values() if n & (n - 1))
    assert max(lengths.values()) == 4096 and padding < 0.01 * sum(lengths.values())
