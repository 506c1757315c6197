"""Rows that repeat a key or have none, chat records with flaws, and texts full of licence tags."""

from __future__ import annotations

import time

from salesmart.llm.chat import format_records
from salesmart.llm.exact import exact_copies
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.near import near_duplicates
from salesmart.llm.substrings import drop_repeated_passages


def test_one_of_equal_rows_stays(spark):
    rows = [(1, "a b"), (1, "ab"), (1, "a b"), (None, "c"), (None, "c"), (2, "ab"), (3, "d"), (3, "e")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r["doc_id"]), r["group_size"]) for r in found if r["kept"]) == [("1", 4), ("3", 1), ("3", 1), ("None", 2)]
    assert len(found) == len(rows)


def test_many_tags_take_little_time(spark):
    """Tags made up for the test; each used to search the whole text again."""
    tags = "".join(f"SPDX-License-Identifier: MIT OR own-{i}\nthe mit license\n" for i in range(10_000))
    docs = spark.createDataFrame([(1, "cc0")], "doc_id long, text string")
    scan_licenses(docs).collect()
    start = time.monotonic()
    row = scan_licenses(spark.createDataFrame([(1, tags)], docs.schema)).first()
    assert time.monotonic() - start < 10
    assert (row["n_base"], row["first_word"], row["last_word"]) == (10_000, 8, 99_998)


def run_of(word: str, n: int = 40) -> str:
    return " ".join(f"{word}{i}" for i in range(n))


def test_repeated_passages_under_null_and_repeated_keys(spark):
    own, shared, long = run_of("own"), run_of("shared"), run_of("long", 90)
    rows = [(None, shared), (None, shared), (1, own), (1, f"{long} {shared}"), (1, "short"), (2, run_of("two")), (2, run_of("two")), (None, None), (3, f"x {long} y")]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), window=35).collect()
    expected = [(None, "", 40), (None, "", 40), (1, own, 0), (1, "", 130), (1, "short", 0), (2, "", 40), (2, "", 40), (None, "", 0), (3, "x y", 90)]
    assert sorted(((r["doc_id"], r["text"], r["n_removed"]) for r in found), key=str) == sorted(expected, key=str)


def test_near_duplicates_under_null_and_repeated_keys(spark):
    red, blue, green = (run_of(word) for word in ("red", "blue", "green"))
    rows = [(None, red), (None, f"{red} more"), (5, blue), (5, f"{blue} more"), (5, green), (None, f"{green} more"), (None, "alone"), (6, None), (6, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in found), key=str) == sorted(
        [(None, None, 1)] * 2 + [(5, 5, 1)] * 3 + [(None, 5, 1), (None, None, 0)] + [(6, 6, 0)] * 2, key=str)
    assert len({r["class_number"] for r in found}) == 6


def test_chat_records_with_flaws(spark):
    """Chat records made up for the test."""
    records = {
        '{"id": 7, "prompt": "hi", "response": 5, "meta": {"a": [1]}}': "### user: hi</turn>\n### assistant: 5</turn>\n",
        '{"messages": [{"role": "user"}, {"content": "yo", "name": "x"}]}': "### user: </turn>\n### : yo</turn>\n",
        '{"role": "user", "text": "cut \\ud83d"}': "### user: cut \ufffd</turn>\n",
        '{"messages": [{"role": "user", "content": "a"}, 5]}': None,
        '{"messages": [{"role": "user", "content": "a"}, {"role": "user", "content": ["b"]}]}': None,
        "[" * 100_000: None, "[]": None, "{}": None, "": None,
    }
    found = format_records(spark.createDataFrame(list(enumerate(records)), "id long, record string"), "id", "record").orderBy("id").collect()
    assert [r["formatted"] for r in found] == list(records.values())
