"""Recurring lines: a plain count for whole lines, and what has to stay."""

from __future__ import annotations

import random
from collections import defaultdict

from salesmart.llm.lines import drop_recurring_lines

SCHEMA = "doc_id long, text string, template string, n_lines int"


def dropped(spark, texts, min_docs=10) -> list[str]:
    docs = spark.createDataFrame([(*t, "clash", 0) if isinstance(t, tuple) else (i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)
    return [r["text"] for r in drop_recurring_lines(docs, min_docs=min_docs).orderBy("doc_id", "text").collect()]


def test_numbers_links_and_own_sentences_stay(spark):
    """Lines made up for the test, in as many documents as boilerplate needs, and more."""
    ends = ["the boat", "a dance", "an offer", "his mother", "one more try", "the plan", "tea", "a walk by the sea", "that", "it all", "Rome", "no one"]
    own = [f"{i * 37}\nhttps://example.org/{i}\nTotal {i} {i + 5} {i * 2}\n}}\n2024-01-{i + 10}\nShe said yes to {end}.\nIt was {end}." for i, end in enumerate(ends)]
    found = dropped(spark, [f"{text}\nSubscribe to our newsletter today\nPage {i} of the annual report" for i, text in enumerate(own)])
    assert found[0].startswith(own[0]) and found[0].endswith("report")
    assert found[1:] == own[1:]


def test_a_common_sentence_stays_among_others_of_its_form(spark):
    texts = [f"It was late.\nIt was {chr(97 + i % 26)}{chr(97 + i // 26)}.\nIt was {chr(97 + i % 26)}x{i // 26 * 'y'}." for i in range(200)]
    texts = [t if i < 12 else t.split("\n", 1)[1] for i, t in enumerate(texts)]
    assert dropped(spark, texts) == texts


def test_keys_may_be_null_or_repeated(spark):
    shared = "All rights reserved"
    rows = [(None, f"alpha\n{shared}"), (None, f"beta\n{shared}"), (3, f"gamma\n{shared}"), (3, f"delta\n{shared}\nlast"), (4, f"eta\n{shared}"), (4, f"eta\n{shared}")]
    found = dropped(spark, rows, min_docs=3)
    kept = [text for text in found if shared in text]
    assert len(kept) == 1 and kept[0] in (rows[2][1], rows[3][1])
    assert sorted(text.removesuffix("\nlast").removesuffix(f"\n{shared}") for text in found) == ["alpha", "beta", "delta", "eta", "eta", "gamma"]


def test_whole_lines_match_a_plain_count(spark):
    """Short lines, each in a leaf of its own, so that only their documents decide."""
    rng = random.Random(8)
    pool = [f"{a} {b} end" for a in ("red", "green", "blue", "grey") for b in ("ant", "bee", "cat", "dog")]
    texts = ["\n".join(rng.choices(pool, weights=[2 ** -i for i in range(16)], k=rng.randrange(1, 6))) for _ in range(60)]
    holders = defaultdict(list)
    for i, text in enumerate(texts):
        for line in set(text.split("\n")):
            holders[line].append(i)
    common = {line for line, docs in holders.items() if len({texts[i] for i in docs}) >= 5}
    expected = ["\n".join(x for x in text.split("\n") if x not in common or texts[holders[x][0]] == text) for text in texts]
    assert dropped(spark, texts, min_docs=5) == expected
