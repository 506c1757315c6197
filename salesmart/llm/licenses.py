"""Licence scan: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton passes once over each text and reports both the
notice phrases and the tags that announce a licence expression, such as
``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``. Expressions are read
by a shunting-yard parser.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

from salesmart.llm.texts import ALNUM_BYTES, map_texts

#: Phrases counted as notices: words in lower case, without punctuation.
NOTICES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}
#: Further phrases that only add a label.
HINTS = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd", "isc license": "isc", "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa", "creative commons attribution": "cc-by", "cc0": "cc0", "all rights reserved": "proprietary",
}
#: How much a licence lets a user do with the text: 1 almost everything, 0 nothing.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.95, "isc": 0.95, "bsd": 0.95, "apache": 0.9, "cc-by": 0.85, "mpl": 0.6,
    "epl": 0.6, "lgpl": 0.55, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.15, "proprietary": 0.0,
}
TAG = "spdx license identifier"
_TAGGED = re.compile(rb"spdx-license-identifier[ \t]*:([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """``GPL-2.0-or-later`` is of the family ``gpl``; unknown identifiers are their own."""
    name = identifier.lower()
    return max((f for f in FREEDOM if name == f or name.startswith(f + "-")), key=len, default=name)


def evaluate(expression: str) -> tuple[float, frozenset[str]] | None:
    """Freedom and families of a licence expression, None where it has no valid start.

    ``with`` binds closest, then ``and``, then ``or``. All parts of an ``and``
    must be met, so the strictest decides; of an ``or`` the freest may be
    chosen; an exception (``with``) lifts half of what its licence forbids.
    What follows a complete expression, such as a comment's end, is ignored.
    """
    values: list[tuple[float, frozenset[str]]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(((1 + left[0]) / 2, left[1]))
        else:
            values.append(((min if operator == "and" else max)(left[0], right[0]), left[1] | right[1]))

    at, operand_next = 0, True
    while token := _TOKEN.match(expression, at):
        word = token[1].lower()
        if operand_next:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _BINDS:
                return None
            else:
                name = family(word)
                values.append((FREEDOM.get(name, 0.0), frozenset([name])))
                operand_next = False
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif word in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                apply()
            operators.append(word)
            operand_next = True
        else:
            break
        at = token.end()
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *HINTS, TAG}:
        # words are separated by single blanks in the searched text; each byte is one character there
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def scan_licenses(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add the licence findings of each whole text to the docs.

    Words are runs of letters and digits, A-Z in lower case. The new columns
    are n_words, n_base (places of ``NOTICES``), first_word and last_word
    (smallest and largest such place, counted in words from 0, else null),
    base_labels and labels (distinct, sorted, comma-joined; labels also has
    those of hints and expressions) and score: the freedom all findings leave,
    0 where nothing was found. Columns of these names are replaced.

    Null and empty texts have no words and no findings. A tag with a malformed
    expression adds nothing. Rows stay where they are, so no group can grow.
    """
    def make():
        automaton = _automaton()

        def scan(data: np.ndarray, offsets: np.ndarray):
            rows = []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                raw = data[low:high].tobytes()
                words = raw.translate(ALNUM_BYTES).split()
                searched = b" %s " % b" ".join(words)
                places, base, labels, freedom, tagged = [], set(), set(), [], False
                at = before = 0
                for end, (phrase, length) in automaton.iter(searched.decode("latin-1")):
                    if phrase == TAG:
                        tagged = True
                        continue
                    label = NOTICES.get(phrase) or HINTS[phrase]
                    labels.add(label)
                    freedom.append(FREEDOM[label])
                    if phrase in NOTICES:
                        base.add(label)
                        before += searched.count(b" ", at, end)
                        at = end
                        places.append(before - length)
                for expression in set(_TAGGED.findall(raw)) if tagged else ():
                    if value := evaluate(expression.decode("latin-1")):
                        freedom.append(value[0])
                        labels |= value[1]
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return scan

    return map_texts(docs, text, make, "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double", carry)
