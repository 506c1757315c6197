"""Personal data in texts, found by labelers that vote and are weighed against each other.

Patterns propose candidate spans. Labelers vote on each: its format, lists of
known values (a gazetteer), the words before it, and whether it stands free.
Expectation maximisation estimates how reliable each labeler is without any
true labels, and a linear span classifier is trained on the outcome. All work
on texts and spans is done by Spark's own functions; only the counts of vote
patterns, a few hundred at most, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


#: Kinds that always count: a quick test that a text may hold one, the pattern
#: and the check of a match. The patterns never step back and start a match
#: only where a run of its characters begins or the last match ended, so long
#: runs take linear time; what they match is the same.
BASE: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": ("[0-9](?:[ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++",
             lambda m: _digits(m).between(13, 19) & F.call_function("luhn_check", F.regexp_replace(m, "[^0-9]", ""))),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: _digits(m).between(9, 15)),
}
#: Further kinds, kept where the span classifier accepts them: keys and tokens, and phone numbers without country code.
FURTHER = {
    "key": ("[0-9a-f]{32}", "(?<![0-9A-Za-z])[0-9a-f]{32,128}+(?![0-9A-Za-z])", lambda m: m.rlike("[a-f]") & m.rlike("[0-9]")),
    "local phone": ("[0-9]{3}[-. ][0-9]{4}", r"\(?[0-9]{3}\)?[-. ][0-9]{3}[-. ][0-9]{4}(?![0-9])", lambda m: ~m.rlike("^0{3}")),
}
#: Known values: top-level domains, private networks, card issuers, country codes.
LISTED = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": r"^(?!10\.|127\.|0\.|192\.168\.)",
    "card": "^(?:4|5[1-5]|3[47]|35|6011|65)", "phone": r"^\+(?:1|33|34|39|41|43|44|49)[^0-9]?",
    "key": "^(?!(.)\\1+$)", "local phone": "^\\(?[2-9]",
}
#: Words before a span that announce its kind.
ANNOUNCED = {
    "email": "(?i)mail|contact|write", "ip": r"(?i)\bip\b|host|server|address", "card": "(?i)card|visa|pay",
    "phone": r"(?i)phone|tel\b|call|fax", "key": "(?i)token|key|secret|password", "local phone": r"(?i)phone|tel\b|call|fax",
}
VOTES = ["format", "listed", "announced", "free"]


def _candidates(text: Column, kind: str, hint: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """All matches as (kind, start, end, votes); positions in code points, end exclusive."""
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), gaps.alias("before"),
                          F.slice(gaps, 2, 1 << 30).alias("after"))
    pieces = F.filter(pieces.cast("array<struct<found: string, before: string, after: string>>"), lambda p: p["found"].isNotNull())

    def judged(p: Column) -> Column:
        announced = F.right(p["before"], F.lit(30)).rlike(ANNOUNCED[kind])
        free = ~(F.right(p["before"], F.lit(1)).rlike("[A-Za-z0-9]") | F.left(p["after"], F.lit(1)).rlike("[A-Za-z0-9]"))
        return F.struct(F.char_length(p["before"]), F.char_length(p["found"]), valid(p["found"]), p["found"].rlike(LISTED[kind]), announced, free)

    measured = F.transform(pieces, judged).cast(
        "array<struct<gap: int, length: int, format: boolean, listed: boolean, announced: boolean, free: boolean>>")
    # positions are running sums; each list entry is built once
    starts = F.aggregate(
        measured, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda s, m: F.struct((s["at"] + m["gap"] + m["length"]).alias("at"), F.array_append(s["starts"], s["at"] + m["gap"]).alias("starts")),
        lambda s: s["starts"])
    spans = F.transform(F.arrays_zip(starts.alias("start"), measured.alias("m")).cast(
        "array<struct<start: int, m: struct<gap: int, length: int, format: boolean, listed: boolean, announced: boolean, free: boolean>>>"),
        lambda x: F.struct(F.lit(kind), x["start"], x["start"] + x["m"]["length"], *[x["m"][v] for v in VOTES]))
    empty = F.array().cast(_SPANS)
    return F.when(text.rlike(hint), spans.cast(_SPANS)).otherwise(empty)


_SPANS = "array<struct<kind: string, start: int, end: int, format: boolean, listed: boolean, announced: boolean, free: boolean>>"


def estimate(patterns: list[tuple[str, tuple[bool, ...], int]], rounds: int = 50) -> list[float]:
    """The probability that spans with each (kind, votes, count) are personal data.

    Each kind has its own share of true spans and each labeler its own rates
    of yes votes among true and false ones. The starting rates, worth a few
    votes, only say that labelers are right more often than not.
    """
    kinds = {kind for kind, _, _ in patterns}
    share = dict.fromkeys(kinds, 0.5)
    rates = {True: [0.8] * len(VOTES), False: [0.2] * len(VOTES)}
    chance = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (kind, votes, _) in enumerate(patterns):
            odds = log(share[kind] / (1 - share[kind]))
            odds += sum(log((t if v else 1 - t) / (f if v else 1 - f)) for v, t, f in zip(votes, rates[True], rates[False]))
            chance[i] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        for kind in kinds:
            own = [(c, n) for c, (k, _, n) in zip(chance, patterns) if k == kind]
            share[kind] = (1 + sum(c * n for c, n in own)) / (2 + sum(n for _, n in own))
        for truth in rates:
            weight = [(c if truth else 1 - c) * n for c, (_, _, n) in zip(chance, patterns)]
            for j, start in enumerate([0.8 if truth else 0.2] * len(VOTES)):
                yes = sum(w for w, (_, votes, _) in zip(weight, patterns) if votes[j])
                rates[truth][j] = (10 * start + yes) / (10 + sum(weight))
    return chance


def train(patterns: list[tuple[str, tuple[bool, ...], int]], chance: list[float], rounds: int = 300) -> dict[str, float]:
    """Weights of a logistic span classifier over kind and votes, fitted to the estimated probabilities."""
    rows = [([kind, *[v for v, yes in zip(VOTES, votes) if yes]], n, c) for (kind, votes, n), c in zip(patterns, chance)]
    weights = {name: 0.0 for names, _, _ in rows for name in names}
    total = sum(n for _, n, _ in rows) or 1
    for _ in range(rounds):
        slope = {name: -1e-4 * w for name, w in weights.items()}
        for names, n, c in rows:
            miss = n / total * (c - 1 / (1 + exp(-sum(weights[x] for x in names))))
            for name in names:
                slope[name] += miss
        for name in weights:
            weights[name] += 2 * slope[name]
    return weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal data in whole texts: (key, base, spans), a row for each input row.

    Both are arrays of (kind, start, end) in code points, end exclusive, by
    kind and start. ``base`` has every valid email, ip, card and phone number;
    ``spans`` also has the further spans that the classifier accepts and that
    touch no base span. Matches are the leftmost ones that do not overlap.

    Null and empty texts have none. Rows are judged one by one, so repeated
    keys do no harm; an empty table gives no rows.
    """
    whole = F.col("text")
    arrays = {kind: _candidates(whole, kind, *rule) for kind, rule in (BASE | FURTHER).items()}
    source = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    found = stored(source.select("key", F.concat(*arrays.values()).alias("candidates")))
    counted = found.select(F.inline("candidates")).groupBy("kind", *VOTES).count().orderBy("kind", *VOTES).collect()
    patterns = [(r["kind"], tuple(r[v] for v in VOTES), r["count"]) for r in counted]
    weights = train(patterns, estimate(patterns))

    def accepted(span: Column) -> Column:
        score = F.lit(0.0)
        for kind in FURTHER:
            score += F.when(span["kind"] == kind, weights.get(kind, 0.0)).otherwise(0.0)
        for vote in VOTES:
            score += F.when(span[vote], weights.get(vote, 0.0)).otherwise(0.0)
        return span["kind"].isin(*FURTHER) & (score > 0)

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(
            "array<struct<kind: string, start: int, end: int>>")

    base = found.select("key", "candidates", F.filter("candidates", lambda s: s["kind"].isin(*BASE) & s["format"]).alias("base"))
    further = F.filter("candidates", lambda s: accepted(s) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return base.select(F.col("key").alias(key), plain(F.col("base")).alias("base"), plain(F.concat("base", further)).alias("spans"))
