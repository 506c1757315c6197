"""Removal of lines that recur across documents, by their log templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored

#: A token with a digit, an @ or a slash is a variable field: a date, a page number, an address.
VARIABLE = r"[^\s]*[0-9@/][^\s]*"
#: A variable field, or a token without letters.
WORDLESS = r"[0-9@/]|(?:^|\s)[^\s\p{L}]+(?:\s|$)"
LEADING = 2
#: Lines of fewer tokens are only compared as a whole.
DIVIDED = 7
#: The share of its leaf's lines that a template makes up at least.
SHARE = 0.1
#: White space of any script, and a search for what is not yet a single blank.
BLANKS, UNEVEN = r"[\s\x85\p{Z}]+", r"  |[\s\x85\p{Z}&&[^ ]]"


def evened(line: Column) -> Column:
    """The line with one blank for every run of white space, and none at its ends."""
    return F.trim(F.when(line.rlike(UNEVEN), F.regexp_replace(line, BLANKS, " ")).otherwise(line))


def masked(line: Column) -> Column:
    """The line with its variable fields generalised."""
    return F.when(line.rlike("[0-9@/]"), F.regexp_replace(line, VARIABLE, "<*>")).otherwise(line)


def worded(line: Column) -> Column:
    """Whether most of the line's tokens are words, so that a template would have something to say."""
    tokens = F.filter(F.split(line, BLANKS), lambda t: t != "")
    words = F.filter(tokens, lambda t: t.rlike(r"\p{L}") & ~t.rlike("[0-9@/]"))
    return ~line.rlike(WORDLESS) | (2 * F.size(words) > F.size(tokens))


def parsed(line: Column, tokens: Column) -> list[Column]:
    """Where a line ends in a tree of fixed depth (its number of tokens and the leading ones), and three pieces of the rest."""
    n, rest = F.size(tokens), F.size(tokens) - LEADING

    def piece(k: int) -> Column:
        low, high = F.floor(rest * k / 3).cast("int"), F.floor(rest * (k + 1) / 3).cast("int")
        part = F.xxhash64(F.slice(tokens, low + LEADING + 1, high - low))
        return F.when(n >= DIVIDED, part).otherwise(F.xxhash64(line) if k == 0 else F.lit(0)).alias(f"piece{k}")

    return [F.xxhash64(n, F.substring_index(line, " ", LEADING)).alias("leaf"), *map(piece, range(3))]


WORDING = ["leaf", "piece0", "piece1", "piece2"]


def templates(placed: DataFrame, min_docs: int) -> DataFrame:
    """The template of each wording (0 if its leaf's own) that may recur in ``min_docs`` documents.

    A piece that stands in more than half of a leaf's lines is fixed. Wordings
    with two fixed pieces at least have the leaf's template and vary in the
    third; every other wording is a template of its own.
    """
    wordings = stored(placed.groupBy(*WORDING).agg(F.count_distinct("print").alias("n")))
    leaves = wordings.groupBy("leaf").agg(F.sum("n").alias("total")).where(F.col("total") >= min_docs)
    crowded = stored(wordings.join(leaves, "leaf"))
    pieces = crowded.where("piece1 != 0").select("leaf", "total", "n", F.posexplode(F.array(*WORDING[1:])).alias("at", "piece"))
    fixed = (pieces.groupBy("leaf", "total", "at", "piece").agg(F.sum("n").alias("n")).where("2 * n > total").groupBy("leaf")
             .agg(*[F.max(F.when(F.col("at") == k, F.col("piece"))).alias(f"fixed{k}") for k in range(3)]))
    alike = sum(F.coalesce((F.col(f"piece{k}") == F.col(f"fixed{k}")).cast("int"), F.lit(0)) for k in range(3))
    named = stored(crowded.join(fixed, "leaf", "left").select(*WORDING, "n", "total", F.when(alike >= 2, 0).otherwise(F.xxhash64(*WORDING)).alias("template")))
    often = (named.groupBy("leaf", "template", "total").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= min_docs) & (F.col("n") >= F.col("total") * SHARE)).select("leaf", "template"))
    return named.join(often, ["leaf", "template"]).select(*WORDING, "template")


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 10) -> DataFrame:
    """Drop lines whose template occurs in ``min_docs`` documents or more.

    Most tokens of a template are words, so lines of numbers, links or signs
    stay. A template also makes up a tenth or more of the lines with as many
    tokens and the same first two, so a common sentence stays among others of
    its form. Plain words may vary in a third of what follows the first two
    tokens, in lines of seven tokens or more.

    Copies of one text count as one document: they are no boilerplate, and
    de-duplication deals with them. The document with the smallest key keeps
    its line, so one wording of each template stays in the corpus. Returns the
    docs with the text less the dropped lines, n_lines and n_dropped (columns
    of those names are replaced).

    Every row stays, also one whose lines all go, as an empty text. A null
    text stays null, with no lines; an empty one has one line. Rows are told
    apart by their texts, so keys may be null (those come last) or repeated,
    and equal texts lose the same lines. An empty table gives no rows.
    """
    lines, texts = F.split(F.col(f"`{text}`"), "\n", -1), F.xxhash64(F.col(f"`{text}`"))
    spread = (docs.select(F.col(f"`{key}`").alias("key"), texts.alias("print"), F.posexplode(lines).alias("place", "line"))
              .where(F.col("line").rlike(r"[^\s\x85\p{Z}]")).where(worded(F.col("line")))
              .withColumn("line", evened(F.col("line"))).withColumn("line", masked(F.col("line"))).withColumn("tokens", F.split("line", " ")))
    placed = stored(spread.select("key", "print", "place", *parsed(F.col("line"), F.col("tokens"))))
    found = placed.join(stored(templates(placed, min_docs)), WORDING)
    recurring = (found.groupBy("leaf", "template").agg(F.count_distinct("print").alias("n"), F.min(F.struct(F.isnull("key"), "key", "print")).alias("first"))
                 .where(F.col("n") >= min_docs).select("leaf", "template", F.col("first.print").alias("first")))
    drops = (found.join(recurring, ["leaf", "template"]).where("print != first")
             .groupBy(F.col("print").alias("dropped from")).agg(F.collect_set("place").alias("dropped places")))
    kept = F.when(F.col("dropped places").isNull(), F.col("all lines")).otherwise(
        F.filter("all lines", lambda line, place: ~F.array_contains("dropped places", place)))
    result = (docs.withColumn("text print", texts).join(drops.hint("merge"), F.col("text print") == F.col("dropped from"), "left")
              .withColumn("all lines", lines).withColumn("kept lines", kept))
    columns = {c: F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")}
    columns[text] = F.array_join("kept lines", "\n")
    n_lines = F.coalesce(F.size("all lines"), F.lit(0))
    return result.select(*[c.alias(name) for name, c in columns.items()],
                         F.greatest(n_lines, F.lit(0)).cast("long").alias("n_lines"),
                         F.greatest(n_lines - F.size("kept lines"), F.lit(0)).cast("long").alias("n_dropped"))
