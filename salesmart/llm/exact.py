"""Exact de-duplication of whole texts with skew-safe combining."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored

SALTS = 32


def without_blanks(text: str | Column) -> Column:
    """The text less blanks, tabs and line breaks; a null is an empty text."""
    return F.coalesce(F.translate(text, " \t\n\x0b\x0c\r", ""), F.lit(""))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """Group texts that are equal but for white space and name the row that stays.

    Of equal texts, the one with the most characters stays, then the one with
    the smallest key. Returns a row for each input row: the key, keep_id,
    group_size, kept and digest (of the text without white space).

    Digests are counted first, so only texts whose digest occurs again are
    moved. Those are combined where they lie, then by (digest, salt), then by
    digest, each time under their full content, so a group that holds a large
    share of all rows reaches no task as more than a few rows. Should two
    different texts share a digest, the job fails instead of merging them.

    Null texts equal empty and blank ones. Rows that repeat a key and its text
    count one by one, and one of them stays; a null key sorts first. Other columns
    are not read; an empty table gives no rows.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    prints = stored(source.select("key", digest(without_blanks("text")).alias("digest"), (-F.char_length("text")).alias("shortness"),
                                  F.monotonically_increasing_id().alias("row")))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    repeated = prints.groupBy("digest").count().where("count > 1").select("digest", salts)
    contents = (source.select("key", (-F.char_length("text")).alias("shortness"), without_blanks("text").alias("content"),
                              F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int").alias("salt"))
                .withColumn("digest", digest(F.col("content"))).join(repeated.hint("merge"), ["digest", "salt"], "left_semi"))
    salted = contents.groupBy("digest", "salt", "content").agg(F.min(F.struct("shortness", "key")).alias("best"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    winners = groups.groupBy("digest").agg(F.min("best").alias("best"), F.sum("n").alias("n"), F.count("*").alias("texts"))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest").cast("string")))
    grouped = F.col("n").isNotNull()
    keep = F.when(F.col("texts") > 1, clash.cast(prints.schema["key"].dataType)).when(grouped, F.col("best.key")).otherwise(F.col("key"))
    first = F.row_number().over(Window.partitionBy("digest", "key").orderBy("shortness", "row")) == 1
    return (prints.withColumn("first", first).join(winners, "digest", "left").withColumn("keep_id", keep)
            .select(F.col("key").alias(key), "keep_id", F.coalesce("n", F.lit(1)).alias("group_size"),
                    (F.col("first") & F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"))
