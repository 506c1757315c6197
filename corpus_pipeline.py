"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept. Its result is written as
Parquet in the cluster's shared folder and read again, so a lost executor
costs no more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import mark_benchmark_words
from salesmart.llm.lines import drop_recurring_lines
from salesmart.llm.near import near_duplicates
from salesmart.llm.packing import pack
from salesmart.llm.quality import judge_quality
from salesmart.llm.queries import acceptable, table
from salesmart.llm.scratch import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = judge_quality(docs, acceptable(table(spark, folder, "labels")), ["source", "lang"])
    return judged.where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id may be null or repeated.
    """
    rows = stored(docs.withColumn("row number", F.monotonically_increasing_id()))
    classes = near_duplicates(rows, "row number", row="row number").join(rows.select("row number", "doc_id"), "row number")
    first = (classes.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row number")).alias("first"))
             .select("first.row number"))
    return rows.join(first.hint("merge"), "row number", "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    marked = mark_benchmark_words(docs, table(spark, folder, "benchmark"))
    return marked.where(F.size("hit_words") == 0).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_distinct),
    ("benchmark passages", drop_leaked),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
