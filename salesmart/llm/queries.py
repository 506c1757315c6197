"""The corpus operators as jobs over a folder of tables.

Each job applies one operator to the whole of its table and returns compact
columns, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.chat import format_records, read_back
from salesmart.llm.decontaminate import mark_benchmark_words
from salesmart.llm.exact import exact_copies
from salesmart.llm.lexical import rank_documents
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.lines import drop_recurring_lines
from salesmart.llm.manifest import build_manifest, folded, row_digest
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near import near_duplicates
from salesmart.llm.packing import pack
from salesmart.llm.personal import BASE, find_personal_data
from salesmart.llm.quality import judge_quality
from salesmart.llm.substrings import drop_repeated_passages


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions of every document."""
    return scan_licenses(table(spark, folder, "documents").select("doc_id", "text"), carry=["doc_id"])


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations kept as one row per turn, and read the turns back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    pieces = format_records(conversations.select("conv_id", "turn", record.alias("record")), "conv_id", "record", "turn")
    return read_back(pieces, "conv_id", ["turn", "formatted"])


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, table(spark, folder, "benchmark"), carry=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, among texts equal but for white space."""
    return exact_copies(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed token sequences."""
    packed = pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that every document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur more than once."""
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def acceptable(labels: DataFrame) -> DataFrame:
    """Labels as good or not: good documents are of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is acceptable, for every document."""
    return judge_quality(table(spark, folder, "documents"), acceptable(table(spark, folder, "labels")),
                         ["source", "lang"], carry=["doc_id"])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document."""
    found = find_personal_data(table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(number, BASE), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


MANIFEST = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document, tried on a copy in which half the documents lost their line breaks."""
    docs = table(spark, folder, "documents")
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n")))
    changed = F.when(joined != F.col("text"), row_digest([*MANIFEST[:-1], joined]))
    proven = build_manifest(docs.withColumn("changed", changed), MANIFEST, carry=["doc_id", "changed"])
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return (proven.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), "path"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into the mix; those labelled good are drawn more often than those labelled bad."""
    quality = acceptable(table(spark, folder, "labels")).select("doc_id", F.when(F.col("good"), 2.0).when(~F.col("good"), 0.5).alias("weight"))
    return mix_sources(table(spark, folder, "documents"), quality=quality)
