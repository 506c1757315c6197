"""Incremental ingest of delivered files into bronze tables that grow new columns.

The stream's checkpoint remembers which files were taken. Each micro-batch is a
partition of the table of its own, so one that is repeated after a failure
takes the place of what it had written, and no batch is compared with the rows
that landed before it. The catalog remembers a table's columns; a field name
not seen before becomes a new column. All columns hold text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources import delivered, parts
from salesmart.sources.lakehouse import Lakehouse

FILE = "_file_name"


def _append(lake: Lakehouse, records: DataFrame, name: str, batch: int) -> None:
    """Add the good records of a batch to a table and the bad ones to its quarantine."""
    kept = records.persist()
    try:
        good = kept.where("NOT bad")
        names = sorted(r[0] for r in good.select(F.explode(F.map_keys("fields"))).distinct().collect())
        parts.put_batch(lake, good.select(F.col("file_name").alias(FILE), *[F.col("fields")[n].alias(n) for n in names]), name, batch)
        parts.put_batch(lake, kept.where("bad").select(F.col("file_name").alias(FILE), "record"), f"{name}_quarantine", batch)
    finally:
        kept.unpersist()


def _run(stream: DataFrame, lake: Lakehouse, name: str, checkpoint: str, records: Callable[[DataFrame], DataFrame]) -> DataFrame:
    def process(rows: DataFrame, batch: int) -> None:
        _append(lake, records(rows), name, batch)

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    if not lake.exists(name):
        parts.put_batch(lake, lake.spark.createDataFrame([], f"{FILE} STRING"), name, -1)
    return parts.read(lake, name)


def ingest_contents(files: DataFrame, lake: Lakehouse, name: str, checkpoint: str) -> DataFrame:
    """Take files that arrive as rows of file_name and content; a file_name that comes again is a copy."""
    once = files.select("file_name", "content").dropDuplicates(["file_name"])
    return _run(once, lake, name, checkpoint, delivered.from_contents)


def ingest_lines(lines: DataFrame, lake: Lakehouse, name: str, checkpoint: str) -> DataFrame:
    """Take JSON files that arrive line by line, as rows of file_name, line_no and body."""
    once = lines.select("file_name", "line_no", F.col("body").alias("record")).dropDuplicates(["file_name", "line_no"])
    return _run(once, lake, name, checkpoint, delivered.json_fields)


def ingest_folder(spark: SparkSession, folder: str, lake: Lakehouse, name: str, checkpoint: str, multi_line: bool = False,
                  files_per_batch: int = 1000) -> DataFrame:
    """Take the CSV, JSON and Parquet files of a folder that were not taken before.

    The stream only lists files; Spark's readers then split large ones.
    """
    listed = (spark.readStream.format("binaryFile").schema("path STRING, modificationTime TIMESTAMP, length LONG, content BINARY")
              .option("maxFilesPerTrigger", files_per_batch).load(folder).select("path"))
    return _run(listed, lake, name, checkpoint,
                lambda rows: delivered.from_paths(spark, [r["path"] for r in rows.collect()], multi_line))
