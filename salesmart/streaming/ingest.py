"""Incremental ingest of landed order-line files.

The landing folder is read as a file stream with the declared row schema;
each micro-batch is parsed, split into good lines and quarantined lines,
and appended to two bronze tables keyed by (file_name, line_no). The stream's
checkpoint remembers which files were taken, and the key makes every append
idempotent: a file delivered again, or a micro-batch replayed after a
failure, adds nothing that is already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.sources import landed
from salesmart.sources.lakehouse import Lakehouse

LINES_TABLE = "bronze_landed_lines"
QUARANTINE_TABLE = "bronze_landed_quarantine"


def landed_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed rows from the Parquet files of ``folder``."""
    reader = spark.readStream.schema(schemas.LANDED_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def store_lines(lake: Lakehouse, rows: DataFrame, lines_table: str = LINES_TABLE,
                quarantine_table: str = QUARANTINE_TABLE) -> DataFrame:
    """Parse landed rows and append new good and bad lines; returns all parsed
    lines of this batch (persisted; the caller unpersists)."""
    parsed = landed.parse_lines(landed.distinct_lines(rows)).persist()
    lake.append_new(landed.good_lines(parsed), lines_table, landed.LINE_KEY)
    lake.append_new(landed.bad_lines(parsed), quarantine_table, landed.LINE_KEY)
    return parsed


def ingest_files(spark: SparkSession, folder: str, lake: Lakehouse, checkpoint: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None,
                 on_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Take every landed file not seen before, then stop; returns the lines table.

    ``on_batch`` is called with the good lines of each micro-batch after
    they are stored, for jobs that keep something else current as well.
    """
    def process(rows: DataFrame, epoch: int) -> None:
        parsed = store_lines(lake, rows)
        try:
            if on_batch is not None:
                on_batch(landed.good_lines(parsed), epoch)
        finally:
            parsed.unpersist()

    query = (landed_stream(spark, folder, glob, max_files_per_trigger)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not lake.exists(LINES_TABLE):
        empty = landed.good_lines(landed.parse_lines(spark.createDataFrame([], schemas.LANDED_LINES)))
        lake.replace(empty, LINES_TABLE)
    return lake.read(LINES_TABLE)


def load_files(lake: Lakehouse, rows: DataFrame) -> DataFrame:
    """Batch load of all landed rows, replacing both tables' data and schema."""
    parsed = landed.parse_lines(landed.distinct_lines(rows))
    lake.replace(landed.bad_lines(parsed), QUARANTINE_TABLE)
    return lake.replace(landed.good_lines(parsed), LINES_TABLE)
