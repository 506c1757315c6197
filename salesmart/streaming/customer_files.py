"""Incremental ingest of delivered customer files.

Works like the ingest of order lines: the stream's checkpoint remembers which
input was taken, and the record key (file name and position) keeps a file
delivered again, or a micro-batch replayed after a failure, from adding
anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.sources import customer_files as files
from salesmart.sources.lakehouse import Lakehouse

CUSTOMERS_TABLE = "bronze_landed_customers"
QUARANTINE_TABLE = "bronze_landed_customers_quarantine"


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream of delivered files held as rows of a Parquet table."""
    return spark.readStream.schema(schemas.LANDED_FILES).parquet(path)


def folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the .csv and .json files lying in ``folder``."""
    return (spark.readStream.text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("content")))


def ingest_customers(arriving: DataFrame, lake: Lakehouse, checkpoint: str) -> DataFrame:
    """Take every file not seen before, then stop; returns the customers table."""
    def process(rows: DataFrame, epoch: int) -> None:
        parsed = files.parse_customers(rows).persist()
        try:
            lake.append_new(files.good_records(parsed), CUSTOMERS_TABLE, files.RECORD_KEY)
            lake.append_new(files.bad_records(parsed), QUARANTINE_TABLE, files.RECORD_KEY)
        finally:
            parsed.unpersist()

    query = (arriving.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not lake.exists(CUSTOMERS_TABLE):
        nothing = files.parse_customers(lake.spark.createDataFrame([], schemas.LANDED_FILES))
        lake.replace(files.good_records(nothing), CUSTOMERS_TABLE)
    return lake.read(CUSTOMERS_TABLE)
