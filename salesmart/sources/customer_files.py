"""Parsing of customer exports delivered as whole CSV or JSON-lines files.

Each row is one file: ``file_name``, ``arrived_at`` and the whole ``content``.
Fields are matched by name against the declared customer columns, never
inferred: a missing field, a JSON null or an empty CSV field gives NULL, and
unknown fields are ignored. Whole numbers must be numbers, dates yyyy-MM-dd.
A record that breaks this, or has more or fewer fields than its header, is
quarantined with its position and text. A file that is neither .csv nor .json
is quarantined as one record. No business rules apply here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from salesmart import schemas
from salesmart.sources import delivered
from salesmart.sources.landed import json_object

RECORD_KEY = ("file_name", "record_no")
GOOD_COLUMNS = (*RECORD_KEY, *schemas.CUSTOMERS.fieldNames())
QUARANTINE_COLUMNS = (*RECORD_KEY, "arrived_at", "record")


def _csv_texts(files: DataFrame) -> DataFrame:
    records = delivered.from_contents(files)
    return records.select(*QUARANTINE_COLUMNS, (~F.col("bad")).alias("_ok"), *[F.col("fields")[f.name].alias(f.name) for f in schemas.CUSTOMERS.fields])


def _json_texts(files: DataFrame) -> DataFrame:
    lines = files.select("file_name", "arrived_at", F.posexplode(
        F.filter(F.split("content", "\r?\n"), lambda line: line != "")).alias("record_no", "record"))
    rows = lines.withColumn("_object", json_object(F.col("record")))
    ok = F.col("_object").isNotNull()
    for f in schemas.CUSTOMERS.fields:
        kind = F.schema_of_variant(F.try_variant_get("_object", f"$.{f.name}", "variant"))
        wanted = "BIGINT" if isinstance(f.dataType, LongType) else "STRING"
        ok = ok & F.coalesce(kind.isin(wanted, "VOID"), F.lit(True))
    return rows.select(*RECORD_KEY, "arrived_at", "record", ok.alias("_ok"), *[
        F.try_variant_get("_object", f"$.{f.name}", "string").alias(f.name) for f in schemas.CUSTOMERS.fields])


def _other_texts(files: DataFrame) -> DataFrame:
    return files.select("file_name", F.lit(0).alias("record_no"), "arrived_at", F.col("content").alias("record"),
                        F.lit(False).alias("_ok"),
                        *[F.lit(None).cast("string").alias(f.name) for f in schemas.CUSTOMERS.fields])


def parse_customers(files: DataFrame) -> DataFrame:
    """One row per record with the typed customer columns and a boolean
    ``_bad``; rows equal in file_name are one file."""
    files = files.dropDuplicates(["file_name"])
    name = F.lower("file_name")
    csv, json = name.endswith(".csv"), name.endswith(".json")
    texts = (_csv_texts(files.where(csv)).unionByName(_json_texts(files.where(json)))
             .unionByName(_other_texts(files.where(~csv & ~json))))
    values, ok = [], F.col("_ok")
    for f in schemas.CUSTOMERS.fields:
        value = F.col(f.name)
        if isinstance(f.dataType, LongType):
            value = F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("bigint"))
        elif isinstance(f.dataType, DateType):
            value = F.when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd"))
        if not isinstance(f.dataType, StringType):
            ok = ok & (F.col(f.name).isNull() | value.isNotNull())
        values.append(value.alias(f.name))
    return texts.select(*QUARANTINE_COLUMNS, *values, (~ok).alias("_bad"))


def good_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_bad")).select(*GOOD_COLUMNS)


def bad_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_bad")).select(*QUARANTINE_COLUMNS)
