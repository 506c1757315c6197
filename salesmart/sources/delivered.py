"""Records of delivered CSV, JSON-lines and Parquet files, without a declared schema.

A record is a row of file_name, record (its text), fields (name to text) and
bad. Field names come from the file: a CSV header, the keys of a JSON object or
the columns of a Parquet file. JSON nulls and empty CSV fields have no value,
and a JSON value that isn't text keeps its JSON notation. A CSV record with
more or fewer fields than its header or a stray quote is bad, and so is a JSON
line that isn't one object.

Spark's own readers and parsers do the reading. CSV files with the same header
are parsed together, as one schema holds for them.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import run_concurrently
from salesmart.sources.landed import json_object

FIELDS = "map<string, string>"
#: A code point that Unicode reserves for a program's own use; it stands for line ends outside quotes.
RECORD_END = "\ufdd0"
_CSV = {"escape": '"', "columnNameOfCorruptRecord": "_bad", "maxCharsPerColumn": "-1"}
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _schema(names: Sequence[str]) -> str:
    return ", ".join([*[f"c{i} STRING" for i in range(len(names))], "_bad STRING"])


def _named(names: Sequence[str], value) -> Column:
    """The fields of a parsed record; of columns with one name the first counts."""
    first = {name: i for i, name in reversed(list(enumerate(names)))}
    pairs = F.map_from_arrays(F.array(*map(F.lit, first)), F.array(*[F.nullif(value(f"c{i}"), F.lit("")) for i in first.values()]))
    return F.map_filter(pairs, lambda _, text: text.isNotNull())


def csv_records(content: Column) -> Column:
    """The records of a CSV text as a list; a line break inside quotes does not end one."""
    ends = F.transform(F.split(content, '"'), lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, "\r?\n", RECORD_END)).otherwise(piece))
    return F.filter(F.split(F.array_join(ends, '"'), RECORD_END), lambda record: record != "")


def csv_fields(rows: DataFrame) -> DataFrame:
    """Add fields and bad to rows of header and record."""
    headers = [r["header"] for r in rows.select("header").where("header IS NOT NULL").distinct().collect()]
    fields, bad = F.lit(None).cast(FIELDS), F.lit(True)
    for header in headers:
        names = next(csv.reader([header]))
        parsed = F.from_csv("record", _schema(names), _CSV)
        own = F.col("header") == header
        fields = F.when(own, _named(names, lambda c, parsed=parsed: parsed[c])).otherwise(fields)
        bad = F.when(own, parsed["_bad"].isNotNull()).otherwise(bad)
    stray = F.col("record").contains('"') & ~F.col("record").rlike(_WELL_QUOTED)
    return rows.withColumns({"fields": fields, "bad": bad | stray})


def json_fields(rows: DataFrame) -> DataFrame:
    """Add fields and bad to rows of record, each a line of a JSON file."""
    fields = F.map_filter(F.from_json("record", FIELDS), lambda _, text: text.isNotNull())
    return rows.withColumns({"fields": fields, "bad": json_object(F.col("record")).isNull()})


def from_contents(files: DataFrame) -> DataFrame:
    """Records of files held as rows of file_name and content, with record_no, their place in the file.

    A file whose name ends in neither .csv nor .json is one bad record.
    """
    name, rest = F.lower("file_name"), [c for c in files.columns if c != "content"]
    lists = files.select(*rest, F.when(name.endswith(".csv"), csv_records(F.col("content")))
                         .when(name.endswith(".json"), F.filter(F.split("content", "\r?\n"), lambda line: line != ""))
                         .otherwise(F.array("content")).alias("records"))
    csvs = lists.where(name.endswith(".csv")).withColumn("header", F.get("records", F.lit(0)))
    headed = csvs.select(*rest, "header", F.posexplode(F.slice("records", F.lit(2), F.size("records"))).alias("record_no", "record"))
    others = lists.where(~name.endswith(".csv")).select(*rest, F.posexplode("records").alias("record_no", "record"))
    known = json_fields(others).withColumn("bad", F.col("bad") | ~name.endswith(".json"))
    return csv_fields(headed).drop("header").unionByName(known)


def from_paths(spark: SparkSession, paths: Iterable[str], multi_line: bool = False) -> DataFrame:
    """Records of the given files, large ones split over several tasks.

    Only ``multi_line`` CSV files may hold line breaks inside quotes; each of
    them is read by one task. Files of other kinds are left out.
    """
    kinds = defaultdict(list)
    for path in paths:
        kinds[path.rsplit(".", 1)[-1].lower()].append(path)
    file = F.col("_metadata.file_path").alias("file_name")
    records = spark.createDataFrame([], f"file_name STRING, record STRING, fields {FIELDS}, bad BOOLEAN")
    if kinds["json"]:
        lines = spark.read.text(kinds["json"]).select(file, F.col("value").alias("record")).where("record != ''")
        records = records.unionByName(json_fields(lines))
    headers = run_concurrently({path: (lambda path=path: tuple(next(csv.reader([(spark.read.text(path).first() or [""])[0]]), ()))) for path in kinds["csv"]})
    for names in sorted(set(headers.values())):
        same = [path for path, header in headers.items() if header == names]
        rows = spark.read.schema(_schema(names)).options(header=True, multiLine=multi_line, **_CSV).csv(same)
        records = records.unionByName(rows.select(file, F.col("_bad").alias("record"), _named(names, F.col).alias("fields"), F.col("_bad").isNotNull().alias("bad")))
    for path in kinds["parquet"]:
        rows = spark.read.parquet(path)
        names = rows.columns
        texts = rows.select(file, *[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(names)])
        pairs = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[f"c{i}" for i in range(len(names))]))
        records = records.unionByName(texts.select("file_name", F.lit(None).cast("string").alias("record"),
                                                   F.map_filter(pairs, lambda _, text: text.isNotNull()).alias("fields"), F.lit(False).alias("bad")))
    return records
