"""Customer files: parsing of odd records, and ingest of real files with a restart."""

from __future__ import annotations

import datetime as dt
import pathlib

from salesmart import schemas
from salesmart.sources import customer_files as files
from salesmart.sources.lakehouse import Lakehouse
from salesmart.streaming import customer_files as stream

# Made-up exports for the test, with quoting, broken and mistyped records.
CSV = ('age,full_name,customer_id,extra,signup_date\r\n'
       '41,"Reed, ""Bo""\nJr",1,x,2024-02-29\r\n'
       '\r\n'
       ',,2,,\r\n'
       '42 years,Ann,3,x,2024-01-01\r\n'
       '43,Ann,4,x,01/02/2024\r\n'
       '44,Ann\r\n'
       '45,Ann,6,x,2024-02-30\r\n'
       '46,Ann,7,x,2024-03-01')
JSON = ('{"customer_id": 11, "age": 30, "full_name": "", "other": [1]}\n'
        '{"customer_id": 12, "age": "30"}\r\n'
        '{"customer_id": null, "full_name": "A \\"B\\"", "age": null}\n\n'
        '{"customer_id": 14, "full_na\n'
        '{"customer_id": 15} {"customer_id": 16}\n'
        '{"customer_id": 17}] x\n'
        '{"customer_id": 18, "full_name": 5}\n'
        '[1]\n')


def test_records_are_typed_or_quarantined(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("a.csv", at, CSV), ("a.csv", at, CSV), ("b.json", at, JSON), ("c.txt", at, "x"), ("d.csv", at, ""),
            ("e.json", at, None)]
    parsed = files.parse_customers(spark.createDataFrame(rows, schemas.LANDED_FILES))
    good = sorted((r["file_name"], r["record_no"], r["customer_id"], r["full_name"], r["signup_date"], r["age"])
                  for r in files.good_records(parsed).collect())
    assert good == [
        ("a.csv", 0, 1, 'Reed, "Bo"\nJr', dt.date(2024, 2, 29), 41),
        ("a.csv", 1, 2, None, None, None),
        ("a.csv", 6, 7, "Ann", dt.date(2024, 3, 1), 46),
        ("b.json", 0, 11, "", None, 30),
        ("b.json", 2, None, 'A "B"', None, None)]
    bad = sorted((r["file_name"], r["record_no"]) for r in files.bad_records(parsed).collect())
    assert bad == [("a.csv", n) for n in (2, 3, 4, 5)] + [("b.json", n) for n in (1, 3, 4, 5, 6, 7)] + [("c.txt", 0)]


def test_a_folder_of_files_is_taken_once(spark, scratch):
    lake = Lakehouse(spark, scratch, "customer_files")
    landing = pathlib.Path(scratch, "landing")
    landing.mkdir()
    (landing / "a.csv").write_text(CSV, newline="")
    arrive = lambda: stream.ingest_customers(stream.folder_stream(spark, str(landing)), lake, f"{scratch}/progress")
    assert arrive().count() == 3
    (landing / "b.json").write_text(JSON, newline="")
    assert arrive().count() == 5
    assert arrive().count() == 5
    assert lake.read(stream.QUARANTINE_TABLE).count() == 10
