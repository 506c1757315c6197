"""Delivered files taken without a schema: contents in table rows, and files in a folder."""

from __future__ import annotations

import pathlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.plans import jobs
from salesmart.sources import parts
from salesmart.sources.lakehouse import Lakehouse
from salesmart.streaming import delivered

# Files made up for the test, with another column order, a new column and broken records.
FILES = {
    "a.csv": 'id,name\r\n1,"Reed, ""Bo"""\r\n2,\r\n\r\n3,Ann,x\r\n4\r\n5,a"b\r\n',
    "b.csv": "name,id,grade\nKim,6,A\n",
    "c.json": '{"id": 7, "name": null, "tags": [1, "x"]}\n\n{"id": 8, "grade": ""} {"id": 9}\n{"id": tru\n',
}
GOOD = Counter([("a.csv", "1", 'Reed, "Bo"', None, None), ("a.csv", "2", None, None, None), ("b.csv", "6", "Kim", "A", None), ("c.json", "7", None, None, '[1,"x"]')])


def _rows(table) -> Counter:
    return Counter((pathlib.Path(r[delivered.FILE]).name, r["id"], r["name"], r["grade"], r["tags"]) for r in table.collect())


def test_contents_of_table_rows(spark, scratch):
    lake = Lakehouse(spark, scratch, "delivered_rows")

    def arrive(names: list[str]):
        rows = spark.createDataFrame([(n, FILES[n]) for n in names], "file_name string, content string")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
        return delivered.ingest_contents(stream, lake, "landed", f"{scratch}/progress")

    first = arrive(["a.csv", "a.csv"])
    assert set(first.columns) == {delivered.FILE, "id", "name"} and first.count() == 2
    assert _rows(arrive(["b.csv", "c.json", "a.csv"])) == GOOD
    assert parts.read(lake, "landed_quarantine").count() == 5


def test_files_of_a_folder(spark, scratch):
    lake, landing = Lakehouse(spark, scratch, "delivered_folder"), pathlib.Path(scratch, "landing")
    landing.mkdir()
    arrive = lambda: delivered.ingest_folder(spark, str(landing), lake, "landed", f"{scratch}/progress")
    (landing / "a.csv").write_text(FILES["a.csv"].replace('5,a"b\r\n', ""), newline="")
    assert arrive().count() == 2
    for name in ("b.csv", "c.json"):
        (landing / name).write_text(FILES[name])
    assert _rows(arrive()) == GOOD
    pq.write_table(pa.table({"id": [10, None], "name": ["Lee", "Mo"]}), landing / "d.parquet")
    assert _rows(arrive()) == GOOD + Counter([("d.parquet", "10", "Lee", None, None), ("d.parquet", None, "Mo", None, None)])
    assert arrive().count() == 6


def test_both_landed_tables(spark, small_dir):
    """The typed ingest takes the same records, less those with a value of a wrong type."""
    found = Counter((r["table_name"], r["file_name"]) for r in jobs.ingest_files(spark, small_dir).collect())
    typed = Counter(("landed_customers", r["file_name"]) for r in jobs.ingest_customer_files(spark, small_dir).collect())
    typed += Counter(("landed_orders", r["file_name"]) for r in jobs.ingest_order_files(spark, small_dir).collect())
    assert set(found) == set(typed) and all(typed[k] <= n <= typed[k] * 1.1 for k, n in found.items())
