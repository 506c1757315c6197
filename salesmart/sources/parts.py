"""Keyed tables in parts, of which a change writes only those that it touches.

A table is partitioned by a hash of its key. The catalog holds one location for
each part, so a merge writes new files for the parts that hold a changed key and
then repoints these; all other files stay as they are. Each part is the old or
the new one for a reader, and superseded files stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.lakehouse import Lakehouse, _sql_str

PARTS = 32
PART = "_part"


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def read(lake: Lakehouse, name: str) -> DataFrame:
    return lake.read(name).drop(PART)


def write(lake: Lakehouse, df: DataFrame, name: str, keys: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Create a table in ``parts`` parts, or replace it."""
    path = lake.new_version(name)
    _write_files(df.withColumn(PART, _part(keys, parts)), path)
    table = lake.qualified(name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    lake.spark.sql(f"DROP TABLE IF EXISTS {table}")
    lake.spark.sql(f"CREATE TABLE {table} ({columns}, {PART} INT) USING parquet PARTITIONED BY ({PART}) "
                   f"LOCATION {_sql_str(path)} TBLPROPERTIES ('parts' = '{parts}')")
    every = " ".join(f"PARTITION ({PART} = {k}) LOCATION {_sql_str(f'{path}/{PART}={k}')}" for k in range(parts))
    lake.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {every}")
    return read(lake, name)


def _location(lake: Lakehouse, name: str, part: int) -> str:
    """Where the files of one part lie; the part's own location is listed before the table's."""
    rows = lake.spark.sql(f"DESCRIBE TABLE EXTENDED {lake.qualified(name)} PARTITION ({PART} = {part})").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def _write_files(df: DataFrame, path: str) -> None:
    df.repartition(PART).write.mode("errorifexists").partitionBy(PART).parquet(path)


def merge(lake: Lakehouse, changes: DataFrame, name: str, keys: Sequence[str],
          merged: Callable[[DataFrame, DataFrame], DataFrame], batch: str | None = None) -> dict[int, str]:
    """Replace the parts that hold a key of ``changes``; returns their numbers and new locations.

    ``merged`` takes the old rows of these parts and the changes, and gives
    the new rows. The location of a part says which ``batch`` wrote it, so a
    batch that is repeated, whole or after a failure halfway, passes over the
    parts that it has already changed. This holds until another batch is merged.
    """
    parts = int(lake.properties(name)["parts"])
    placed = changes.withColumn(PART, _part(keys, parts))
    touched = sorted(r[0] for r in placed.select(PART).distinct().collect())
    path = lake.new_version(name)
    if batch:
        path = f"{path}-{batch}"
        touched = [k for k in touched if not _location(lake, name, k).endswith(f"-{batch}/{PART}={k}")]
    if not touched:
        return {}
    old = lake.read(name).where(F.col(PART).isin(touched)).drop(PART)
    _write_files(merged(old, placed.where(F.col(PART).isin(touched)).drop(PART)).withColumn(PART, _part(keys, parts)), path)
    places = {k: f"{path}/{PART}={k}" for k in touched}
    for k, place in places.items():
        lake.spark.sql(f"ALTER TABLE {lake.qualified(name)} PARTITION ({PART} = {k}) SET LOCATION {_sql_str(place)}")
    lake.spark.catalog.refreshTable(lake.qualified(name))
    return places


def upsert(lake: Lakehouse, source: DataFrame, name: str, keys: Sequence[str]) -> dict[int, str]:
    """Put the rows of ``source`` in the place of all rows that share their keys (null equals null)."""
    def merged(old: DataFrame, new: DataFrame) -> DataFrame:
        changed = new.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return old.join(changed, same, "left_anti").unionByName(new.select(*old.columns))

    return merge(lake, source, name, keys, merged)


def put_batch(lake: Lakehouse, df: DataFrame, name: str, batch: int) -> None:
    """Make ``df`` the rows of one numbered batch of a table; a batch written before is replaced.

    The table is created on first use. Columns that it lacks are added to it.
    """
    table, path = lake.qualified(name), lake.new_version(name)
    df.write.mode("errorifexists").parquet(path)
    if not lake.exists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        lake.spark.sql(f"CREATE TABLE {table} ({columns}, {PART} INT) USING parquet PARTITIONED BY ({PART}) LOCATION {_sql_str(lake.new_version(name))}")
    known = {c.lower() for c in lake.read(name).columns}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known]
    if added:
        lake.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    lake.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({PART} = {batch}) LOCATION {_sql_str(path)}")
    lake.spark.sql(f"ALTER TABLE {table} PARTITION ({PART} = {batch}) SET LOCATION {_sql_str(path)}")
    lake.spark.catalog.refreshTable(table)
