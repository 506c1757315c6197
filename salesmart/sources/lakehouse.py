"""Catalog tables of one namespace: scans, full replaces, upserts and layout.

There is no table format with a transaction log here, only Parquet and the
Spark catalog. Every write therefore goes to a fresh version folder under the
table's folder, and the catalog entry is repointed to it only after the
write succeeded. A reader sees the old version or the new one, never a mix,
and a table may be rewritten from a plan that reads it (upsert), because the
old files stay in place. Superseded versions are kept, as a table format
would keep old snapshots; removing them is left to the owner of the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root, default_partitions

CHANGE_TRACKING = "delta.enableChangeDataFeed"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clustered(df: DataFrame, cols: Sequence[str], num_files: int | None = None) -> DataFrame:
    """Lay rows out range-ordered by ``cols`` across and within files.

    Files then hold disjoint key ranges, so min/max statistics let filters on
    the leading column skip whole files.
    """
    if not cols:
        return df
    keys = [F.col(c).asc_nulls_first() for c in cols]
    ranged = df.repartitionByRange(num_files, *keys) if num_files else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


class Lakehouse:
    """The tables of one catalog namespace, stored under ``root/namespace``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
                  f"LOCATION {_sql_str(self.root + '/' + namespace)}")

    @staticmethod
    def default_root(spark: SparkSession) -> str:
        """Table storage under the session's shared checkpoint folder."""
        return checkpoint_root(spark).rstrip("/") + "/salesmart-tables"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Lakehouse:
        """A new namespace under the default table storage."""
        return cls(spark, cls.default_root(spark), f"{label}_{uuid.uuid4().hex[:10]}")

    # --- names and scans -------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def list_tables(self, prefix: str = "", exclude_suffixes: Iterable[str] = ()) -> list[str]:
        """Sorted table names starting with ``prefix``, views excluded."""
        names = [t.name for t in self.spark.catalog.listTables(self.namespace)
                 if not t.isTemporary and t.tableType != "VIEW" and t.name.startswith(prefix)]
        return sorted(n for n in names if not any(n.endswith(s) for s in exclude_suffixes))

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"]: r["value"] for r in rows if not r["key"].startswith("transient_")}

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    # --- writes ------------------------------------------------------------
    def new_version(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}/v-{uuid.uuid4().hex}"

    def write_version(self, df: DataFrame, name: str, cluster_cols: Sequence[str] = ()) -> str:
        """Write ``df`` to a new version folder of ``name`` and return its path.

        A clustered write samples its input for the range bounds before
        writing it, so the input is persisted (memory, spilling to disk) for
        the two passes instead of being computed twice.
        """
        path = self.new_version(name)
        if not cluster_cols:
            df.write.mode("errorifexists").parquet(path)
            return path
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clustered(kept, cluster_cols).write.mode("errorifexists").parquet(path)
        finally:
            kept.unpersist()
        return path

    def division(self, name: str) -> tuple[str, str] | None:
        """The number of files and the key by which a table is divided, if it is."""
        rows = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()}
        return (rows["Num Buckets"], rows["Bucket Columns"]) if "Num Buckets" in rows else None

    def replace_divided(self, df: DataFrame, name: str, by: str, sort_cols: Sequence[str] = (),
                        properties: Mapping[str, str] | None = None,
                        derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Replace ``name`` with ``df``, its rows divided among files by a hash of ``by`` and sorted within them.

        Joins and sums by this key then read the table where it lies, without
        a shuffle, and a filter on one key reads one file. ``derive`` adds
        columns made from the others once the rows are where they belong, so
        that these columns are not moved.
        """
        path, written, files = self.new_version(name), f"{name}_{uuid.uuid4().hex}", default_partitions(self.spark)
        divided = df.repartition(files, by)
        ((derive(divided) if derive else divided).write.bucketBy(files, by).sortBy(*(sort_cols or (by,))).format("parquet")
           .option("path", path).saveAsTable(self.qualified(written)))
        if self.exists(name) and self.read(name).schema == self.read(written).schema and self.division(name) == self.division(written):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION {_sql_str(path)}")
            self.spark.sql(f"DROP TABLE {self.qualified(written)}")  # the entry only, the files stay
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.sql(f"ALTER TABLE {self.qualified(written)} RENAME TO {self.qualified(name)}")
        self.spark.catalog.refreshTable(self.qualified(name))
        self._set_properties(name, properties)
        return self.read(name)

    def _set_properties(self, name: str, properties: Mapping[str, str] | None) -> None:
        if properties:
            props = ", ".join(f"{_sql_str(k)} = {_sql_str(v)}" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({props})")

    def point(self, name: str, path: str, comment: str | None = None,
              properties: Mapping[str, str] | None = None) -> None:
        """Make ``name`` read the files at ``path``; metadata is (re)applied.

        New columns are added to the catalog entry, behind the others, and it is
        then repointed, so that the table is there throughout. Only columns
        that are gone or have another type replace the entry, and files that
        are no longer divided by a key.
        """
        q = self.qualified(name)
        new_schema = self.spark.read.parquet(path).schema
        known = {f.name: f for f in self.read(name).schema} if self.exists(name) else {}
        if known and {f.name: f for f in new_schema if f.name in known} == known and not self.division(name):
            added = [f"`{f.name}` {f.dataType.simpleString()} COMMENT {_sql_str(f.metadata.get('comment', ''))}" for f in new_schema if f.name not in known]
            if added:
                self.spark.sql(f"ALTER TABLE {q} ADD COLUMNS ({', '.join(added)})")
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_str(path)}")
            self.spark.catalog.refreshTable(q)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {q}")
            self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION {_sql_str(path)}")
        if comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {q} IS {_sql_str(comment)}")
        self._set_properties(name, properties)

    def replace(self, df: DataFrame, name: str, cluster_cols: Sequence[str] = (),
                comment: str | None = None, properties: Mapping[str, str] | None = None,
                column_comments: Mapping[str, str] | None = None) -> DataFrame:
        """Replace data and schema of ``name`` with ``df``; returns the table."""
        for col, text in (column_comments or {}).items():
            df = df.withMetadata(col, {**df.schema[col].metadata, "comment": text})
        path = self.write_version(df, name, cluster_cols)
        self.point(name, path, comment, properties)
        return self.read(name)

    def upsert(self, source: DataFrame, name: str, key: str, cluster_cols: Sequence[str] = (),
               unique: bool = False, divide_by: str | None = None,
               derive: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Merge ``source`` into ``name`` by ``key``: matched keys are replaced
        whole, new keys inserted, nothing deleted. The table is created on
        first use. Returns the number of source rows; raises ValueError, and
        writes nothing, if a key is NULL or occurs more than once. ``unique``
        says that the source was made with one row per key, which spares this check.
        ``divide_by`` stores the table as :meth:`replace_divided` does, and
        ``derive`` adds the columns that the source rows still lack.
        """
        if unique:
            rows = source.count()
        else:
            seen = source.groupBy(key).count().agg(
                F.coalesce(F.sum("count"), F.lit(0)).alias("rows"), F.count_if(F.col(key).isNull()).alias("nulls"),
                F.count_if(F.col("count") > 1).alias("repeated")).first()
            if seen["nulls"] or seen["repeated"]:
                raise ValueError(f"upsert into {name}: {key} is NULL or repeated in the source")
            rows = seen["rows"]
        new_divided = divide_by and not self.exists(name)
        incoming = derive(source) if derive and not new_divided else source
        if self.exists(name):
            target = self.read(name)
            kept = target.join(source.select(key), key, "left_anti")
            merged = kept.unionByName(incoming.select(*target.columns))
            props = self.properties(name)
        else:
            merged, props = incoming, None
        if divide_by:
            self.replace_divided(merged, name, divide_by, cluster_cols, props, derive if new_divided else None)
        else:
            self.replace(merged, name, cluster_cols, properties=props)
        return rows

    def append_new(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not yet in ``name`` (created on first use).

        Appending adds files to the current version, so a replay of the same
        rows after a failure adds only what is still missing.
        """
        if not self.exists(name):
            self.replace(df, name)
            return
        fresh = df.join(self.read(name).select(*keys), list(keys), "left_anti")
        fresh.write.mode("append").parquet(self.location(name))
        self.spark.catalog.refreshTable(self.qualified(name))

    def write_bronze(self, df: DataFrame, name: str, date_cols: Sequence[str] = ()) -> DataFrame:
        """Land a raw table: parse ``date_cols`` from ``yyyy-MM-dd`` text
        (unparseable text becomes NULL), then replace data and schema."""
        for c in date_cols:
            df = df.withColumn(c, F.try_to_date(F.col(c).cast("string"), "yyyy-MM-dd"))
        return self.replace(df, name)

    def analyze(self, name: str) -> None:
        self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS FOR ALL COLUMNS")
