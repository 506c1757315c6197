"""A keyed table whose earlier versions stay readable until they are expired.

Versions share the files of the parts that did not change between them, so a
version costs no more than its changes, and expiring it removes only files that
no kept version needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from salesmart.sources import parts
from salesmart.sources.lakehouse import Lakehouse


class VersionedTable:
    """Versions, from 0, that one run writes. Readers of the catalog see the latest."""

    def __init__(self, lake: Lakehouse, name: str, keys: Sequence[str], first: DataFrame):
        self.lake, self.name, self.keys, self.schema = lake, name, list(keys), first.schema
        parts.write(lake, first, name, keys)
        root = lake.location(name)
        self.versions: list[dict[int, str] | None] = [{k: f"{root}/{parts.PART}={k}" for k in range(parts.PARTS)}]

    def change(self, touched: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Add a version in which the parts that hold a key of ``touched`` are merged anew."""
        self.versions.append({**self.versions[-1], **parts.merge(self.lake, touched, self.name, self.keys, merged)})

    def read(self, version: int) -> DataFrame:
        places = self.versions[version]
        if places is None:
            raise LookupError(f"version {version} of {self.name} has expired")
        files = [place for place in places.values() if self._exists(place)]
        spark = self.lake.spark
        return spark.read.schema(self.schema).parquet(*files) if files else spark.createDataFrame([], self.schema)

    def expire(self, keep: int = 2) -> list[str]:
        """Remove all but the ``keep`` newest versions (at least 1); returns the folders removed.

        Versions are given up first and files removed afterwards, so a failure
        leaves files behind but harms no kept version.
        """
        old = self.versions[:-max(1, keep)]
        kept = {place for places in self.versions[len(old):] for place in places.values()}
        gone = sorted({place for places in old if places for place in places.values()} - kept)
        self.versions[:len(old)] = [None] * len(old)
        return [place for place in gone if self._folder(place)[0].delete(self._folder(place)[1], True)]

    def _folder(self, place: str):
        context = self.lake.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(place)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def _exists(self, place: str) -> bool:
        system, path = self._folder(place)
        return system.exists(path)
