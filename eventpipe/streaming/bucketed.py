"""Keyed tables in buckets, of which an update rewrites only those that it changes.

Rows lie in Parquet folders by the hash of their key.  A version of the table is one small file that names the current folder
of each bucket, so readers see all of an update or nothing, and a running query keeps reading the version it began
with.  Versions are numbered, and no number is given twice: of two updates at the same time the slower one is
repeated on top of the other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.operators.upsert import latest_per_key, upsert
from eventpipe.streaming.files import file_system, move_new, remove


def _same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])


class BucketedTable:
    """A table with one or more rows for each value of ``keys``.

    ``buckets`` counts when the table is first written; later the table knows its own number.  A bucket should be what one
    task can rewrite, some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        #: Folders written by this object, and those of them that the previous version still names but not the newest.
        self.made: set[str] = set()
        self.replaced: set[str] = set()

    def version(self) -> tuple[int, dict | None]:
        """Number and contents of the newest version; -1 and None before the first."""
        jvm, folder, fs = file_system(self.spark, f"{self.path}/versions")
        if not fs.exists(folder):
            return -1, None
        newest = max((int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit()), default=-1)
        if newest < 0:
            return -1, None
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{newest:012d}"))
        try:
            return newest, json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The rows of the newest version, or of some of its buckets; None before the first version."""
        _, version = self.version()
        return None if version is None else self._rows(version, buckets)

    def _rows(self, version: dict, buckets: list[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(version["schema"])
        folders = [f"{self.path}/{folder}" for bucket, folder in sorted(version["folders"].items())
                   if buckets is None or int(bucket) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int").alias("bucket")

    def _touched(self, rows: DataFrame, count: int) -> list[int]:
        return [r[0] for r in rows.select(self._bucket(count)).distinct().collect()]

    def create(self, rows: DataFrame) -> None:
        """Write the first version, unless there is one."""
        if self.version()[1] is None:
            self._commit(-1, {"buckets": self.buckets, "schema": rows.schema.jsonValue(), "folders": {}}, rows, [])

    def change(self, rows: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Rewrite the buckets in which the keys of ``rows`` lie.

        ``apply(stored, rows)`` gets all stored rows of these buckets and returns what they shall hold.  It is repeated if another
        writer changed the table meanwhile.
        """
        while True:
            number, version = self.version()
            touched = self._touched(rows, version["buckets"])
            if not touched or self._commit(number, version, apply(self._rows(version, touched), rows), touched):
                return

    def upsert(self, rows: DataFrame, order_by: list[str], only_known: bool = False) -> None:
        """Keep for each key the row with the greatest ``order_by``, of the stored and the new ones.

        Rows that are not newer than the stored ones take no part, so a repeated batch writes nothing.  ``only_known``
        leaves out new keys.
        """
        _, version = self.version()
        newest = latest_per_key(rows, self.keys, order_by).persist()
        try:
            stored = self._rows(version, self._touched(newest, version["buckets"])).select(
                *self.keys, F.struct(*order_by).alias("_stored"))
            newer = newest.join(stored, _same_keys(newest, stored, self.keys), "inner" if only_known else "left").where(
                F.col("_stored").isNull() | (F.struct(*(newest[c] for c in order_by)) > F.col("_stored")))
            newer = newer.select(*(newest[c] for c in newest.columns)).persist()
            try:
                self.change(newer, lambda held, new: upsert(held, new, self.keys, order_by))
            finally:
                newer.unpersist()
        finally:
            newest.unpersist()

    def _commit(self, number: int, version: dict, rows: DataFrame, touched: list[int]) -> bool:
        """Write ``rows`` in place of the ``touched`` buckets as the version after ``number``; False if that exists."""
        folder = f"data/{uuid.uuid4().hex[:12]}"
        names = [f.name for f in T.StructType.fromJson(version["schema"])]
        rows.select(*names, self._bucket(version["buckets"])).repartition("bucket").write.partitionBy("bucket").parquet(
            f"{self.path}/{folder}")
        jvm, data, fs = file_system(self.spark, f"{self.path}/{folder}")
        own = {s.getPath().getName().split("=")[1]: f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(data) if s.isDirectory()}
        kept = {b: f for b, f in version["folders"].items() if int(b) not in touched}
        aside = f"{self.path}/versions/_{uuid.uuid4().hex[:12]}"
        out = fs.create(jvm.org.apache.hadoop.fs.Path(aside), False)
        try:
            out.write(bytearray(json.dumps(version | {"folders": kept | own}).encode()))
        finally:
            out.close()
        if not move_new(self.spark, aside, f"{self.path}/versions/{number + 1:012d}"):
            remove(self.spark, aside)
            remove(self.spark, f"{self.path}/{folder}")
            return False
        for old in self.replaced:
            remove(self.spark, f"{self.path}/{old}")
        self.replaced = (set(version["folders"].values()) - set(kept.values())) & self.made
        self.made = (self.made | set(own.values())) - self.replaced
        return True

    def unused_folders(self) -> list[str]:
        """Data folders that the newest version doesn't name, such as those replaced in earlier runs.

        An update removes what the same object wrote and replaced two versions ago.  Deleting the others is left to whoever knows
        that no query reads them any more.
        """
        _, data, fs = file_system(self.spark, f"{self.path}/data")
        named = set((self.version()[1] or {"folders": {}})["folders"].values())
        found = [f"data/{d.getPath().getName()}/{b.getPath().getName()}" for d in (fs.listStatus(data) if fs.exists(data) else [])
                 for b in fs.listStatus(d.getPath()) if b.isDirectory()]
        return sorted(f"{self.path}/{f}" for f in found if f not in named)
