"""Parquet tables in hash buckets of a key, whose loads rewrite only the buckets they touch.

Every load writes the new contents of its buckets to a folder of its own, then a manifest
that says in which folder each bucket's current rows lie. A reader follows one manifest, so
it sees all of a load or nothing: a load that fails leaves the last version as it was, and
earlier versions stay readable.

::

    <path>/data/load=<n>-<random>/bucket=<b>/*.parquet
    <path>/versions/<n>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 32


class BucketTable:
    """One bucketed table. ``buckets`` counts for a new table; a stored one keeps its number."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.key = spark, path, key
        self._manifests: dict[str, dict] = {}  # as read; they never change
        found = self.versions()
        self.buckets = found[-1]["count"] if found else buckets

    def _files(self, folder: str) -> tuple:
        """A folder of the table with its file system, and the names in it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return path, fs, sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def versions(self) -> list[dict]:
        """The manifests of all complete loads, in order: ``version``, ``load`` (its name), ``schema``,
        ``count`` of buckets and ``buckets`` (the folder of each that has rows)."""
        jvm = self.spark.sparkContext._jvm
        path, fs, names = self._files("versions")
        names = [name for name in names if name.endswith(".json")]
        for name in names:
            if name not in self._manifests:
                stream = fs.open(jvm.org.apache.hadoop.fs.Path(path, name))
                self._manifests[name] = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                stream.close()
        return [self._manifests[name] for name in names]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """The rows of a version (the last one by default), or of some of its buckets; None if there is no version."""
        found = [m for m in self.versions() if version in (None, m["version"])]
        return self._read(found[-1], buckets) if found else None

    def _read(self, manifest: dict, buckets: list[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(manifest["schema"])
        wanted = manifest["buckets"].items() if buckets is None else [
            (str(b), manifest["buckets"][str(b)]) for b in buckets if str(b) in manifest["buckets"]]
        paths = [f"{self.path}/data/load={load}/bucket={b}" for b, load in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def rewrite(self, keys: DataFrame, change: Callable[[DataFrame | None], DataFrame], load: str,
                dealt: bool = False) -> bool:
        """Give the buckets of ``keys`` new contents: what ``change`` makes of their stored rows (None
        for a new table). It must leave the rows of other keys as they are.

        ``load`` names this load. One that is stored already is not repeated; returns whether
        anything was written. With ``dealt``, the new contents have their bucket as column
        ``bucket`` and lie together by it, so they are written without another shuffle.
        """
        stored = self.versions()
        if any(m["load"] == load for m in stored):
            return False
        touched = [r[0] for r in keys.select(self.bucket()).distinct().collect()]  # at most one row for each bucket
        rows = change(self._read(stored[-1], touched) if stored else None)
        number = stored[-1]["version"] + 1 if stored else 1
        folder = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        placed = rows if dealt else rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(f"{self.path}/data/load={folder}")
        written = [name.partition("=")[2] for name in self._files(f"data/load={folder}")[2] if name.startswith("bucket=")]
        kept = {b: f for b, f in stored[-1]["buckets"].items() if int(b) not in touched} if stored else {}
        self._publish({"version": number, "load": load, "count": self.buckets, "schema": (rows.drop("bucket") if dealt else rows).schema.jsonValue(),
                       "buckets": kept | dict.fromkeys(written, folder)})
        return True

    def _publish(self, manifest: dict) -> None:
        """Write the manifest under a passing name and rename it, which fails if another load came first."""
        jvm = self.spark.sparkContext._jvm
        path, fs, _ = self._files("versions")
        draft, final = (jvm.org.apache.hadoop.fs.Path(path, name) for name in (
            f"draft-{uuid.uuid4().hex}", f"{manifest['version']:06d}.json"))
        out = fs.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another load wrote version {manifest['version']} of {self.path}")

    def replace(self, keys: DataFrame, rows: DataFrame, load: str) -> bool:
        """Swap all rows of the given distinct keys for ``rows``, as a set (see :meth:`rewrite`)."""
        def swap(stored: DataFrame | None) -> DataFrame:
            if stored is None:
                return rows
            return stored.join(keys.select(self.key), self.key, "left_anti").select(rows.columns).unionByName(rows)

        return self.rewrite(keys, swap, load)
