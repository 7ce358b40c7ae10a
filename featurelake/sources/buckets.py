"""Tables kept in key buckets, so that a change rewrites only the buckets that it touches.

Rows are dealt to buckets by the hash of their key.  A manifest names the folder that each bucket is in; a
merge writes new folders for the buckets that it touches and then a new manifest.  Readers take the newest manifest, so they see a merge
whole or not at all, and a merge that was stopped leaves nothing in force.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.sources.sinks import remove_version

BUCKETS = 64
MANIFESTS = "_manifests"


class BucketedTable:
    """The table at ``path``; ``buckets`` counts when it is first written."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self._replaced: list[list[str]] = []
        self._written: set[str] = set()

    def _fs(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def manifest(self) -> dict | None:
        """``number``, ``buckets`` and ``folders`` (by bucket) of the newest manifest; None if nothing was ever written."""
        fs, folder = self._fs(f"{self.path}/{MANIFESTS}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        finished = sorted(n for n in names if n.endswith(".json"))
        if not finished:
            return None
        return json.loads(self.spark.read.text(f"{self.path}/{MANIFESTS}/{finished[-1]}", wholetext=True).collect()[0][0])

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None if there are no such buckets."""
        manifest = self.manifest()
        folders = [f for b, f in (manifest["folders"] if manifest else {}).items() if buckets is None or int(b) in buckets]
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in sorted(folders)]) if folders else None

    def merge(self, rows: DataFrame, keys: list[str], combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Rewrite the buckets of ``rows`` as ``combine`` (stored rows of these buckets or None, new rows) says.

        ``combine`` must keep the keys.  Folders that this object wrote are removed once two newer manifests no longer name them.
        """
        manifest = self.manifest() or {"number": 0, "buckets": self.buckets, "folders": {}}
        bucket = F.pmod(F.xxhash64(*keys), F.lit(manifest["buckets"])).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # at most one row for each bucket
        if not touched:
            return
        version = f"{manifest['number'] + 1:012d}-{uuid.uuid4().hex}"
        merged = combine(self.read(touched), rows).withColumn("__bucket", bucket)
        merged.hint("rebalance", "__bucket").write.partitionBy("__bucket").parquet(f"{self.path}/{version}")
        fs, folder = self._fs(f"{self.path}/{version}")
        found = {f.getPath().getName().partition("=")[2]: f"{version}/{f.getPath().getName()}" for f in fs.listStatus(folder) if "=" in f.getPath().getName()}
        kept = {b: f for b, f in manifest["folders"].items() if int(b) not in touched}
        self._write_manifest({"number": manifest["number"] + 1, "buckets": manifest["buckets"], "folders": kept | found}, version)
        self._written |= set(found.values())
        self._replaced.append([f for b, f in manifest["folders"].items() if int(b) in touched and f in self._written])
        if len(self._replaced) > 1:  # a reader may still be at the manifest before
            for old in self._replaced.pop(0):
                remove_version(self.spark, f"{self.path}/{old}")

    def _write_manifest(self, manifest: dict, version: str) -> None:
        fs, unfinished = self._fs(f"{self.path}/{MANIFESTS}/{version}.unfinished")
        out = fs.create(unfinished)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        fs.rename(unfinished, self._fs(f"{self.path}/{MANIFESTS}/{version}.json")[1])
