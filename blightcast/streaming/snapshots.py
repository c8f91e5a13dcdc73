"""Idempotent key-based merge targets for micro-batches.

``BucketedTable`` keeps a table as key buckets plus one manifest per committed
epoch; a micro-batch rewrites only the buckets its keys touch.  Re-running an
epoch after a failure rebuilds those buckets from the same inputs, so a
restart neither loses nor double-counts rows.  ``upsert`` and
``replace_groups`` are the two merge rules used by the streaming jobs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def upsert(previous: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``previous`` with the same keys."""
    if previous is None:
        return updates
    kept = previous.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*previous.columns))


def replace_groups(previous: DataFrame | None, updates: DataFrame, group: str, version: str
                   ) -> DataFrame:
    """Whole groups of ``updates`` replace older groups; an older group changes nothing.

    Both sides carry ``version`` on every row of a group.  For each group the
    side with the greater version wins as a whole, so rows that disappear in
    a newer delivery disappear from the table too.
    """
    if previous is None:
        return updates
    old_v = previous.groupBy(group).agg(F.max(version).alias("_old"))
    new_v = updates.groupBy(group).agg(F.max(version).alias("_new"))
    winners = old_v.join(new_v, group, "full_outer")
    take_new = winners.where(F.col("_old").isNull() | (F.col("_new") > F.col("_old"))).select(group)
    take_old = winners.where(F.col("_new").isNull() | (F.col("_new") <= F.col("_old"))).select(group)
    return (previous.join(take_old, group, "left_semi")
            .unionByName(updates.select(*previous.columns).join(take_new, group, "left_semi")))


class BucketedTable:
    """A key-bucketed table whose micro-batch merges rewrite only touched buckets.

    Each rewrite of a bucket goes to a fresh folder
    ``<base>/data/bucket=<b>/<epoch>-<attempt>``; a manifest per committed epoch
    (``<base>/_manifest/<epoch>.json``) names the folder of every bucket.  A
    batch reads the previous manifest, rewrites only the buckets its keys hash
    to, and writes its manifest last.  Replaying an epoch after a failure builds
    new folders from the same inputs and overwrites only that epoch's manifest.
    """

    def __init__(self, spark: SparkSession, base: str, key: str, buckets: int = 64):
        self.spark, self.base, self.key, self.buckets = spark, base, key, buckets

    def bucket_of(self, col):
        return F.pmod(F.xxhash64(col), F.lit(self.buckets))

    def _manifest_dir(self) -> str:
        return os.path.join(self.base, "_manifest")

    def manifest(self, before: int | None = None) -> dict[str, str]:
        import json
        fs, p, jvm = _fs(self.spark, self._manifest_dir())
        if not fs.exists(p):
            return {}
        epochs = sorted(int(s.getPath().getName().split(".")[0]) for s in fs.listStatus(p)
                        if s.getPath().getName().endswith(".json"))
        if before is not None:
            epochs = [e for e in epochs if e < before]
        if not epochs:
            return {}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(
            os.path.join(self._manifest_dir(), f"{epochs[-1]}.json")))
        try:
            text = bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
        return dict(json.loads(text))

    def read(self, schema: str, manifest: dict[str, str] | None = None) -> DataFrame:
        m = self.manifest() if manifest is None else manifest
        if not m:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*m.values())

    def merge(self, epoch: int, updates: DataFrame, combine) -> None:
        """Rewrite the buckets touched by ``updates`` with ``combine(previous_rows, updates)``."""
        import json
        import uuid
        prev = self.manifest(before=epoch)
        touched = sorted(r[0] for r in updates.select(
            self.bucket_of(F.col(self.key)).alias("_b")).distinct().collect())
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in updates.schema.fields)
        old_paths = [prev[str(b)] for b in touched if str(b) in prev]
        old = self.spark.read.schema(schema).parquet(*old_paths) if old_paths else None
        merged = combine(old, updates).withColumn("_bucket", self.bucket_of(F.col(self.key)))
        attempt = uuid.uuid4().hex[:12]
        stage = os.path.join(self.base, "data", f"_stage-{epoch}-{attempt}")
        merged.write.mode("errorifexists").partitionBy("_bucket").parquet(stage)
        fs, _, jvm = _fs(self.spark, stage)
        new = dict(prev)
        for b in touched:
            target = os.path.join(self.base, "data", f"bucket={b}", f"{epoch}-{attempt}")
            src = jvm.org.apache.hadoop.fs.Path(os.path.join(stage, f"_bucket={b}"))
            dst = jvm.org.apache.hadoop.fs.Path(target)
            fs.mkdirs(dst.getParent())
            if fs.exists(src):
                fs.rename(src, dst)
            else:
                # Every row of the bucket was removed: an empty version.
                self.spark.createDataFrame([], schema).write.parquet(target)
            new[str(b)] = target
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self._manifest_dir()))
        out = fs.create(jvm.org.apache.hadoop.fs.Path(
            os.path.join(self._manifest_dir(), f"{epoch}.json")), True)
        try:
            out.write(bytearray(json.dumps(new, sort_keys=True), "utf-8"))
        finally:
            out.close()
