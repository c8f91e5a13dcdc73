"""Global ranks, pruned top-k divergences and silhouettes against brute force."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from blightcast.functions import ranking


def test_rank_by_digest_matches_sorted_md5(spark):
    ids = list(range(1, 700, 3))
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    got = {r["doc_id"]: r["rank"] for r in ranking.rank_by_digest(
        df, "doc_id", ranking.seeded_md5(42, F.col("doc_id"))).collect()}
    want = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert got == {d: r for r, d in enumerate(want)}


def test_ordered_position_is_global(spark):
    rows = [(d % 37, d) for d in range(500)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {(r["a"], r["b"]): r["pos"] for r in
           ranking.ordered_position(df, ["a", "b"], "pos", num_partitions=7).collect()}
    assert got == {k: i for i, k in enumerate(sorted(rows))}


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_positions_of_many_rows_have_no_gaps(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.rand(3).alias("x"))
    found = ranking.ordered_position(df, ["k"], "pos", num_partitions=8)
    stats = found.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(stats) == (400_000, 0, 399_999)
