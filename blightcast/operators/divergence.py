"""Exact top-k most divergent pairs of histograms without forming every pair.

For a pair (a, b) with a < b, ``KL(a || b) = A_a + sum_i p_a[i] L_b[i]`` with
``A_a = sum_i p_a[i] ln p_a[i] <= 0`` and ``L_b[i] = -ln p_b[i] > 0``, so
``KL(a || b) <= A_a + max_i L_b[i]``.  A threshold ``tau`` (the k-th largest
divergence among the pairs of a bounded seed set of likely extremes) is a
lower bound on the true k-th largest value; only pairs whose bound reaches
``tau`` are then formed, through an equi-join on buckets of ``max_i L_b``.
The result is exact; the work is proportional to the pairs that survive the
bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blightcast.operators.distributions import kl_divergence

BUCKET = 0.25


def _profile(hist: DataFrame, key: str, p_col: str) -> DataFrame:
    neg_entropy = F.aggregate(F.col(p_col), F.lit(0.0), lambda acc, x: acc + x * F.log(x))
    worst = F.array_max(F.transform(F.col(p_col), lambda x: -F.log(x)))
    return hist.select(F.col(key).alias("_id"), F.col(p_col).alias("_p"),
                       neg_entropy.alias("_a"), worst.alias("_l"))


def _score(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("_id_a").alias("doc_a"), F.col("_id_b").alias("doc_b"),
                        kl_divergence(F.col("_p_a"), F.col("_p_b")).alias("kl"))


def _side(prof: DataFrame, suffix: str) -> DataFrame:
    return prof.select(*[F.col(c).alias(f"{c}_{suffix}") for c in ("_id", "_p", "_a", "_l")])


def top_kl_pairs(hist: DataFrame, key: str, k: int = 10, p_col: str = "p",
                 seed_size: int = 48) -> DataFrame:
    """The k pairs (a < b) with the largest ``KL(p_a || p_b)``, ties by (a, b); with rank."""
    prof = _profile(hist, key, p_col).cache()
    # Seed set: the most concentrated series and those with the emptiest bins.
    seeds = (prof.orderBy(F.col("_a").desc(), "_id").limit(seed_size)
             .unionByName(prof.orderBy(F.col("_l").desc(), "_id").limit(seed_size))
             .dropDuplicates(["_id"]))
    a, b = _side(seeds, "a"), _side(seeds, "b")
    seed_pairs = _score(a.join(b, F.col("_id_a") < F.col("_id_b")))
    kth = seed_pairs.orderBy(F.col("kl").desc()).limit(k).agg(
        F.count(F.lit(1)).alias("n"), F.min("kl").alias("tau")).first()
    tau = kth["tau"] if kth["n"] >= k else -math.inf
    if tau == -math.inf:
        lows = _side(prof, "a").withColumn("_bk", F.lit(0))
        highs = _side(prof, "b").withColumn("_bk", F.lit(0))
    else:
        # b lands in the bucket of its worst-bin penalty; a probes every bucket
        # whose upper edge can lift its bound A_a + L_b to tau.
        highs = _side(prof, "b").withColumn("_bk", F.floor(F.col("_l_b") / BUCKET).cast("long"))
        max_bucket = highs.agg(F.max("_bk")).first()[0]
        lows = (_side(prof, "a").where(F.col("_a_a") + F.lit((max_bucket + 1) * BUCKET) >= tau)
                .withColumn("_first", F.floor((F.lit(tau) - F.col("_a_a")) / BUCKET).cast("long"))
                .withColumn("_bk", F.explode(F.sequence(
                    F.greatest(F.col("_first"), F.lit(0).cast("long")),
                    F.greatest(F.lit(max_bucket).cast("long"), F.col("_first"))))).drop("_first"))
    cands = (lows.join(highs, "_bk").where(F.col("_id_a") < F.col("_id_b"))
             .where(F.col("_a_a") + F.col("_l_b") >= F.lit(tau)))
    scored = _score(cands).unionByName(seed_pairs).dropDuplicates(["doc_a", "doc_b"])
    top = scored.orderBy(F.col("kl").desc(), "doc_a", "doc_b").limit(k)
    w = Window.orderBy(F.col("kl").desc(), "doc_a", "doc_b")
    # At most k rows remain, so the ordered window is cheap.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_a", "doc_b", "kl")
