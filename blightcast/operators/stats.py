"""Feature statistics from distributed moments: correlation, binned mutual
information, least squares and partial least squares.

Every estimator reduces the rows to model-sized moments (p x p at most) in
one aggregate; only those moments reach the Spark driver, where the small linear
algebra runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and n for every ordered pair over pairwise-complete rows.

    Built from population covariance and variances in one aggregate (no
    division inside Spark, so a constant column cannot fail the job); r is
    null with fewer than two complete rows or a zero variance.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.count(F.when(both, 1)).alias(f"n_{i}_{j}"),
                     F.covar_pop(xa, xb).alias(f"c_{i}_{j}"),
                     F.var_pop(xa).alias(f"va_{i}_{j}"), F.var_pop(xb).alias(f"vb_{i}_{j}")]
    row = df.agg(*aggs).first()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = (i, j) if i <= j else (j, i)
            n = row[f"n_{lo}_{hi}"]
            cov, va, vb = row[f"c_{lo}_{hi}"], row[f"va_{lo}_{hi}"], row[f"vb_{lo}_{hi}"]
            r = None
            if n >= 2 and va and vb and va > 0 and vb > 0:
                r = 1.0 if i == j else float(max(-1.0, min(1.0, cov / np.sqrt(va * vb))))
            out.append((a, b, r, int(n)))
    spark = df.sparkSession
    return spark.createDataFrame(out, "var_a string, var_b string, r double, n bigint")


def binned_mutual_information(df: DataFrame, features: Sequence[str], target: str,
                              fold_col: str, n_folds: int, bins: int = 10) -> DataFrame:
    """Mean over folds of the binned MI (nats) of each feature with the target.

    Bins are ``bins`` equal-width bins over each variable's overall range (last
    bin closed; a constant variable is one bin).  For fold f the MI uses the
    rows outside f: their counts are total counts minus the fold's counts, so
    all folds come from one grouped count.
    """
    cols = [*features, target]
    bounds = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()

    def binned(c: str, i: int):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None or hi == lo:
            return F.lit(0)
        return F.least(F.floor((F.col(c) - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)),
                       F.lit(bins - 1)).cast("int")

    y = binned(target, len(features))
    long = df.select(fold_col, y.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), binned(f, i).alias("_x"))
        for i, f in enumerate(features)])).alias("_f")).select(
        fold_col, "_y", F.col("_f.feature").alias("feature"), F.col("_f._x").alias("_x"))
    per_fold = long.groupBy("feature", fold_col, "_x", "_y").agg(F.count(F.lit(1)).alias("_c"))
    total = per_fold.groupBy("feature", "_x", "_y").agg(F.sum("_c").alias("_t"))
    # Each occupied cell is expanded to every fold (a narrow explode); the rows
    # outside fold f are the cell's total minus the fold's own count.
    cells = (total.withColumn(fold_col, F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
             .join(per_fold, ["feature", fold_col, "_x", "_y"], "left")
             .withColumn("_n", F.col("_t") - F.coalesce(F.col("_c"), F.lit(0)))
             .where(F.col("_n") > 0))
    from pyspark.sql import Window
    g = Window.partitionBy("feature", fold_col)
    gx = Window.partitionBy("feature", fold_col, "_x")
    gy = Window.partitionBy("feature", fold_col, "_y")
    n_all = F.sum("_n").over(g)
    term = (F.col("_n") / n_all) * F.log(F.col("_n") * n_all / (F.sum("_n").over(gx)
                                                                * F.sum("_n").over(gy)))
    per = cells.withColumn("_term", term).groupBy("feature", fold_col).agg(
        F.sum("_term").alias("_mi"))
    return per.groupBy("feature").agg((F.sum("_mi") / F.lit(float(n_folds))).alias("mi"))


def moment_matrices(df: DataFrame, features: Sequence[str], target: str):
    """(n, means, X'X centred, X'y centred, y'y centred) from one aggregate row."""
    cols = [*features, target]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.covar_pop(a, b).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    p = len(cols)
    n = row["n"]
    means = np.array([row[f"m_{i}"] or 0.0 for i in range(p)])
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c_{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = v
    scatter = cov * n
    q = len(features)
    return n, means, scatter[:q, :q], scatter[:q, q], scatter[q, q]


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> tuple[np.ndarray, float]:
    """OLS coefficients with an intercept; the minimum-norm solution when collinear."""
    n, means, xx, xy, _ = moment_matrices(df, features, target)
    coef = np.linalg.pinv(xx, rcond=1e-12) @ xy
    intercept = means[-1] - means[:-1] @ coef
    return coef, float(intercept)


def pls1_coefficients(df: DataFrame, features: Sequence[str], target: str,
                      components: int = 2) -> np.ndarray:
    """PLS1 (NIPALS) coefficients on standardised features and target.

    Standardisation uses the sample standard deviation; everything is computed
    from the centred scatter matrices, deflating ``X'X`` and ``X'y`` instead of
    the rows.
    """
    n, means, xx, xy, yy = moment_matrices(df, features, target)
    sd = np.sqrt(np.diag(xx) / max(n - 1, 1))
    sy = np.sqrt(yy / max(n - 1, 1))
    sd_safe = np.where(sd > 0, sd, 1.0)
    c = xx / np.outer(sd_safe, sd_safe)
    s = xy / sd_safe / (sy if sy > 0 else 1.0)
    p = len(features)
    W = np.zeros((p, components))
    Pm = np.zeros((p, components))
    q = np.zeros(components)
    for k in range(components):
        norm = np.linalg.norm(s)
        if norm == 0:
            break
        w = s / norm
        tt = float(w @ c @ w)
        if tt <= 0:
            break
        load = c @ w / tt
        qk = float(s @ w) / tt
        W[:, k], Pm[:, k], q[k] = w, load, qk
        # Deflate X_{k+1} = X_k - t p': update X'X and X'y without touching rows.
        ct = c @ w
        c = c - np.outer(load, ct) - np.outer(ct, load) + tt * np.outer(load, load)
        s = s - load * float(s @ w)
    used = np.any(W != 0, axis=0)
    W, Pm, q = W[:, used], Pm[:, used], q[used]
    if W.shape[1] == 0:
        return np.zeros(p)
    return W @ np.linalg.pinv(Pm.T @ W) @ q
