"""Time-series operators over bounded, irregular per-series panels.

All windows are partitioned by the series (or location) key.  Where a
single location can hold a large share of all rows, the ordered work runs on
its distinct dates only (a calendar-bounded set) and results are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightcast.functions.dates import day_number


def mask_large_gaps(df: DataFrame, location_cols: Sequence[str], date_col: str, tie_col: str,
                    value_cols: Sequence[str], gap_days: int = 30) -> DataFrame:
    """Null ``value_cols`` at a row that follows the previous row of its location by > gap.

    Rows of a location are ordered by (date, tie).  ``gap_days`` (the output
    column) is the difference to the previous row's date, null for the first
    row.  The lag runs over the distinct dates of each location, so a location
    with very many rows never lands in a single ordered task.
    """
    loc = list(location_cols)
    per_date = df.groupBy(*loc, date_col).agg(F.min(tie_col).alias("_first_tie"))
    w = Window.partitionBy(*loc).orderBy(date_col)
    per_date = per_date.withColumn("_prev_date", F.lag(date_col, 1).over(w))
    joined = df.join(per_date, [*loc, date_col])
    gap = F.when(F.col(tie_col) > F.col("_first_tie"), F.lit(0)).otherwise(
        F.datediff(F.col(date_col), F.col("_prev_date")))
    out = joined.withColumn("gap_days", gap.cast("int"))
    for c in value_cols:
        out = out.withColumn(c, F.when(F.coalesce(F.col("gap_days") > gap_days, F.lit(False)),
                                       F.lit(None).cast("double")).otherwise(F.col(c)))
    return out.drop("_first_tie", "_prev_date")


def daily_calendar(df: DataFrame, key: str, date_col: str, day_col: str = "day") -> DataFrame:
    """One row per key and calendar day from its first to its last date, with ``measured``."""
    spans = df.groupBy(key).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = spans.select(key, F.explode(F.sequence("_lo", "_hi")).alias(day_col))
    return days.join(df.withColumnRenamed(date_col, day_col).withColumn("measured", F.lit(True)),
                     [key, day_col], "left").fillna(False, subset=["measured"])


def carry_forward_inside(df: DataFrame, key: str, day_col: str, cols: Sequence[str]) -> DataFrame:
    """On unmeasured days, carry each column's last value forward only across interior gaps."""
    before = Window.partitionBy(key).orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(day_col).rowsBetween(0, Window.unboundedFollowing)
    out = df
    for c in cols:
        prev = F.last(F.col(c), ignorenulls=True).over(before)
        later = F.first(F.col(c), ignorenulls=True).over(after)
        out = out.withColumn(c, F.when(F.col("measured"), F.col(c))
                             .when(later.isNotNull(), prev))
    return out


def interpolate_inside(df: DataFrame, key: str, day_col: str, cols: Sequence[str]) -> DataFrame:
    """Fill days between two known values on a straight line in days; never extrapolate."""
    before = Window.partitionBy(key).orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(day_col).rowsBetween(0, Window.unboundedFollowing)
    t = day_number(F.col(day_col))
    out = df
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v")))
        p = F.last(known, ignorenulls=True).over(before)
        n = F.first(known, ignorenulls=True).over(after)
        out = out.withColumn(f"_p_{c}", p).withColumn(f"_n_{c}", n)
        span = F.col(f"_n_{c}.t") - F.col(f"_p_{c}.t")
        frac = F.when(span > 0, (t - F.col(f"_p_{c}.t")) / span).otherwise(F.lit(0.0))
        line = F.col(f"_p_{c}.v") + frac * (F.col(f"_n_{c}.v") - F.col(f"_p_{c}.v"))
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.col(c))
                             .when(F.col(f"_p_{c}").isNotNull() & F.col(f"_n_{c}").isNotNull(),
                                   line)).drop(f"_p_{c}", f"_n_{c}")
    return out


def _bspline_basis(t: np.ndarray, k: int, x: np.ndarray) -> np.ndarray:
    """Cox-de Boor B-spline basis matrix (len(x) x n_coef) for knots ``t``, degree ``k``."""
    n = len(t) - k - 1
    xx = np.clip(x, t[k], t[n])
    basis = np.zeros((len(xx), len(t) - 1))
    for i in range(len(t) - 1):
        if t[i] < t[i + 1]:
            basis[:, i] = (xx >= t[i]) & (xx < t[i + 1])
    last = np.where(t[:-1] < t[1:])[0][-1]
    basis[xx == t[n], last] = 1.0
    for d in range(1, k + 1):
        nxt = np.zeros((len(xx), len(t) - 1 - d))
        for i in range(len(t) - 1 - d):
            left = t[i + d] - t[i]
            right = t[i + d + 1] - t[i + 1]
            if left > 0:
                nxt[:, i] += (xx - t[i]) / left * basis[:, i]
            if right > 0:
                nxt[:, i] += (t[i + d + 1] - xx) / right * basis[:, i + 1]
        basis = nxt
    return basis[:, :n]


def interpolating_spline(x: np.ndarray, y: np.ndarray, k: int, at: np.ndarray) -> np.ndarray:
    """Evaluate the degree-``k`` interpolating B-spline through (x, y) at ``at``.

    Knots follow the usual interpolation rule: data points for odd degree,
    midpoints between data points for even degree, with ``k + 1`` repeated end
    knots.  With ``len(x) <= k`` it falls back to straight lines.
    """
    if len(x) <= k:
        return np.interp(at, x, y)
    if k % 2 == 1:
        inner = x[(k + 1) // 2: len(x) - (k + 1) // 2]
    else:
        mids = (x[1:] + x[:-1]) / 2.0
        inner = mids[k // 2 - 1 + 1: len(mids) - (k // 2)] if k > 0 else x[1:-1]
    t = np.r_[[x[0]] * (k + 1), inner, [x[-1]] * (k + 1)]
    coef = np.linalg.solve(_bspline_basis(t, k, x), y)
    return _bspline_basis(t, k, at) @ coef


def spline_fill(df: DataFrame, key: str, day_col: str, cols: Sequence[str],
                order: int = 2) -> DataFrame:
    """Fill interior gaps of each series with an order-k interpolating spline.

    Known points are days with a non-null value; they keep their values.  Days
    outside the first..last known point stay null.  Runs per series with
    ``applyInPandas`` (a series is one field-season, so groups are small).
    """
    schema = df.schema
    cols = list(cols)

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(day_col).reset_index(drop=True)
        t = pd.to_datetime(pdf[day_col]).map(lambda d: d.toordinal()).to_numpy(dtype=float)
        for c in cols:
            v = pdf[c].to_numpy(dtype=float)
            known = ~np.isnan(v)
            if known.sum() >= 2:
                xs, ys = t[known], v[known]
                inside = (~known) & (t > xs[0]) & (t < xs[-1])
                if inside.any():
                    v[inside] = interpolating_spline(xs, ys, order, t[inside])
            pdf[c] = v
        return pdf

    return df.groupBy(key).applyInPandas(fill, schema=schema)


def trailing_mean_varwidth(df: DataFrame, key: str, order_col: str,
                           specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Trailing means whose width differs per series.

    ``specs``: (output, value column, width expression of the series length
    ``_n``).  Each output is the mean of non-null values among the current row
    and up to width - 1 preceding rows, null where the current value is null.
    Running sums and counts are differenced against the row ``width`` places
    earlier, found by an equi-join on (key, row number).
    """
    w = Window.partitionBy(key).orderBy(order_col)
    run = Window.partitionBy(key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    base = (df.withColumn("_rn", F.row_number().over(w))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key))))
    values = sorted({v for _, v, _ in specs})
    for v in values:
        base = (base.withColumn(f"_s_{v}", F.sum(F.coalesce(F.col(v), F.lit(0.0))).over(run))
                .withColumn(f"_c_{v}", F.count(F.col(v)).over(run)))
    out = base
    for name, v, width in specs:
        out = out.withColumn(f"_w_{name}", width)
        earlier = base.select(key, F.col("_rn").alias(f"_rn_{name}"),
                              F.col(f"_s_{v}").alias(f"_es_{name}"),
                              F.col(f"_c_{v}").alias(f"_ec_{name}"))
        out = out.withColumn(f"_rn_{name}", F.col("_rn") - F.col(f"_w_{name}")).join(
            earlier, [key, f"_rn_{name}"], "left")
        s = F.col(f"_s_{v}") - F.coalesce(F.col(f"_es_{name}"), F.lit(0.0))
        c = F.col(f"_c_{v}") - F.coalesce(F.col(f"_ec_{name}"), F.lit(0))
        out = out.withColumn(name, F.when(F.col(v).isNotNull() & (c > 0), s / c)).drop(
            f"_w_{name}", f"_rn_{name}", f"_es_{name}", f"_ec_{name}")
    drop = ["_rn", "_n"] + [f"_s_{v}" for v in values] + [f"_c_{v}" for v in values]
    return out.drop(*drop)
