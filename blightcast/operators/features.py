"""Feature construction: season-to-date weather, lags, targets, scaling.

Both windows are partitioned by the series, so one shuffle on the series
serves the season-to-date sums and the lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def season_to_date(df: DataFrame, key: str, date_col: str, sums: dict[str, str],
                   means: dict[str, str], rows_back: int = 51) -> DataFrame:
    """Per (series, calendar year), sums / means over the current and ``rows_back`` earlier rows.

    ``sums`` and ``means`` map output column to input column.  Nulls are
    ignored; a frame with only nulls gives null.
    """
    w = (Window.partitionBy(key, F.year(date_col)).orderBy(date_col)
         .rowsBetween(-rows_back, 0))
    out = df
    for name, c in sums.items():
        out = out.withColumn(name, F.sum(F.col(c)).over(w))
    for name, c in means.items():
        out = out.withColumn(name, F.avg(F.col(c)).over(w))
    return out


def lag_columns(df: DataFrame, key: str, order_col: str, cols: Sequence[str],
                lags: Sequence[int] = (1,), prefix: str = "prev_") -> DataFrame:
    """``lag(c, k)`` of each column over the series in order; k = 1 is ``prev_<c>``."""
    w = Window.partitionBy(key).orderBy(order_col)
    out = df
    for c in cols:
        for k in lags:
            name = f"{prefix}{c}" if k == 1 else f"{prefix}{k}_{c}"
            out = out.withColumn(name, F.lag(F.col(c), k).over(w))
    return out


def minmax_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Per-column (min, max) from one aggregate row; model-sized, fitted once."""
    row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def minmax_scale(c: Column, lo: float | None, hi: float | None) -> Column:
    """Scale to [0, 1] by fitted bounds; a constant column scales to 0."""
    if lo is None or hi is None or hi == lo:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c - F.lit(lo)) / F.lit(hi - lo)


def minmax_unscale(c: Column, lo: float, hi: float) -> Column:
    if lo is None or hi is None:
        return c
    return c * F.lit(hi - lo) + F.lit(lo)


def apply_minmax(df: DataFrame, bounds: dict[str, tuple[float, float]],
                 suffix: str = "") -> DataFrame:
    out = df
    for c, (lo, hi) in bounds.items():
        out = out.withColumn(c + suffix, minmax_scale(F.col(c), lo, hi))
    return out


def zscore_bounds(df: DataFrame, cols: Sequence[str], sample: bool = False
                  ) -> dict[str, tuple[float, float]]:
    """Per-column (mean, std) with population (default) or sample std."""
    sd = F.stddev_samp if sample else F.stddev_pop
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[sd(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def zscore(c: Column, mean: float | None, std: float | None) -> Column:
    """z-score; a constant column gives 0."""
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c - F.lit(mean)) / F.lit(std)
