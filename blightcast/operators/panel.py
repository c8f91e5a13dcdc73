"""Long observations to the wide field-by-visit panel, and back.

The pivot is a single hash aggregate keyed by (series, date): each pest's
"first non-null severity" is a ``min_by`` on the input order, masked so that
null severities never win, and each pest's mean stage is a conditional
average.  Partial aggregation therefore runs map-side and the panel costs one
shuffle, with the pest list given explicitly (no pivot-value discovery job).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightcast.functions.text import pest_column_name


def filter_observations(obs: DataFrame, methods: Sequence[str], pests: Sequence[str],
                        method_col: str = "method", pest_col: str = "pest") -> DataFrame:
    """Keep rows graded by one of ``methods`` for one of ``pests`` (exact match)."""
    return obs.where(F.col(method_col).isin(list(methods)) & F.col(pest_col).isin(list(pests)))


def first_non_null(value: Column, order: Column) -> Column:
    """First non-null ``value`` in ``order`` within a group (null if none)."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def pivot_pests(obs: DataFrame, pests: Sequence[str], keys: Sequence[str] = ("doc_id", "obs_date"),
                order: Sequence[str] = ("visit_pos", "grading_pos"),
                first_cols: Sequence[str] = ("crop", "variety", "northing", "easting"),
                fill_value: float | None = 0.0, value_col: str = "severity",
                stage_col: str = "stage", pest_col: str = "pest") -> DataFrame:
    """One row per ``keys`` with one value column per pest.

    A pest column holds the first non-null value of that pest in ``order``;
    ``fill_value`` when the pest was not graded or only with nulls.  ``stage``
    is the mean over graded pests of each pest's mean non-null stage.
    ``first_cols`` take their first non-null value in order.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    aggs: list[Column] = [first_non_null(F.col(c), ordering).alias(c) for c in first_cols]
    stage_parts = []
    for pest in pests:
        name = pest_column_name(pest)
        is_pest = F.col(pest_col) == F.lit(pest)
        aggs.append(first_non_null(F.when(is_pest, F.col(value_col)), ordering).alias(name))
        aggs.append(F.avg(F.when(is_pest, F.col(stage_col))).alias(f"_stage_{name}"))
        stage_parts.append(F.col(f"_stage_{name}"))
    wide = obs.groupBy(*keys).agg(*aggs)
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in stage_parts), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in stage_parts), F.lit(0.0))
    stage = F.when(present > 0, total / present)
    pest_cols = [pest_column_name(p) for p in pests]
    filled = [F.coalesce(F.col(c), F.lit(fill_value)).alias(c) if fill_value is not None
              else F.col(c) for c in pest_cols]
    return wide.select(*keys, *first_cols, stage.alias(stage_col), *filled)


def resample(df: DataFrame, keys: Sequence[str], day: str, period: str, how: Mapping[str, str]) -> DataFrame:
    """One row per ``keys`` and week, month or year, with the aggregate that ``how`` names for each column.

    Aggregates are min, max, sum, mean, first, last and count; the result's
    columns are named ``<column>_<aggregate>``.  Nulls are skipped: first and last
    take the earliest and latest value there is by ``day``, and all but count
    are null where no value is left.  Weeks start on Monday.  Rows without a
    day belong to no period.
    """
    if period not in ("week", "month", "year"):
        raise ValueError(f"period is week, month or year, not {period!r}")
    kinds = {"min": F.min, "max": F.max, "sum": F.sum, "mean": F.avg, "count": F.count,
             "first": lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col(day))),
             "last": lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col(day)))}
    unknown = set(how.values()) - kinds.keys()
    if unknown or not how:
        raise ValueError(f"give each column one of {', '.join(kinds)}; unknown: {sorted(unknown)}")
    return (df.where(F.col(day).isNotNull())
            .groupBy(*keys, F.date_trunc(period, day).cast("date").alias("period_start"))
            .agg(*[kinds[kind](column).alias(f"{column}_{kind}") for column, kind in how.items()]))


def melt_columns(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str],
                 name_col: str = "pest", value_col: str = "value") -> DataFrame:
    """Wide to long; null values stay as rows."""
    return df.unpivot(list(ids), list(value_cols), name_col, value_col)


def one_hot(df: DataFrame, key: str, columns: Sequence[str], feature_col: str = "feature",
            flag_col: str = "flag") -> DataFrame:
    """Long one-hot indicators: one row per (key, '<col>_<category>').

    Categories are the distinct non-null values of each column over all rows
    (a vocabulary, gathered once as model-sized metadata); a null value gives
    false for every category of its column.  Each row then expands to its
    indicators with a narrow ``explode``, so no join or shuffle of the rows.
    """
    entries = []
    for c in columns:
        cats = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect())
        for cat in cats:
            entries.append(F.struct(F.lit(f"{c}_{cat}").alias("f"),
                                    F.coalesce(F.col(c) == F.lit(cat), F.lit(False)).alias("v")))
    if not entries:
        return df.select(key, F.lit(None).cast("string").alias(feature_col),
                         F.lit(None).cast("boolean").alias(flag_col)).limit(0)
    return (df.select(key, F.explode(F.array(*entries)).alias("_e"))
            .select(key, F.col("_e.f").alias(feature_col), F.col("_e.v").alias(flag_col)))
