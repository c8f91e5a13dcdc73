"""Lookup enrichment: attach per-item scores from a small wide lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_enrich(rows: DataFrame, lookup: DataFrame, key: str, item_col: str,
                  fill: str | None = "median", score_col: str = "score",
                  filled_col: str = "filled") -> DataFrame:
    """Left-join ``rows`` to a wide lookup melted to (key, item, score).

    An item's lookup column is its name with spaces read as underscores; rows
    whose item names no lookup column are dropped.  With ``fill='median'`` a
    missing score (no lookup row for the key, a null key or a null score) is
    the median of that column's non-null values over the lookup, the mean of
    the two middle values for an even count.  The lookup is a reference table
    of fixed size (varieties by pests), so it is broadcast.
    """
    items = [c for c in lookup.columns if c != key]
    long = lookup.unpivot([key], items, "_item", "_score")
    stats = long.groupBy("_item").agg(F.median("_score").alias("_fill"))
    keyed = rows.withColumn("_item", F.regexp_replace(F.col(item_col), " ", "_"))
    joined = (keyed.join(F.broadcast(stats), "_item")
              .join(F.broadcast(long.where(F.col("_score").isNotNull())), [key, "_item"], "left"))
    score = F.col("_score")
    if fill == "median":
        score = F.coalesce(F.col("_score"), F.col("_fill"))
    return joined.select(*rows.columns, score.alias(score_col),
                         F.col("_score").isNull().alias(filled_col))
