"""Reproducible hashing and global ranks that never sort in one task.

Seeded ranks use the md5 hex digest of ``'<seed>:' || key``.  A global rank is
computed as a rank inside one of 256 hash-prefix buckets plus the bucket's
offset; the offsets come from a 256-row count table, so the only data that is
broadcast has a fixed size whatever the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightcast.session import cut_lineage


def seeded_md5(seed: str | int, key: Column) -> Column:
    """md5 hex digest of ``'<seed>:' || key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_unit_interval(digest: Column) -> Column:
    """First 8 hex digits of a digest as a fraction in [0, 1)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(16.0 ** 8)


def rank_by_digest(keys: DataFrame, key: str, digest: Column,
                   rank_col: str = "rank") -> DataFrame:
    """0-based rank of each distinct ``key`` by ``(digest, key)`` ascending.

    Ranks are computed inside 256 buckets named by the first two hex digits of
    the digest (buckets are in digest order), then shifted by the number of
    keys in earlier buckets.  Adds ``rank_col`` and ``n_keys``.
    """
    distinct = keys.select(key).distinct().withColumn("_digest", digest)
    bucketed = distinct.withColumn("_bucket", F.substring("_digest", 1, 2))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("n_keys"),
    ).fillna(0, subset=["_offset"])
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy("_digest", key)) - 1
    return (bucketed.withColumn("_local", in_bucket)
            .join(F.broadcast(offsets), "_bucket")
            .select(key, (F.col("_offset") + F.col("_local")).alias(rank_col), "n_keys"))


def ordered_position(df: DataFrame, order_cols: Sequence[str], pos_col: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """0-based position of every row in ``order_cols`` order, plus ``n_rows``.

    The rows are range-partitioned on the order (sampled bounds, no single
    task), sorted inside each partition, and numbered locally; each
    partition's offset comes from a per-partition count table whose size is the
    number of partitions.  The numbered rows are materialised once: bounds
    sampled anew for the counts would not fit the rows.  ``order_cols`` must
    identify rows uniquely.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_lineage(df.repartitionByRange(n, *order_cols)
                          .sortWithinPartitions(*order_cols)
                          .withColumn("_mid", F.monotonically_increasing_id())
                          .withColumn("_pid", F.shiftright("_mid", 33)))
    local = F.col("_mid") - F.shiftleft("_pid", 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("n_rows"),
    )
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, F.col("_offset") + local)
            .drop("_pid", "_mid", "_offset"))


def running_totals(df: DataFrame, group: str, order: Sequence[Column], totals: dict[str, str],
                   num_partitions: int | None = None) -> DataFrame:
    """Sums of columns over the rows of a group up to each row, however large the group.

    ``totals`` maps each summed column to the name of its running sum; beside it
    stands the sum of the whole group, with ``_all`` added to the name.  Rows are
    range-partitioned by group and order and summed inside each range; what
    earlier ranges hold comes from a table with one row per group and range.
    ``group`` holds no nulls, and ``order`` identifies the rows of a group.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = cut_lineage(df.repartitionByRange(n, F.col(group), *order).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in totals])
    carried = parts.select(
        group, "_range", *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in totals],
        *[F.sum(f"_sum_{c}").over(Window.partitionBy(group)).alias(f"{name}_all") for c, name in totals.items()])
    summed = ranges.select("*", *[F.sum(c).over(inside).alias(f"_inside_{c}") for c in totals])
    return summed.join(carried, [group, "_range"]).select(
        *df.columns, *[(F.col(f"_before_{c}") + F.col(f"_inside_{c}")).alias(name) for c, name in totals.items()],
        *[f"{name}_all" for name in totals.values()])
