"""Global positions of rows in an order, without ever holding the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightcast.session import cut_lineage

PART, INDEX = 33, (1 << 33) - 1


def part_offsets(parts: DataFrame, part: str, size: str) -> DataFrame:
    """``parts`` (one row per partition of a table) with ``offset``: the sum of ``size`` over earlier ones."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).cast("long").alias("offset"))


def with_row_number(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with a gapless ``name`` from 0 in the given order.

    Rows are range-partitioned and written once, so that the numbers rest on one
    partitioning even if a task runs again; only one count per partition is
    gathered.  Rows equal in every order column are interchangeable.
    """
    marked = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("mark"))
                         .withColumn("part", F.shiftright("mark", PART)))
    offsets = part_offsets(marked.groupBy("part").agg(F.count("*").alias("rows")), "part", "rows")
    number = F.col("offset") + F.col("mark").bitwiseAND(F.lit(INDEX))
    return marked.join(F.broadcast(offsets), "part").select("row.*", number.alias(name))
