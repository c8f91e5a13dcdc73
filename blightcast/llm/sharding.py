"""Reproducible shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.positions import with_row_number

ROUNDS = 4
MOST_STEPS = 64


def _permuted(number: Column, rows: int, columns: int, seed: int) -> Column:
    """One Feistel pass over a grid of ``rows`` x ``columns`` cells, a permutation of its cell numbers."""
    right = number % F.lit(columns)
    left = ((number - right) / F.lit(columns)).cast("long")
    for step in range(ROUNDS):
        if step % 2 == 0:
            left = (left + F.pmod(F.xxhash64(F.lit(seed + step), right), F.lit(rows))) % F.lit(rows)
        else:
            right = (right + F.pmod(F.xxhash64(F.lit(seed + step), left), F.lit(columns))) % F.lit(columns)
    return left * F.lit(columns) + right


def shuffled_position(number: Column, total: int, seed: int = 0) -> Column:
    """Place of row ``number`` (0 to ``total`` - 1) in a shuffle that ``total`` and ``seed`` fix.

    A Feistel network permutes the cells of the smallest near-square grid that
    holds all numbers.  A result beyond the last number walks on along its
    cycle until it is back in range; the grid has fewer spare cells than it has
    rows, so walks are short, and never longer than the number of spare cells.
    """
    if total <= 1:
        return number
    rows = isqrt(total - 1) + 1
    columns = -(-total // rows)
    steps = min(rows * columns - total, MOST_STEPS)
    first = _permuted(number, rows, columns, seed)
    if not steps:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first, lambda at, _: F.when(
        at >= total, _permuted(at, rows, columns, seed)).otherwise(at))
    return F.when(first < total, first).otherwise(walked)


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 20) -> DataFrame:
    """Shard and slot of each row of ``docs`` (doc_id, text); other columns are ignored.

    Rows are numbered by doc_id (missing ids first, then by size and checksum),
    the numbers are shuffled and dealt out in turn, so shard sizes differ by one
    row at most and slots have no gaps.  ``size`` is the text's UTF-8 length plus
    one, 1 for a missing text, whose checksum is that of an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = with_row_number(narrow, [F.col("doc_id"), F.col("size"), F.col("text_crc32")], "number")
    place = shuffled_position(F.col("number"), numbered.count(), seed)
    return numbered.withColumn("place", place).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        ((F.col("place") - F.col("place") % shards) / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all landed documents into eight shards."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
