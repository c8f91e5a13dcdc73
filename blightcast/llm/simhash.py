"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.components import connected_components
from blightcast.llm.words import chosen_rows, id_key, lowered, word_blocks
from blightcast.session import cut_lineage

SEED = 42
BITS = 64


def fingerprint(data: bytes, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; a text without words has 0."""
    ones, total, tail = np.zeros(BITS, dtype=np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in word_blocks(data):
        words = tail + words
        joined = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))]
        tail = words[max(0, len(words) - shingle + 1):]
        if joined:
            hashes = np.fromiter((digest(s, SEED) for s in joined), dtype=np.uint64, count=len(joined))
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(joined)
    if not total and tail:
        return int(np.uint64(digest(b" ".join(tail), SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text over its ``shingle``-word shingles, repeats included."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(lowered(t), shingle) for t in texts], dtype="int64")

    return simhash(text)


def _block_masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of every set of blocks that two fingerprints within ``distance`` may have in common."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_links(prints: DataFrame, distance: int = 2, blocks: int = 5) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``fp`` within ``distance`` (1 or 2) bits.

    Fingerprints are cut into ``blocks``; two close ones agree on all but
    ``distance`` of them, so only those that share such a set of blocks with
    another one go on.  Pairs inside a block are not listed, as a large group of
    near copies would make their number explode: each fingerprint meets the
    others at itself and at its one-bit neighbours, where two of them come
    together exactly if they are at most two bits apart, and at most 65 can.
    Each meeting gives links to its smallest member, checked bit by bit; for
    one bit, to the member that the others are neighbours of, if there is one.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    masks = F.array(*(F.struct(F.lit(i).alias("kind"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(_block_masks(distance, blocks))))
    blocked = prints.select("fp", F.explode(masks).alias("block"))
    shared = blocked.groupBy("block").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    near = blocked.join(shared.select("block"), "block", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)))
    meetings = (near.select("fp", F.explode(flips).alias("flip"))
                .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
                .agg(F.sort_array(F.collect_list("fp")).alias("fps")).where(F.size("fps") > 1))
    centre = F.col("fps")[0] if distance == 2 else F.when(F.array_contains("fps", F.col("point")), F.col("point"))
    return (meetings.select(centre.alias("v"), F.explode("fps").alias("u"))
            .where(F.col("u") != F.col("v"))
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance).distinct())


def rooted_fingerprints(marked: DataFrame, distance: int) -> DataFrame:
    """(fp, first_id, root) for each distinct ``fp``: its smallest doc_id, and the fingerprint that stands for its component."""
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(close_links(prints, distance)).withColumnRenamed("node", "fp")
    return cut_lineage(prints.join(members, "fp", "left").withColumn("root", F.coalesce("root", "fp")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links lead to.  Missing, empty and
    blank texts share fingerprint 0; a row without doc_id takes part and gets
    its component's id, which is null if no member has one.  Repeated rows stay.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")))
    rooted = rooted_fingerprints(marked, distance)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(lowest, "root").select("fp", "component_id")
    return marked.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that stay: of each component the one with the smallest doc_id."""
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp"))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fp"))
    winners = rooted_fingerprints(cut_lineage(marked), distance).groupBy("root").agg(first.alias("first"))
    rows = docs.select(F.struct("*").alias("doc"), fingerprints(F.col("text"), shingle).alias("fp"))
    return chosen_rows(rows, winners.select("first.fp", *id_key("first.first_id")), "fp")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every landed document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
