"""Exact duplicates of an arriving batch against a standing snapshot and within the batch."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm import fuse
from blightcast.llm.words import chosen_rows, id_key, lowered
from blightcast.session import cut_lineage

KEYS_PER_FILTER = 100_000


def text_digest(text: Column | str) -> Column:
    """SHA-256 of each text with A-Z in lower case; a missing text counts as empty."""

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([sha256(lowered(t)).digest() for t in texts], dtype=object)

    return digest(text)


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; a missing text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[8:16] for d in digests), dtype="<u8")


def build_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """(bucket, filter) for the distinct ``digest`` values of a snapshot, which are spread evenly by their hash."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": group["bucket"][:1], "filter": [fuse.build(np.unique(_keys(group["digest"])))]})

    return digests.select("digest", bucket_of("digest", buckets)).groupBy("bucket").applyInPandas(
        build, "bucket int, filter binary")


def bucket_of(digest: str, buckets: int) -> Column:
    """The filter that a digest belongs to."""
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int").alias("bucket")


def screen(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Those of the distinct incoming ``digest`` values that may be in the snapshot."""

    def pick(group: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if group.empty or held.empty:
            return group[["digest"]][:0]
        return group.loc[fuse.contains(held["filter"].iloc[0], _keys(group["digest"])), ["digest"]]

    spread = digests.select("digest", bucket_of("digest", buckets))
    return spread.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(pick, "digest binary")


def confirmed(docs: DataFrame, standing: Column, maybe: DataFrame) -> DataFrame:
    """Those digests of ``maybe`` for which a snapshot text and an arrived text have the same normalised bytes."""
    texts = (docs.select(text_digest("text").alias("digest"), standing.alias("standing"), "text")
             .join(maybe, "digest", "left_semi").groupBy("digest", "standing").agg(F.first("text").alias("text"))
             .select("digest", "standing", normalised(F.col("text")).alias("text")))
    known, new = texts.where("standing").alias("known"), texts.where("not standing").alias("new")
    return known.join(new, "digest").where(F.col("known.text") == F.col("new.text")).select("digest")


def match_duplicates(docs: DataFrame, standing: Column) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` (doc_id, text) with their digests, and the groups of equal texts among them.

    Rows where ``standing`` is true are the snapshot, whose digests go into
    static filters; the others have just arrived.  Arrivals are grouped among
    themselves, and their distinct digests are screened by the filters.  Those
    that may be known meet the snapshot's digests, and the two groups become one
    where texts of either side have the same bytes.

    The rows have digest, standing, doc_id and mark, the groups digest, standing,
    last (doc_id and mark of the row with the largest doc_id) and rows.
    """
    marked = cut_lineage(docs.select("doc_id", text_digest("text").alias("digest"), standing.alias("standing"),
                                     F.monotonically_increasing_id().alias("mark")))
    groups = cut_lineage(marked.groupBy("digest", "standing").agg(
        F.max(F.struct("doc_id", "mark")).alias("last"), F.count("*").alias("rows")))
    snapshot, arrived = groups.where("standing"), groups.where("not standing")
    buckets = snapshot.count() // KEYS_PER_FILTER + 1
    maybe = screen(arrived, build_filters(snapshot, buckets), buckets)
    known = cut_lineage(maybe.join(snapshot.select("digest"), "digest", "left_semi"))
    same = confirmed(docs, standing, known)
    both = groups.join(same, "digest", "left_semi").groupBy("digest").agg(
        F.max("last").alias("all_last"), F.sum("rows").alias("all_rows"))
    merged = groups.join(both, "digest", "left").select(
        "digest", "standing", F.coalesce("all_last", "last").alias("last"), F.coalesce("all_rows", "rows").alias("rows"))
    return marked, merged


def find_duplicates(docs: DataFrame, standing: Column) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the doc_id that stays of its group of equal texts, and whether it does.

    Texts are equal if they are after lower-casing A-Z; a missing text equals an
    empty one.  Of rows that repeat text and doc_id one stays; a missing doc_id
    loses to any other.
    """
    marked, groups = match_duplicates(docs, standing)
    return marked.join(groups, ["digest", "standing"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("mark") == F.col("last.mark")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, standing: Column) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that stay: one of each group of equal texts."""
    _, groups = match_duplicates(docs, standing)
    winners = groups.groupBy("digest").agg(F.max("last.doc_id").alias("keep_id"))
    rows = docs.select(F.struct("*").alias("doc"), text_digest("text").alias("digest"))
    return chosen_rows(rows, winners.select("digest", *id_key("keep_id")), "digest")


def even_ids() -> Column:
    """Splits a table that landed at once: even doc_ids stand for the snapshot, all others for the new batch."""
    return F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all landed documents."""
    return find_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), even_ids())
