"""Ranked search of documents by words, over posting lists cut into blocks of like documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import nsmallest
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.llm.words import lowered, word_blocks
from blightcast.session import cut_lineage

#: Digits, letters and everything outside ASCII, once A-Z are in lower case.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
SCALE = 1_000_000_000
LENGTH_SHARE = 90
BLOCK_DOCS = 64
SKETCH = 32
CELLS = 1 << 25
GROUP_TERMS = 20_000


def terms_of(text: str | None) -> Iterable[bytes]:
    """The terms of a text in order; a missing text has none."""
    return chain.from_iterable(word_blocks(lowered(text), TERM, GAP))


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term), each pair once; rows that share an item_id are one item."""

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([[t.decode() for t in dict.fromkeys(terms_of(text))] for text in texts], dtype=object)

    return items.select("item_id", F.explode(terms("text")).alias("term")).distinct()


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, n, terms, counts): length of each text, and how often it has which of ``terms``, by their position."""
    number = {term.encode(): i for i, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text"):
                tally, size = Counter(), 0
                for words in word_blocks(lowered(text.as_py()), TERM, GAP):
                    size += len(words)
                    tally.update(filter(number.__contains__, words))
                sizes.append(size)
                found.append([number[t] for t in tally])
                counts.append(list(tally.values()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


class Segment:
    """An index of some documents: for each term, blocks of like documents with the largest values in each.

    ``values`` has one row per document and one column per term.  The documents
    of a posting list are split among ``BLOCK_DOCS``-th of them by likeness of
    their rows, seen through a random projection.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        signs = np.random.default_rng(1).choice(np.float32([-1, 1]), (values.shape[1], SKETCH))
        sketch = np.sqrt(values) @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term``, like ones side by side, and where each block of them starts."""
        docs = np.flatnonzero(self.values[:, term])
        if len(docs) <= BLOCK_DOCS:
            return docs, np.zeros(min(1, len(docs)), dtype=np.int64)
        rows = self.sketch[docs]
        block = (rows @ rows[::BLOCK_DOCS].T).argmax(axis=1)
        order = np.argsort(block, kind="stable")
        return docs[order], np.flatnonzero(np.diff(block[order], prepend=-1))

    def summaries(self, docs: np.ndarray, starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """For each block the largest value of each of ``terms`` among its documents."""
        return np.maximum.reduceat(self.values[np.ix_(docs, terms)], starts, axis=0)


class Ranking:
    """The best documents of each query so far, equal scores by ascending doc_id with missing ones last."""

    def __init__(self, queries: int, most: int):
        self.most, self.best = most, [[] for _ in range(queries)]
        self.least = np.ones(queries)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores) > self.most:
            high = scores >= np.partition(scores, -self.most)[-self.most]
            scores, ids = scores[high], ids[high]
        rows = [(-int(score), i is None, i or 0) for score, i in zip(scores, ids)]
        self.best[query] = nsmallest(self.most, self.best[query] + rows)
        if len(self.best[query]) == self.most:
            self.least[query] = -self.best[query][-1][0]


def search_segment(segment: Segment, ids: np.ndarray, queries: list[np.ndarray], weights: np.ndarray,
                   ranking: Ranking) -> int:
    """Add the segment's best documents to ``ranking``; returns how many it had to score.

    Terms come by falling weight.  A block is left out for a query only if the
    query's score of the block's summary is below that of the last document
    ranked so far: no document in it can do better.
    """
    asked: dict[int, list[int]] = {}
    for query, terms in enumerate(queries):
        for term in terms:
            asked.setdefault(term, []).append(query)
    scored = np.zeros((len(queries), len(ids)), dtype=bool)
    for term in sorted(asked, key=lambda t: -weights[t]):
        docs, starts = segment.blocks(term)
        if not len(docs):
            continue
        columns = np.unique(np.concatenate([queries[q] for q in asked[term]]))
        summaries = segment.summaries(docs, starts, columns)
        sizes = np.diff(starts, append=len(docs))
        for query in asked[term]:
            terms = queries[query]
            bounds = summaries[:, np.searchsorted(columns, terms)].astype(np.float64) @ weights[terms]
            left = docs[np.repeat(bounds >= ranking.least[query], sizes)]
            left = left[~scored[query, left]]
            if len(left):
                scored[query, left] = True
                scores = segment.values[np.ix_(left, terms)].astype(np.float64) @ weights[terms]
                good = scores >= ranking.least[query]
                ranking.add(query, scores[good], ids[left[good]])
    return int(scored.sum())


def segments(batches: Iterable[pa.RecordBatch], n_terms: int, average: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """doc_ids and term values of as many documents at a time as fit into ``CELLS`` values.

    ``average`` is the number of documents and of all their terms.  A value is a
    whole number below a million, which a 32-bit float holds exactly.
    """
    n_docs, length = average
    for batch in batches:
        parts = len(batch) * n_terms // CELLS + 1
        size = -(-len(batch) // parts) or 1
        for start in range(0, len(batch), size):
            part = batch.slice(start, size)
            terms, counts = part.column("terms"), part.column("counts")
            row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * part.column("n").to_numpy() * n_docs // max(1, length)
            tf = counts.flatten().to_numpy()
            values = np.zeros((len(part), n_terms), dtype=np.float32)
            values[row, terms.flatten().to_numpy()] = SCALE * tf // (1000 * tf + 8 * damping[row])
            yield np.array(part.column("doc_id").to_pylist(), dtype=object), values


def rank_group(docs: DataFrame, queries: list[list[str]], most: int) -> DataFrame:
    """(query, doc_id, score): per partition of ``docs``, the ``most`` best documents for each list of terms."""
    terms = sorted({t for query in queries for t in query})
    position = {t: i for i, t in enumerate(terms)}
    asked = [np.array(sorted(position[t] for t in query), dtype=np.int64) for query in queries]
    counted = cut_lineage(count_terms(docs, terms))
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.full(len(terms), math.floor(1000 * math.log(2 * total["docs"] + 2)), dtype=np.float64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * row["count"] + 1)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(len(asked), most)
        for ids, values in segments(batches, len(terms), tuple(total)):
            search_segment(Segment(values), ids, asked, weights, ranking)
        rows = [(query, None if missing else i, -score) for query, best in enumerate(ranking.best) for score, missing, i in best]
        yield pa.RecordBatch.from_pylist([dict(zip(("query", "doc_id", "score"), row)) for row in rows],
                                         pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    return counted.mapInArrow(rank, "query int, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` documents that score highest for each item, if above 0.

    A term weighs more the fewer documents hold it, and counts for less the more
    often it recurs and the longer the document is.  Scores are whole numbers, so
    ties are exact; they go by ascending doc_id, missing ones last.  Texts that
    are missing or without terms are never found, and items without terms find
    nothing.  Rows that share an item_id are one item; repeated documents rank one
    by one.  Items are searched in groups with a bounded number of terms.
    """
    pairs = cut_lineage(item_terms(items))
    groups = pairs.count() // GROUP_TERMS + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = []
    for i in range(groups):
        queries = pairs.where(group == i).groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
        if queries:
            names = docs.sparkSession.createDataFrame([(n, q["item_id"]) for n, q in enumerate(queries)],
                                                      f"query int, item_id {pairs.schema['item_id'].dataType.simpleString()}")
            found.append(rank_group(docs, [q["terms"] for q in queries], most).join(F.broadcast(names), "query"))
    if not found:
        return pairs.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all landed documents for each item of the landed benchmark."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
