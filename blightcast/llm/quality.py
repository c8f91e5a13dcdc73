"""Quality of documents by rules whose accuracies are learned without labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.words import WORD
from blightcast.session import cut_lineage

GAPS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_shouts long, n_stops long")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words (a power of two) that occur at least twice."""
    if len(words) < window:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words))
    span = 1
    while span < window:  # a number for each distinct run of twice the length
        _, codes, counts = np.unique(codes[:-span] * (codes.max() + 1) + codes[span:],
                                     return_inverse=True, return_counts=True)
        if len(counts) == len(codes):
            return 0
        span *= 2
    starts = np.flatnonzero(counts[codes] > 1)
    ends = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(ends, starts, 1)
    np.add.at(ends, starts + window, -1)
    return int((np.cumsum(ends) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts in ``MEASURES`` for one text; a missing text has none of anything."""
    text = text or ""
    data = text.encode("utf-8")
    words = WORD.findall(data)
    lines = [line for line in text.split("\n") if line.strip(GAPS)]
    return (len(words), len(text) - sum(map(text.count, GAPS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            text.count("!"), text.count(".") + text.count("?"))


def measures(text: Column) -> Column:
    """A struct of counts for each text.

    Texts are unpacked one at a time.  Marked as not deterministic, the counts
    are taken once for each row: Spark would take them again for a filter on
    them, in a second Python process.
    """

    @F.arrow_udf(MEASURES)
    def count(texts: pa.Array) -> pa.Array:
        names = [m.split()[0] for m in MEASURES.split(", ")]
        rows = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names)

    return count.asNondeterministic()(text)


def votes(m: Column) -> Column:
    """One vote of each rule on a document's measures: 1 for it, -1 against it, 0 abstains."""
    words, chars = F.nullif(m["n_words"], F.lit(0)), F.nullif(m["word_chars"], F.lit(0))
    symbols, capitals, shouts, stops = m["n_symbols"] / words, m["n_capitals"] / chars, m["n_shouts"] / words, m["n_stops"] / words
    against = (symbols > 0.3, capitals > 0.4, shouts > 0.3, stops < 0.005,
               m["n_dup_lines"] > 0.5 * m["n_lines"], m["n_repeat_words"] > 0.3 * words,
               (chars / words < 2) | (chars / words > 15))
    prose = ((symbols < 0.05) & (capitals < 0.15) & (shouts < 0.05) & (stops > 0.01))
    return F.array(*(F.when(rule, -1).otherwise(0) for rule in against), F.when(prose, 1).otherwise(0))


def learn_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document is good, for each pattern of votes (rows of -1, 0, 1).

    Expectation-maximisation for two hidden classes: how often each rule votes
    for, against or abstains in either class, and the share of good documents.
    It starts from the sum of votes; each class has one imagined document that
    votes as all documents do on average.  A rule that would come out worse than chance gets the same rates in
    both classes, so it says nothing rather than the opposite of what it means.
    Where all rules abstain, the probability is the share of good documents.
    """
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)

    overall = np.einsum("p,prv->rv", counts, cast) / counts.sum() + 1e-9

    def rates(weight: np.ndarray) -> np.ndarray:
        return (np.einsum("p,prv->rv", weight, cast) + overall) / (weight.sum() + 1)

    for _ in range(rounds):
        of_good, of_bad = rates(good * counts), rates((1 - good) * counts)
        worse = (of_good[:, 0] > of_bad[:, 0] + 1e-6) | (of_good[:, 2] < of_bad[:, 2] - 1e-6)
        of_good[worse] = of_bad[worse] = overall[worse]
        odds = np.log(((good * counts).sum() + 1) / (((1 - good) * counts).sum() + 1))
        odds = odds + np.einsum("prv,rv->p", cast, np.log(of_good / of_bad))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return np.where((patterns == 0).all(axis=1), (good * counts).sum() / counts.sum(), good)


def pattern_quality(voted: DataFrame) -> DataFrame:
    """(votes, quality) for each pattern in column ``votes``, learned from how often each occurs.

    There are at most three to the power of the number of rules, whatever the size of the corpus.
    """
    rows = voted.groupBy("votes").count().collect()
    if not rows:
        return voted.select("votes", F.lit(0.0).alias("quality"))
    good = learn_rules(np.array([r["votes"] for r in rows]), np.array([r["count"] for r in rows], dtype=float))
    return voted.sparkSession.createDataFrame(
        [(r["votes"], float(g)) for r, g in zip(rows, good)], "votes array<int>, quality double")


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes, quality (probability of being good) and verdict for each row of ``docs`` (doc_id, text).

    Kept are documents that pass the base rules and have a quality of at least
    ``least``.  Missing and empty texts have no words and are rejected.
    """
    measured = cut_lineage(docs.select("doc_id", measures(F.col("text")).alias("m")).withColumn("votes", votes(F.col("m"))))
    judged = measured.join(F.broadcast(pattern_quality(measured)), "votes")
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         base_failed(F.col("m")).alias("base_failed"),
                         (~base_failed(F.col("m")) & (F.col("quality") >= least)).alias("kept"), "quality", "votes")


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that ``judge_quality`` keeps."""
    voted = docs.select(F.struct("*").alias("doc"), measures(F.col("text")).alias("m")).withColumn("votes", votes(F.col("m")))
    judged = voted.join(F.broadcast(pattern_quality(voted)), "votes")
    return judged.where(~base_failed(F.col("m")) & (F.col("quality") >= least)).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every landed document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
