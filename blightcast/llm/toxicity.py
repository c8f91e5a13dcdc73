"""Toxic documents and the sentences that make them so, learned from document labels."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
STEMS = (4, 5, 6)
MOST_CACHED = 200_000
HASH_STEPS = 1 << 62


def features(word: str) -> tuple[str, ...]:
    """A word in lower case and its beginnings, which inflected forms share."""
    word = word.lower()
    return (word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n))


@dataclass
class SentenceModel:
    """Weights of features, none below zero, and the weight that any text has before it is read.

    A sentence whose features weigh w in total is toxic with chance 1 - exp(-w):
    without a telling feature it is clean for certain, so long texts are not
    suspicious for their length.
    """

    base: float
    weights: dict[str, float]
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        """The summed weights of one word's features."""
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= MOST_CACHED:
                self.cache.clear()
            found = self.cache[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or score of a text, and (start, end, probability) of sentences that are likelier toxic than not.

        The text is clean only if each of its sentences is; one without any has the score of the base alone.
        """
        total, spans = self.base, []
        for match in SENTENCE.finditer(text or ""):
            weight = sum(map(self.word_weight, WORD.findall(match[0])))
            total += weight
            if weight > np.log(2):
                spans.append((match.start(), match.end(), float(-np.expm1(-weight))))
        return float(-np.expm1(-total)), spans


def fit_noisy_or(docs: list[tuple[int, list[int]]], size: int, rounds: int = 300,
                 rate: float = 0.05, penalty: float = 1e-4) -> tuple[float, np.ndarray]:
    """Base and weights of ``size`` features from (label, features of all sentences, repeats included).

    Ascends the likelihood of the labels when a document is toxic unless every
    sentence is clean, which has a single highest point.  Both classes count
    alike.  Weights stay at or above zero: a sentence is not made cleaner by what
    else it says.
    """
    label = np.array([d[0] for d in docs], dtype=float)
    row = np.repeat(np.arange(len(docs)), [len(d[1]) for d in docs])
    column = np.array([f for d in docs for f in d[1]], dtype=np.int64)
    share = np.where(label > 0, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    weights, squares = np.full(size + 1, 0.1), np.full(size + 1, 1e-12)
    for _ in range(rounds):
        total = weights[-1] + np.bincount(row, weights[column], minlength=len(docs))
        pull = share * np.where(label > 0, 1 / np.expm1(np.clip(total, 1e-6, 500)), -1.0)
        step = np.append(np.bincount(column, pull[row], minlength=size) - penalty, pull.sum())
        squares = 0.9 * squares + 0.1 * step ** 2
        weights = np.maximum(weights + rate * step / np.sqrt(squares), 0)
        weights[-1] = max(weights[-1], 1e-6)
    return float(weights[-1]), weights[:-1]


def sample_labels(labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``toxic`` (fewer if there are fewer), the same ones for the same doc_ids."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    step = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_STEPS))
    limit = F.lit(0)
    for toxic, count in counts.items():
        limit = F.when(F.col("toxic") == toxic, int(min(1.0, most / count) * HASH_STEPS)).otherwise(limit)
    return known.where(step < limit)


def train_sentence_model(docs: DataFrame, labels: DataFrame, most: int = 4000) -> SentenceModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) marks.

    About ``most`` labelled rows of either kind are used.  Features are those
    clearly more frequent in toxic than in other documents (four standard
    errors).  Without any, for instance where no row is labelled toxic, every text
    gets a score near zero.
    """
    marked = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels, most)), "doc_id"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return SentenceModel(0.0, {})

    @F.pandas_udf("array<string>")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({f for w in set(WORD.findall(t or "")) for f in features(w)}) for t in texts])

    in_toxic, in_other = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    pooled = F.count("*") / F.lit(toxic + other)
    error = F.sqrt(pooled * (1 - pooled) * F.lit(1 / toxic + 1 / other))
    telling = (marked.select("toxic", F.explode(distinct_features("text")).alias("feature")).groupBy("feature")
               .agg(in_toxic.alias("in_toxic"), ((in_toxic / toxic - in_other / other) / F.nullif(error, F.lit(0.0))).alias("z"))
               .where("in_toxic >= 3 and z >= 4").orderBy("feature"))
    names = [r["feature"] for r in telling.collect()]
    index = {name: i for i, name in enumerate(names)}

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([[index[f] for s in SENTENCE.findall(t or "") for w in WORD.findall(s) for f in features(w) if f in index]
                          for t in texts], dtype=object)

    encoded = marked.select("doc_id", "toxic", encode("text").alias("found")).orderBy("doc_id", "toxic").collect()
    base, weights = fit_noisy_or([(r["toxic"], r["found"]) for r in encoded], len(names))
    return SentenceModel(base, {n: float(w) for n, w in zip(names, weights) if w > 0})


def toxicity(text: Column, model: SentenceModel) -> Column:
    """A struct of each text's score and the starts, ends and chances of its offending sentences."""

    @F.pandas_udf("score double, starts array<int>, ends array<int>, chances array<double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            score, spans = model.judge(text)
            rows.append((score, [s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans]))
        return pd.DataFrame(rows, columns=["score", "starts", "ends", "chances"])

    return judge(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from; false without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Score, verdict and offending sentences of each row of ``docs`` (doc_id, text).

    The model learns from ``labels`` outside the held-out third.  Missing and
    empty texts and those without sentences get the same score, near zero.
    Repeated rows each get theirs.
    """
    model = train_sentence_model(docs, labels.where(~held_out(3, 1)))
    judged = docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
    return judged.select("doc_id", held_out(3, 1).alias("held_out"), "t.score",
                         (F.col("t.score") >= least).cast("int").alias("predicted"),
                         F.arrays_zip("t.starts", "t.ends", "t.chances").alias("sentences"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that score below ``least``."""
    model = train_sentence_model(docs, labels.where(~held_out(3, 1)))
    judged = docs.select(F.struct("*").alias("doc"), toxicity(F.col("text"), model).alias("t"))
    return judged.where(F.col("t.score") < least).select("doc.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every landed document, as the landed labels mark toxic ones."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
