"""Documents that repeat passages of benchmark items, and what is left without those passages."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.automaton import SuffixAutomaton
from blightcast.llm.words import lowered, word_blocks
from blightcast.session import cut_lineage

#: Digits, letters and everything outside ASCII, once A-Z are in lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
TEXT_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words:long,spans:array<struct<starts:long,ends:long>>,items:array<string>>"
PIECE_WORDS = 10_000
PART_WORDS = 500_000


def words_of(text: str | None) -> Iterator[bytes]:
    """The words of a text in order; a missing text has none."""
    return chain.from_iterable(word_blocks(lowered(text), WORD, GAP))


def item_pieces(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words, n_words) with long items cut into pieces that overlap, so that each window lies in one of them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = list(words_of(text))
                for start in range(0, max(1, len(words) - window + 1), PIECE_WORDS):
                    piece = words[start:start + PIECE_WORDS + window - 1]
                    rows.append((item, b" ".join(piece).decode(), len(piece)))
            yield pd.DataFrame(rows, columns=["item_id", "words", "n_words"])

    return items.select(F.col("item_id").cast("string"), "text").mapInPandas(
        cut, "item_id string, words string, n_words long").where("n_words > 0").distinct()


def joined_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint spans in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def find_overlaps(automaton: SuffixAutomaton, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words in a text, spans of those that lie in a run of some item, and these items."""
    n_words, spans, items = 0, [], set()

    def counted() -> Iterator[bytes]:
        nonlocal n_words
        for block in word_blocks(lowered(text), WORD, GAP):
            n_words += len(block)
            yield from block

    for start, end, found in automaton.matches(counted()):
        items |= found
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append((start, end))
    return n_words, spans, items


def search(pieces: list[tuple[str | None, str]], window: int, text: str, before: str) -> Column:
    """What an automaton of ``pieces`` finds in each text, together with what was found ``before``."""
    built: list[SuffixAutomaton] = []

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        if not built:
            built.append(SuffixAutomaton([(item, words.encode().split(b" ")) for item, words in pieces], window))
        rows = []
        for value, spans, items in zip(texts, earlier["spans"], earlier["items"]):
            n_words, more, others = find_overlaps(built[0], value)
            if spans is not None:
                more = joined_spans([*more, *((s["starts"], s["ends"]) for s in spans)])
                others.update(items)
            rows.append((n_words, [{"starts": s, "ends": e} for s, e in more], sorted(others - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find(text, before)


def with_overlaps(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``rows`` (with a column text) and ``found``: words, spans and items of each text.

    An automaton goes to every task, so its size is bounded: items beyond
    ``PART_WORDS`` words go into further automata, with one pass for each.
    """
    pieces = cut_lineage(item_pieces(items, window))
    parts = (pieces.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS + 1
    rows = rows.withColumn("found", F.lit(None).cast(FOUND))
    for part in range(parts):
        chosen = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part).select("item_id", "words")
        rows = (cut_lineage(rows) if part else rows).withColumn(
            "found", search(list(map(tuple, chosen.collect())), window, "text", "found"))
    return rows


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans) for each row of ``docs`` (doc_id, text).

    Hit are words inside a run of ``window`` words that also stands in an item of
    ``items`` (item_id, text), or inside the whole of a shorter item.  ``spans``
    holds them by word position, ``items`` the ids of these items in order.  A
    missing text has no words; an item without words is never found, and one
    without id is found but not listed.  Rows that share an item_id are one item;
    repeated rows of ``docs`` each get their result.
    """
    found = with_overlaps(docs.select("doc_id", "text"), items, window)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), "found.items", "found.spans")


def without_spans(text: str, spans: Iterable[dict[str, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    edges = [(m.start(), m.end()) for m in TEXT_WORD.finditer(text)]
    kept, last = [], 0
    for span in spans:
        kept.append(text[last:edges[span["starts"]][0]])
        last = edges[span["ends"] - 1][1]
    return "".join(kept) + text[last:]


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, longest: int = 9,
                         coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` without passages of ``items``, all other columns as they are.

    Spans of more than ``longest`` hit words are cut out of the text.  A document
    goes as a whole if more than the share ``coverage`` of its words is hit.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)

    found = with_overlaps(docs.select(F.struct("*").alias("doc"), "text"), items, window)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    long_spans = F.filter("found.spans", lambda s: s["ends"] - s["starts"] > longest)
    left = found.where(hit <= coverage * F.col("found.n_words")).withColumn("text", cut("text", long_spans))
    return left.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every landed document repeats of the landed benchmark."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
