"""Fill-in-the-middle, benchmark passages and ranked search against plain versions of each."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from blightcast.llm import contamination, lexicalsearch
from blightcast.llm.automaton import SuffixAutomaton
from blightcast.llm.contamination import find_contamination, remove_contamination
from blightcast.llm.infill import SkipList, fill_in_middle, restored, unit_widths
from blightcast.llm.lexicalsearch import Ranking, Segment, search_documents, search_segment

DOCS = "doc_id long, text string, found string"
ITEMS = "item_id long, text string"


def test_skip_list_finds_every_rank():
    rng = np.random.default_rng(2)
    for size in (0, 1, 15, 16, 17, 300, 5000):
        widths = rng.integers(0, 9, size)
        units = SkipList(widths)
        sums = [0, *np.cumsum(widths)]
        ranks = range(size + 1) if size < 400 else rng.integers(0, size + 1, 200)
        assert all(units.offset(int(r)) == sums[r] for r in ranks)


def plain_infill(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infills_match_plain_slicing_and_can_be_undone(spark):
    rng = random.Random(9)
    texts = [None, "", "x", "<", "a<S>b", "<P", "é\U0001f33e\r\n\x00" * 50, "long " * 50_000]
    texts += ["".join(rng.choices("ab<>PSM é\n\U0001f33e", k=rng.randrange(80))) for _ in range(150)]
    rows = [(i, t, "shadow") for i, t in enumerate(texts)] + [(None, "no id", None), (7, texts[7], None)]
    cut = fill_in_middle(spark.createDataFrame(rows, DOCS))
    found = cut.withColumn("restored", restored("output", "form")).collect()
    expected = [(i, *plain_infill(i, t or ""), t or "") for i, t, _ in rows]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0


def test_infill_cuts_between_words(spark):
    text = "  one two\nthree  four "
    assert unit_widths(text, r"\S+").tolist() == [6, 4, 7, 5]
    docs = spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string")
    places = {0, 6, 10, 17, 22}
    for r in fill_in_middle(docs, unit=r"\S+").where("form <> 'plain'").collect():
        assert r.n == 4 and {r.prefix_chars, r.prefix_chars + r.middle_chars} <= places


def plain_overlaps(text, items, window):
    def words(t):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        run = words(item_text)
        size = min(window, len(run))
        runs = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def leaks():
    """Made-up items and texts over few words, so that runs overlap, repeat and end early."""
    rng = random.Random(12)
    run = lambda n: " ".join(rng.choices(["a", "B", "é", "d4"], [5, 3, 1, 1], k=n))
    items = [(i, run(rng.choice([1, 2, 3, 4, 5, 9, 30]) + 1)) for i in range(25)]
    items += [(3, run(7)), (50, None), (51, "?!"), (None, "only here"), (52, items[4][1]), (52, items[4][1])]
    texts = [None, "", "...", "ONLY, here", items[6][1]] + [run(rng.randrange(60)).replace(" ", rng.choice([" ", "--", "\n"])) for _ in range(120)]
    return items, [(i, t, "shadow") for i, t in enumerate(texts)] + [(None, "a b", None), (5, texts[5], None)]


@pytest.mark.parametrize("parts", [1, 4])
def test_overlaps_match_comparing_all_windows(spark, leaks, monkeypatch, parts):
    items, rows = leaks
    if parts > 1:
        monkeypatch.setattr(contamination, "PART_WORDS", sum(len((t or "").split()) for _, t in items) // parts)
        monkeypatch.setattr(contamination, "PIECE_WORDS", 3)
    found = find_contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS), window=6).collect()
    expected = Counter((i, *map(str, plain_overlaps(t, items, 6))) for i, t, _ in rows)
    assert Counter((r.doc_id, str(r.n_words), str(r.n_hit), str(r["items"])) for r in found) == expected


def test_longest_runs_are_tracked():
    rng = random.Random(1)
    items = [(str(i), rng.choices([b"x", b"y", b"z"], k=rng.randrange(1, 12))) for i in range(20)]
    runs = {tuple(w[i:j]) for _, w in items for i in range(len(w)) for j in range(i, len(w) + 1)}
    text = rng.choices([b"x", b"y", b"z", b"new"], [4, 4, 4, 1], k=500)
    longest = {i: size for i, _, size in SuffixAutomaton(items, 4)._walk(text)}
    for i in range(len(text)):
        assert longest.get(i, 0) == max(n for n in range(i + 2) if tuple(text[i + 1 - n:i + 1]) in runs)


def test_passages_are_removed(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    own = " ".join(f"own{i}" for i in range(30))
    rows = [(1, f"Before: ({passage.upper()}) {own}", "x"), (2, own, "x"), (3, passage, "x"), (4, None, "x")]
    left = remove_contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, passage)], ITEMS))
    assert left.columns == ["doc_id", "text", "found"]
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"Before: () {own}", 2: own, 4: None}


def plain_ranking(rows, items, most):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    docs = [(i, terms(t)) for i, t, _ in rows]
    n_docs, length = sum(bool(d) for _, d in docs), sum(len(d) for _, d in docs)
    df = Counter(t for _, d in docs for t in set(d))
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    found = []
    for item, query in queries.items():
        scored = []
        for i, doc in docs:
            tf, m = Counter(doc), 10 + 90 * len(doc) * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in query if t in tf)
            if score > 0:
                scored.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:most], 1)]
    return found


@pytest.mark.parametrize("limits", [{}, {"GROUP_TERMS": 40, "CELLS": 2000, "BLOCK_DOCS": 4}])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexicalsearch, name, value)
    rng = random.Random(4)
    words = ["Rust", "été", "x1"] + [f"w{i}" for i in range(60)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(63)], k=n))
    rows = [(i, text(rng.randrange(1, 60)), "shadow") for i in range(400)]
    rows += [(1000 + i, rows[7][1], None) for i in range(30)] + [(2000, None, None), (2001, " ?", None), (None, rows[7][1], None), (5, "w1", None)]
    items = [(i, text(12)) for i in range(12)] + [(20, rows[7][1]), (21, None), (22, "unseen"), (3, "w50 w50"), (3, "w50 w50")]
    found = search_documents(spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == sorted(plain_ranking(rows, items, 10))


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], ITEMS)
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0]


def test_blocks_of_like_documents_are_skipped():
    rng = np.random.default_rng(3)
    topics = np.repeat(np.arange(20), 200)
    values = np.zeros((4000, 201), dtype=np.float32)
    for doc, topic in enumerate(topics):
        values[doc, topic * 10 + rng.choice(10, 5, replace=False)] = rng.integers(1, 1000, 5)
    values[:, 200] = 1
    segment, weights, query = Segment(values), np.full(201, 100.0), np.array([0, 1, 2, 200])
    docs, starts = segment.blocks(200)
    tops = np.repeat(segment.summaries(docs, starts, query), np.diff(starts, append=len(docs)), axis=0)
    assert sorted(docs) == list(range(4000)) and (tops >= values[docs][:, query]).all()
    ranking = Ranking(1, 10)
    seen = search_segment(segment, np.arange(4000, dtype=object), [query], weights, ranking)
    scores = values[:, query] @ weights[query]
    expected = sorted((-int(s), False, i) for i, s in enumerate(scores))[:10]
    assert ranking.best[0] == expected and seen < 1000
