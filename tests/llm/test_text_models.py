"""Quality rules, toxicity and n-gram scores on small corpora whose answers are known."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from blightcast.llm.ngrams import learn_weights, score_texts
from blightcast.llm.quality import judge_quality, keep_good, learn_rules, measure, repeated_words
from blightcast.llm.toxicity import SentenceModel, drop_toxic, features, held_out, score_toxicity

DOCS = "doc_id long, text string"


def test_repeated_words_match_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(0, 60))]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert repeated_words(words) == len(covered)


def test_measures_of_odd_texts():
    assert measure(None)[:5] == measure(" \n\t\n")[:5] == (0, 0, 0, 0, 0)
    assert measure("é $a\n\né $a\n \n|")[:5] == (5, 7, 3, 1, 0)


def test_rules_find_the_rare_bad_class():
    patterns = np.array([[0, 0, 1], [-1, 0, 0], [0, -1, 0], [0, 0, 0]])
    good = learn_rules(patterns, np.array([900.0, 40.0, 30.0, 5.0]))
    assert good[0] > 0.9 and good[1] < 0.1 and good[2] < 0.1 and good[3] > 0.5


def test_quality_keeps_prose_and_all_columns(spark):
    rng = random.Random(8)
    prose = ". ".join(" ".join(rng.choices(["field", "dry", "leaves", "green", "rain", "spore"], k=9)) for _ in range(9)) + "."
    junk = " ".join(f"field{i}$$$ ### dry%%%" for i in range(30))
    rows = [(i, f"{prose} {i}", "x") for i in range(40)] + [(100 + i, f"{junk} {i}", "x") for i in range(5)]
    rows += [(None, None, None), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(judged) == 46 and not judged[None].kept and judged[None].base_failed
    left = keep_good(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(40))
    assert judge_quality(docs.limit(0)).count() == keep_good(docs.limit(0)).count() == 0


def test_quality_measures_each_text_once(spark):
    docs = spark.createDataFrame([(1, "rain on dry leaves. " * 9)], DOCS)
    plan = keep_good(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") == 1


@pytest.fixture(scope="module")
def insults(spark):
    """Documents made up for the test: "blorp" and words that begin with "snark" stand for insults."""
    rng = random.Random(4)
    plain = ["rust", "wheat", "rain", "leaf", "field", "spore", "soil", "crop", "June", "east"]
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randrange(1, 9))]
        if i % 5 == 0:
            sentences[-1] += " " + rng.choice(["blorp", "snarkish", f"snark{'abcdefgh'[i // 5 % 8]}"])
        rows.append((i, ". ".join(sentences) + ".", "y"))
        labels.append((i, int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxic_documents_and_sentences_are_found(insults):
    docs, labels = insults
    found = score_toxicity(docs, labels).join(labels, "doc_id").join(docs.select("doc_id", "text"), "doc_id").collect()
    unseen = [r for r in found if r.held_out]
    assert len(unseen) > 80 and sum(r.predicted == r.toxic for r in unseen) > 0.95 * len(unseen)
    for row in found:
        for span in row.sentences:
            assert "blorp" in row.text[span.starts:span.ends] or "snark" in row.text[span.starts:span.ends]
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns and 300 < left.count() < 340


def test_long_clean_texts_stay_clean(spark, insults):
    docs, labels = insults
    clean = ". ".join(r.text for r in docs.join(labels.where("toxic = 0"), "doc_id").select("text").limit(300).collect()) * 8
    rows = spark.createDataFrame([(1, clean), (2, f"{clean} You blorp. {clean}"), (3, "!!!"), (4, None)], DOCS)
    found = {r.doc_id: r for r in score_toxicity(rows.unionByName(docs.select("doc_id", "text").where("doc_id >= 5")), labels).where("doc_id < 5").collect()}
    assert clean.count(".") > 10_000 and found[1].score < 0.7 and not found[1].sentences
    assert found[2].predicted == 1 and [rows.where("doc_id = 2").first().text[s.starts:s.ends].strip() for s in found[2].sentences] == ["You blorp."]
    assert found[3].score == found[4].score < 0.1


def test_score_is_the_noisy_or_of_sentences():
    model = SentenceModel(0.05, {"rude": 1.0, "rud*": 0.5, "vile": 0.3})
    clean = math.exp(-0.05)
    for sentence in ("Rude and vile", "nothing", "vile"):
        chance = 1 - math.exp(-sum(model.weights.get(f, 0) for w in sentence.split() for f in features(w)))
        clean *= 1 - chance
    assert math.isclose(model.judge("Rude and vile. nothing! vile")[0], 1 - clean)


def test_toxicity_without_labels_or_texts(spark, insults):
    docs, labels = insults
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "a")], DOCS)
    assert [r.predicted for r in score_toxicity(odd, labels.limit(0)).collect()] == [0, 0, 0]
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_ngram_scores(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{w} {w}next" for w in rng.choices("abcdefgh", k=30))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "A  anext\nunknown")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    held = {r.doc_id for r in docs.where(held_out(7, 2)).collect()}
    tokens = {i: (t or "").lower().split() + [""] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i not in held for w in words)
    size = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in words)
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i in held, len(words), sum(w in counts for w in words), size)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0
    unseen = [found[i] for i in held if i < 300]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)
    assert score_texts(docs.limit(0)).count() == 0


def test_longer_runs_predict_what_pairs_cannot(spark):
    cycle = "a a b b ".split() * 12
    docs = spark.createDataFrame([(i, " ".join(cycle[i % 4:i % 4 + 40])) for i in range(200)], DOCS)
    pairs, runs = ({r.doc_id: r.score for r in score_texts(docs, order).collect()} for order in (2, 3))
    assert all(runs[i] > 0.4 * pairs[i] for i in range(200))
    assert all(math.isclose(runs[i], runs[i % 4], rel_tol=1e-9) for i in range(200))


def test_weights_follow_the_better_estimate():
    weights = learn_weights(np.array([[5, -1, -30], [5, -2, -30]]), np.array([500, 500]), 1e-6)
    assert weights[5, 0] > 0.95 and np.allclose(weights.sum(axis=1), 1)
