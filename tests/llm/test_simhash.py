"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from blightcast.llm.components import connected_components
from blightcast.llm.simhash import close_links, near_duplicates


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\v\f\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest reachable index for each fingerprint, comparing every pair."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["Rust", "wheat", "leaf", "été", "spot", "x", "field", "rain"]
    texts = [None, "", " \n\t", "one", "One two", "ONE TWO", "a b c", "word " * 400]
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(3, 400))]
        texts += [" ".join(words), " ".join(words), "\n".join(words[:-1] + ["changed"])]
    rows = [(i, t, "shadow") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(prints, 2)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_keep_every_chain(spark, distance):
    rng = random.Random(5)
    prints = [4, 9, 12, 13]
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints.append(value)
            for _ in range(rng.choice([1, 2, 2, 3])):
                value ^= 1 << rng.randrange(64)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = close_links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = plain_groups(prints, distance)
    for i, p in enumerate(signed):
        members = {signed[j] for j in range(len(signed)) if expected[j] == expected[i]}
        assert found.get(p, p) == min(members)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "A b c")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [4, 4, 4]


def test_long_path_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    roots = connected_components(edges)
    assert roots.count() == 301 and roots.where("root <> 0").count() == 0


def test_distance_must_be_small(spark):
    with pytest.raises(ValueError):
        close_links(spark.range(1).withColumnRenamed("id", "fp"), distance=3)
