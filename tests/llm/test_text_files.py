"""Shards, exact duplicates, token files, packing and archives: round trips and plain recounts."""

import base64
import random
import zlib
from hashlib import sha1, sha256

import numpy as np
from pyspark.sql import functions as F

from blightcast.llm import fuse
from blightcast.llm.archives import merge_index, read_archives, records, write_archives
from blightcast.llm.bytepairs import BytePairs, decode_ids, default_ranks, encode_texts, round_trip, token_ends
from blightcast.llm.eliasfano import EliasFano, encode
from blightcast.llm.exactdedup import drop_duplicates, even_ids, find_duplicates
from blightcast.llm.files import new_shared_folder
from blightcast.llm.losertree import merge_runs
from blightcast.llm.packing import hilbert_key, pack_documents
from blightcast.llm.sharding import shard_documents, shuffled_position
from blightcast.llm.tokenfiles import read_token_files, write_token_files
from blightcast.llm.tokens import Encoder, default_tokenizer, encoder

ODD = [None, "", " ", "A b", "a B", "a b", "it's 1２ ☃️ 'll\n\n  x", "<|endoftext|>", "word " * 3000, "é" * 5000, "a\r\n\tb", "a b"]


def documents(spark):
    rows = [(i, t, "z") for i, t in enumerate(ODD)] + [(None, "a b", "z"), (3, "A b", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def reference_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_shuffle_is_a_permutation(spark):
    for total in (1, 2, 3, 5, 17, 1000, 1023):
        places = spark.range(total).select(shuffled_position(F.col("id"), total, 3).alias("p")).collect()
        assert sorted(r.p for r in places) == list(range(total))


def test_shards_are_even_and_gapless(spark):
    shards = {}
    for row in shard_documents(documents(spark)).collect():
        shards.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {len(s) for s in shards.values()} <= {1, 2}
    assert shard_documents(documents(spark).limit(0)).count() == 0


def test_fuse_filter_has_no_false_negatives():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 7, 3000):
        keys = np.unique(rng.integers(0, 1 << 62, size).astype(np.uint64))
        data = fuse.build(keys)
        assert fuse.contains(data, keys).all()
        assert fuse.contains(data, rng.integers(1 << 62, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.01


def test_exact_duplicates(spark):
    docs = documents(spark)
    found = find_duplicates(docs, even_ids()).collect()
    groups = {}
    for row in docs.collect():
        groups.setdefault(sha256((row.text or "").encode().lower()).hexdigest(), []).append(row.doc_id)
    assert len(found) == docs.count()
    for row in found:
        ids = groups[row.text_sha256]
        assert (row.group_size, row.keep_id) == (len(ids), max(i for i in ids if i is not None))
    assert sum(r.kept for r in found) == len(groups)
    left = drop_duplicates(docs, even_ids())
    assert left.columns == docs.columns and left.count() == len(groups)
    assert find_duplicates(docs.limit(0), even_ids()).count() == 0


def test_byte_pairs_match_the_library_and_decode(spark):
    for row in round_trip(documents(spark), default_ranks()).where("doc_id is not null and doc_id <> 3").collect():
        ids = reference_ids(ODD[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == sha256((ODD[row.doc_id] or "").encode()).hexdigest()


def test_slices_and_merges_match_the_library():
    import os

    import tiktoken

    table = BytePairs(default_ranks())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md"), encoding="utf-8") as notes:
        pattern = notes.read().split('PATTERN = r"""')[1].split('"""')[0]
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table.ranks, special_tokens={})
    rng = random.Random(1)
    signs = [*"''strevlldm  \n\ta1!.S", "é", "２", "☃", "\x1c", "'re", "'ll", " '"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(15))) for _ in range(5000)] + ["a" * 3000, "ab" * 900 + "!" * 700]
    assert [t for t in texts if table.encode(t).tolist() != library.encode_ordinary(t)] == []


def test_token_ends_cut_texts_between_tokens(spark):
    text = "wheat rust's ☃ spores"
    ids = encode_texts(F.lit(text), default_ranks())
    row = spark.range(1).select(ids.alias("ids")).select(
        token_ends(F.col("ids"), default_ranks()).alias("ends"), decode_ids(F.substring("ids", 1, 8), default_ranks()).alias("two")).first()
    assert row.ends[-1] == len(text.encode()) and text.encode()[:row.ends[1]] == bytes(row.two)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(3)
    for size, top in ((0, 1), (1, 1), (1, 10**9), (500, 20), (700, 10**12)):
        values = np.sort(rng.integers(0, top, size))
        code = EliasFano(encode(values))
        assert (code.values() == values).all() and [code[i] for i in range(size)] == values.tolist()


def test_token_files_round_trip(spark):
    folder = new_shared_folder(spark, "tokens")
    docs = documents(spark)
    found = read_token_files(write_token_files(docs, folder, default_tokenizer(), 0), folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    at = 0
    for row in found:
        text = "a b" if row.doc_id is None else "A b" if row.doc_id == 3 else ODD[row.doc_id]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, reference_ids(text) + [0])
        at += row.n_tokens


def test_long_stretches_without_blanks_match_the_library():
    lines = "\n".join(f"word{i % 700}," for i in range(5000))
    for text in (lines, f"two words\n{lines}\n", f"\n{lines}\n\n{lines}\r\nend.", "a\x1c\nb\nc\n\x1cd\n\u3000e\n.\n'll"):
        assert np.frombuffer(encoder(default_tokenizer()).encode(text), "<u4").tolist() == reference_ids(text)
        assert list(Encoder(default_tokenizer()).encode_all([text, None, text])) == [encoder(default_tokenizer()).encode(text), b"", encoder(default_tokenizer()).encode(text)]


def test_packing_covers_every_id_without_padding(spark):
    sequences, texts = {}, {}
    for row in pack_documents(documents(spark).where("doc_id is not null and text is distinct from 'A b'"), default_tokenizer(), 1).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        texts.setdefault(row.doc_id, []).append((row.start, row.ids))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert ends[:-1] == [o for o, _ in sorted(pieces)] and ends[-1] <= 2048 and ends[-1].bit_count() == 1
    for doc_id, pieces in texts.items():
        assert np.frombuffer(b"".join(ids for _, ids in sorted(pieces)), "<u4").tolist() == reference_ids(ODD[doc_id]) + [1]


def test_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_key(grid, 2))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_runs_merge_in_order():
    rng = random.Random(2)
    for count in range(12):
        runs = [sorted(rng.choices(range(40), k=rng.randrange(9))) for _ in range(count)]
        assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_archives_round_trip(spark):
    payloads = ["<p>a</p>", None, "", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n", "<p>é</p>", "<p>a</p>"]
    rows = [(i + 5, f"http://www.Example.org/{i % 3}?q=a b" if i else None, p, "k") for i, p in enumerate(payloads)]
    pages = spark.createDataFrame([*rows, (None, "http://[", "<p>a</p>", "k")], "page_id long, url string, html string, digest string")
    folder = new_shared_folder(spark, "archives")
    files = write_archives(pages, folder, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    index = merge_index(read_archives(files, folder)).collect()
    assert [(r.url_key, r.captured) for r in index] == sorted((r.url_key, r.captured) for r in index)
    found = {r.page_id: r for r in index}
    first = {"<p>a</p>": 5, "": 6}
    for page_id, _, html, _ in [*rows, (None, None, "<p>a</p>", None)]:
        data, origin = (html or "").encode(), first.get(html or "", page_id)
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if origin == page_id else ("revisit", origin))


def test_copies_of_a_page_are_spread_among_many_repeated_ones(spark):
    page = F.when(F.col("id") < 5000, F.lit("<p>hot</p>")).otherwise((F.col("id") / 2).cast("long").cast("string"))
    pages = spark.range(210_000).select(F.col("id").alias("page_id"), F.lit("http://a.org/").alias("url"), page.alias("html"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        hot = base64.b32encode(sha1(b"<p>hot</p>").digest()).decode()
        found = records(pages, F.lit(None).cast("timestamp")).where(F.col("value").contains(hot))
        counts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(counts) == 5000 and max(counts) < 2500


def test_checksums_are_unsigned(spark):
    row = shard_documents(spark.createDataFrame([(1, "wheat rust")], "doc_id long, text string")).first()
    assert row.text_crc32 == zlib.crc32(b"wheat rust")


def test_every_action_packs_alike(spark, odd):
    pieces = pack_documents(spark.read.parquet(f"{odd}/documents.parquet"), default_tokenizer(), end_id=1)
    first, second = (sorted(map(tuple, pieces.select("doc_id", "start", "length", "sequence_id", "offset").collect()), key=str) for _ in range(2))
    assert first == second and len({p[3] for p in first}) > 100
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer(), end_id=1).count() == 0


def test_words_reach_the_tokenizer_in_bounded_numbers(monkeypatch):
    from blightcast.llm import tokens

    text = " ".join(f"word{i} und{i % 7}er" for i in range(100))
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 9, raising=False)
    sizes, learn = [], Encoder.learn
    monkeypatch.setattr(Encoder, "learn", lambda self, words: (sizes.append(len(words)), learn(self, words))[1])
    assert np.frombuffer(next(Encoder(default_tokenizer()).encode_all([text])), "<u4").tolist() == reference_ids(text)
    assert len(sizes) > 3 and max(sizes) <= 9


def test_a_full_cache_keeps_the_words_that_are_needed_next(monkeypatch):
    from blightcast.llm import tokens

    text = " ".join(f"{a}{b}er" for a in "abcdefg" for b in ("und", "ing", "ton"))
    monkeypatch.setattr(tokens, "MOST_CACHED", 10)
    encoder_, learned, learn = Encoder(default_tokenizer()), [], Encoder.learn
    monkeypatch.setattr(Encoder, "learn", lambda self, words: (learned.extend(words), learn(self, words))[1])
    first = next(encoder_.encode_all([text]))
    assert np.frombuffer(first, "<u4").tolist() == reference_ids(text)
    seen = len(learned)
    assert next(encoder_.encode_all([text])) == first and seen == len(learned) > 10


def test_a_word_is_encoded_once_whatever_marks_stand_behind_it(monkeypatch):
    learned, learn = [], Encoder.learn
    monkeypatch.setattr(Encoder, "learn", lambda self, words: (learned.extend(words), learn(self, words))[1])
    marks = ("", ".", "$$$", "***", "&&&.", "%", ")", "/", "--", '"', "@=", ".\nUnd", "$\n$")
    text = "so " + " ".join(f"rust{mark}" for mark in marks) + " rust's rust'. rust'$ r2$ é$$ 中|"
    assert np.frombuffer(next(Encoder(default_tokenizer()).encode_all([text])), "<u4").tolist() == reference_ids(text)
    assert learned.count("rust") == 1 and not any(w.startswith("rust") and w[4:] and "'" not in w for w in learned)
