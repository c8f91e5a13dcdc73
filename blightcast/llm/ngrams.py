"""Probability of texts under an interpolated word model learned from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.words import lowered, word_blocks
from blightcast.session import cut_lineage

FOLDS, HELD_OUT, TUNING = 7, 2, 3
BLOCK_TOKENS = 1 << 20
KEYS_PER_BUCKET = 1 << 20
STEPS = 10
BUCKETS = 64
BLOCKS = "block long, tuning boolean, doc_ids array<long>, held array<boolean>, lengths binary, hashes binary, tokens binary"
REQUESTS = "grams int, bucket int, block long, tuning boolean, keys binary, counts binary"
REPLIES = "grams int, bucket int, block long, counts binary, tuned binary, distinct long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
U = np.uint64


def _schema(text: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64(),
             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in text.split(", "))])


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, behind their number."""
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expand(data: bytes, kind: str) -> np.ndarray:
    """The array that ``squeeze`` was given."""
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), dtype=kind)


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenised documents in blocks of about a million tokens, those for tuning in blocks of their own."""
    schema, number = _schema(BLOCKS), 0
    open_blocks = {tuning: ([], [], [], {b"": 0}, []) for tuning in (False, True)}

    def close(part: int, tuning: bool) -> pa.RecordBatch:
        doc_ids, held, lengths, words, tokens = open_blocks[tuning]
        open_blocks[tuning] = ([], [], [], {b"": 0}, [])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        return pa.RecordBatch.from_pylist([{
            "block": part << 32 | number, "tuning": tuning, "doc_ids": doc_ids, "held": held,
            "lengths": squeeze(np.array(lengths, dtype=np.int64)), "hashes": hashes.tobytes(),
            "tokens": squeeze(np.concatenate(tokens))}], schema=schema)

    part = 0
    for batch in batches:
        for doc_id, text, fold, part in zip(*(batch.column(i) for i in range(4))):
            fold, part = fold.as_py(), part.as_py()
            doc_ids, held, lengths, words, tokens = open_blocks[fold == TUNING]
            before = len(tokens)
            for some in word_blocks(lowered(text.as_py())):
                tokens.append(np.array([words.setdefault(w, len(words)) for w in some], dtype=np.uint32))
            tokens.append(np.zeros(1, dtype=np.uint32))
            doc_ids.append(doc_id.as_py())
            held.append(fold == HELD_OUT)
            lengths.append(sum(map(len, tokens[before:])))
            if sum(lengths[-1:]) and sum(lengths) >= BLOCK_TOKENS:
                yield close(part, fold == TUNING)
                number += 1
    for tuning in (False, True):
        if open_blocks[tuning][0]:
            yield close(part, tuning)
            number += 1


class Block:
    """The tokens of a block with the keys of its distinct words, word pairs and so on up to runs of ``order`` words.

    ``keys`` are in ascending order, and ``index`` has each token's place among them.
    """

    def __init__(self, row: dict, order: int):
        self.row, self.lengths = row, expand(row["lengths"], "i8")
        self.starts = np.cumsum(self.lengths) - self.lengths
        hashes, tokens = np.frombuffer(row["hashes"], dtype="u8"), expand(row["tokens"], "u4")
        self.training = np.repeat(~np.array(row["held"], dtype=bool), self.lengths)
        by_key = np.argsort(hashes)
        place = np.empty_like(by_key)
        place[by_key] = np.arange(len(by_key))
        self.end, self.keys, self.index = place[0], [hashes[by_key]], [place[tokens]]
        words = runs = hashes[tokens]
        for _ in range(order - 1):
            runs = self.before(runs, hashes[0]) * U(0x9E3779B97F4A7C15) + words
            runs = (runs ^ runs >> U(29)) * U(0xBF58476D1CE4E5B9)
            runs ^= runs >> U(32)
            keys, index = np.unique(runs, return_inverse=True)
            self.keys.append(keys)
            self.index.append(index)

    def before(self, values: np.ndarray, first: int) -> np.ndarray:
        """The value of the token before each; ``first`` where a document starts, as it follows the end of another."""
        moved = np.concatenate([values[:1], values[:-1]])
        moved[self.starts] = first
        return moved

    def estimates(self, totals: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each token, how frequent its contexts of one word, two words and so on are, and its chance behind each, longest first.

        The last chance is that of the word alone.  It is 0 behind a context that ``totals`` lack.
        """
        found = [total[index] for total, index in zip(totals, self.index)]
        contexts = [self.before(runs, totals[0][self.end]) for runs in found[:-1]]
        chances = [np.where(c > 0, runs / np.maximum(c, 1), 0) for c, runs in zip(contexts, found[1:])]
        return np.array(contexts).reshape(-1, len(found[0])), np.array([*chances[::-1], found[0] / max(size, 1)])

    def counts(self, keys: np.ndarray, index: np.ndarray) -> np.ndarray:
        """How often training documents of this block have each key."""
        return np.bincount(index[self.training], minlength=len(keys)).astype("<u4")


def _requests(buckets: list[int]):
    """Sends each block's keys and counts to the buckets that add them up."""
    schema = _schema(REQUESTS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch.slice(row, 1).to_pylist()[0], len(buckets))
                for grams, (size, keys, index) in enumerate(zip(buckets, block.keys, block.index), 1):
                    counts = block.counts(keys, index)
                    owner = ((keys >> U(32)) * U(size) >> U(32)).astype(np.int64)
                    edges = np.searchsorted(owner, np.arange(size + 1))
                    yield pa.RecordBatch.from_pylist(
                        [{"grams": grams, "bucket": b, "block": block.row["block"], "tuning": block.row["tuning"],
                          "keys": keys[edges[b]:edges[b + 1]].tobytes(), "counts": squeeze(counts[edges[b]:edges[b + 1]])}
                         for b in np.flatnonzero(np.diff(edges)).tolist()], schema=schema)

    return send


def _add_up(requests: pa.Table) -> pa.Table:
    """Totals of a bucket's keys, sent back to each block in the order it asked; tuning blocks get their part as well."""
    rows = requests.to_pylist()
    keys = [np.frombuffer(r["keys"], dtype="u8") for r in rows]
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([expand(r["counts"], "u4") for r in rows])
    tuning = np.repeat([r["tuning"] for r in rows], [len(k) for k in keys])
    total = np.bincount(index, counts, minlength=len(distinct)).astype("<i8")
    tuned = np.bincount(index, counts * tuning, minlength=len(distinct)).astype("<i8")
    replies, start = [], 0
    for row, own in zip(rows, keys):
        asked = index[start:start + len(own)]
        start += len(own)
        replies.append({"grams": row["grams"], "bucket": row["bucket"], "block": row["block"], "counts": squeeze(total[asked]),
                        "tuned": squeeze(tuned[asked]) if row["tuning"] else None, "distinct": 0})
    replies[0]["distinct"] = int((total > 0).sum())
    return pa.Table.from_pylist(replies, schema=_schema(REPLIES))


def _totals(replies: pa.Table, grams: int, column: str) -> np.ndarray:
    rows = sorted((r["bucket"], r[column]) for r in replies.select(["grams", "bucket", column]).to_pylist() if r["grams"] == grams)
    return np.concatenate([expand(data, "i8") for _, data in rows])


def context_bucket(contexts: np.ndarray) -> np.ndarray:
    """By the longest context that occurs; those of one length are as frequent as others of the same power of two."""
    buckets = np.zeros(contexts.shape[1], dtype=np.int64)
    for longer, counts in enumerate(contexts):
        buckets = np.where(counts > 0, BUCKETS * longer + np.ceil(np.log2(counts + 1.0)).astype(np.int64), buckets)
    return buckets


def _tuning_cells(size: int, order: int):
    """Counts tuning tokens by context bucket and by rounded logarithms of their estimates, that of the longest run first.

    The estimates leave out all tuning documents, which are therefore held out.
    """

    def count(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        cells = np.empty((0, order + 1), dtype=np.int64), np.empty(0, dtype=np.int64)
        if blocks.num_rows and replies.num_rows:
            block = Block(blocks.to_pylist()[0], order)
            contexts, chances = block.estimates(
                [_totals(replies, n, "counts") - _totals(replies, n, "tuned") for n in range(1, order + 1)], size)
            with np.errstate(divide="ignore"):
                logs = np.log10(chances)
            steps = np.where(np.isfinite(logs), np.round(np.maximum(logs, -90) * STEPS), 1).astype(np.int64)
            cells = np.unique(np.column_stack([context_bucket(contexts), *steps]), axis=0, return_counts=True)
        return pa.table({**{f"cell{i}": cells[0][:, i] for i in range(order + 1)}, "tokens": cells[1].astype(np.int64)})

    return count


def learn_weights(cells: np.ndarray, tokens: np.ndarray, unseen: float, rounds: int = 100) -> np.ndarray:
    """Weights of the estimates and of a uniform one for each context bucket (64 rows a context length), by expectation-maximisation.

    ``cells`` has context bucket and the rounded logarithms, 1 standing for an
    estimate of zero.  Each estimate has one imagined token per bucket.
    """
    kinds = cells.shape[1]
    rows = BUCKETS * max(kinds - 2, 1)
    weights = np.full((rows, kinds), 1 / kinds)
    if len(cells):
        bucket = cells[:, 0]
        chances = np.column_stack([np.where(cells[:, 1:] > 0, 0, 10.0 ** (cells[:, 1:] / STEPS)), np.full(len(cells), unseen)])
        for _ in range(rounds):
            share = weights[bucket] * chances
            share *= (tokens / share.sum(axis=1))[:, None]
            sums = np.column_stack([np.bincount(bucket, share[:, i], minlength=rows) for i in range(kinds)]) + 1
            weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _score(weights: np.ndarray, size: int, distinct: int, order: int):
    """Sums log probabilities over each document of a block."""

    def score(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        if not blocks.num_rows:
            return pa.Table.from_pylist([], schema=_schema(SCORES))
        block = Block(blocks.to_pylist()[0], order)
        totals = [_totals(replies, n, "counts") for n in range(1, order + 1)]
        contexts, chances = block.estimates(totals, size)
        word, mix = totals[0][block.index[0]], weights[context_bucket(contexts)].T
        # a context that training texts lack has no estimate: its weight goes to the others
        mix = np.concatenate([mix[:order - 1] * (contexts[::-1] > 0), mix[order - 1:]])
        chance = (mix[:order] * chances).sum(axis=0) + mix[order] / (distinct + 1)
        chance /= mix.sum(axis=0)
        add = lambda values: np.add.reduceat(values, block.starts)
        return pa.table([block.row["doc_ids"], block.row["held"], block.lengths, add((word > 0).astype(np.int64)),
                         add(np.log10((word + 1) / (size + distinct + 1))), add(np.log10(chance))], schema=_schema(SCORES))

    return score


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """Log probability of each row of ``docs`` (doc_id, text) under a model of runs of up to ``order`` words.

    A word's chance is a mixture of how often it follows the words before, for
    each number of them below ``order``, how often it occurs at all, and one
    chance for every word and the unknown one.  The mixture depends on how
    frequent the longest known run before the word is.  The model learns from
    documents outside the held-out fold; its weights are tuned on a fold that the
    counts then leave out.  Rows without doc_id are learned from; a missing text
    is empty and has only its end.

    Documents travel in blocks.  Each block asks for the counts of its own
    distinct words and runs, known by 64-bit hashes, so a frequent word costs one
    row per block, and no task holds the whole model.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")
    rows = docs.select(F.col("doc_id").cast("long"), "text", fold.alias("fold"), F.spark_partition_id().cast("long"))
    blocks = cut_lineage(rows.mapInArrow(_token_blocks, BLOCKS))

    def size_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = expand(row["lengths"], "i8")
                yield pa.RecordBatch.from_pylist([{"tokens": int(lengths.sum()), "words": len(row["hashes"]) // 8,
                                                   "training": int(lengths[~np.array(row["held"], dtype=bool)].sum())}])

    sizes = blocks.select("lengths", "held", "hashes", "tuning").mapInArrow(size_of, "tokens long, words long, training long").agg(
        F.sum("tokens"), F.sum("words"), F.sum("training")).first()
    tokens, words, training = (s or 0 for s in sizes)
    buckets = [words // KEYS_PER_BUCKET + 1] + [tokens // KEYS_PER_BUCKET + 1] * (order - 1)
    replies = cut_lineage(blocks.mapInArrow(_requests(buckets), REQUESTS).groupBy("grams", "bucket").applyInArrow(_add_up, REPLIES))
    distinct = replies.where("grams = 1").agg(F.sum("distinct")).first()[0] or 0

    tuning = blocks.where("tuning").groupBy("block").cogroup(replies.where("tuned is not null").groupBy("block"))
    tuned = blocks.where("tuning").mapInArrow(size_of, "tokens long, words long, training long").agg(F.sum("training")).first()[0] or 0
    names = [f"cell{i}" for i in range(order + 1)]
    cells = tuning.applyInArrow(_tuning_cells(max(training - tuned, 1), order), ", ".join(f"{n} long" for n in [*names, "tokens"])).groupBy(
        *names).agg(F.sum("tokens")).collect()
    table = np.array([tuple(c) for c in cells], dtype=np.int64).reshape(-1, order + 2)
    weights = learn_weights(table[:, :-1], table[:, -1], 1 / (distinct + 1))
    scored = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_score(weights, training, distinct, order), SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(training).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all landed documents."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
