"""Packing of documents into training sequences, neighbours in content next to each other."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.tokens import default_tokenizer, encoder

GRAM_BITS, DIMENSIONS, GRID_BITS = 12, 4, 12
BLOCK, SAMPLED = 1 << 20, 20_000
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def hashed_vector(data: bytes) -> np.ndarray:
    """How often each bucket of hashed four-byte runs occurs in a text."""
    counts = np.zeros(1 << GRAM_BITS)
    for start in range(0, len(data), BLOCK):
        run = np.frombuffer(data[start:start + BLOCK + 3], dtype=np.uint8).astype(np.uint32)
        if len(run) > 3:
            grams = run[:-3] | run[1:-2] << 8 | run[2:-1] << 16 | run[3:] << 24
            counts += np.bincount(grams * np.uint32(2654435761) >> (32 - GRAM_BITS), minlength=1 << GRAM_BITS)
    return counts


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole coordinates below 2 to the power of ``bits``.

    From the highest bit down, coordinates are exchanged with the first or
    turned over as the curve does in the cell they lie in; the Gray code of what
    is left, read across the dimensions, is the place.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            inside = (x[axis] >> level & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def curve_keys(texts: pd.Series, seed: int = 7) -> np.ndarray:
    """Place of each text on a Hilbert curve through a random projection of hashed vectors; empty texts share one."""
    projection = np.random.default_rng(seed).standard_normal((1 << GRAM_BITS, DIMENSIONS))
    vectors = np.zeros((len(texts), DIMENSIONS))
    for i, text in enumerate(texts):
        counts = hashed_vector((text or "").encode("utf-8"))
        vectors[i] = counts @ projection / max(1.0, np.linalg.norm(counts))
    cells = ((np.tanh(vectors / 2) + 1) / 2 * ((1 << GRID_BITS) - 1)).astype(np.int64)
    return hilbert_key(cells, GRID_BITS)


def on_curve(text: str, tie: str, bounds: list[tuple[int, int]]) -> Column:
    """A struct of each text's place on the curve and the stretch between ``bounds`` that it lies in."""

    @F.pandas_udf("curve long, part int")
    def place(texts: pd.Series, ties: pd.Series) -> pd.DataFrame:
        keys = curve_keys(texts)
        return pd.DataFrame({"curve": keys, "part": [bisect(bounds, pair) for pair in zip(keys.tolist(), ties.tolist())]})

    return place(text, tie)


def along_curve(docs: DataFrame) -> DataFrame:
    """(doc_id, text, part) in the order of the curve, ``part`` being the stretch that a partition holds.

    Ties, such as copies, are spread by a hash.  Stretches are cut by a sample of
    about ``SAMPLED`` documents that the same table always gives again, so
    every action sees the same order and the same stretches.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("tie"))
    parts, step = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // SAMPLED + 1
    sample = rows.where(F.pmod("tie", F.lit(step)) == 0).select(on_curve("text", "tie", [])["curve"].alias("curve"), "tie")
    found = sorted(map(tuple, sample.collect()))
    bounds = [found[len(found) * i // parts] for i in range(1, parts)] if found else []
    placed = rows.select("*", on_curve("text", "tie", bounds).alias("place")).select("doc_id", "text", "tie", "place.*")
    return (placed.repartitionById(parts, "part").sortWithinPartitions("curve", "tie", "doc_id")
            .select("doc_id", "text", F.col("part").cast("long").alias("part")))


class Packer:
    """Cuts a stream of documents into full sequences, and what is left at its end into powers of two."""

    def __init__(self, part: int, length: int):
        self.next_id, self.length, self.held, self.room = part << 32, length, [], length
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document's ids, four bytes each."""
        total = len(ids) // 4
        start = 0
        while start < total:
            taken = min(self.room, total - start)
            self.held.append((doc_id, start, taken, ids[4 * start:4 * (start + taken)], total))
            start, self.room = start + taken, self.room - taken
            if not self.room:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc_id, start, taken, ids, total in self.held:
            self.rows.append((doc_id, start, taken, ids, total, self.next_id, offset))
            offset += taken
        self.next_id, self.held, self.room = self.next_id + 1, [], self.length

    def finish(self) -> None:
        """Lay out the rest as sequences whose lengths are powers of two, so that none needs padding."""
        rest, self.held = self.held, []
        left = sum(piece[2] for piece in rest)
        self.room = 1 << left.bit_length() - 1 if left else self.length
        for doc_id, start, taken, ids, total in rest:
            done = 0
            while done < taken:
                step = min(self.room, taken - done)
                self.held.append((doc_id, start + done, step, ids[4 * done:4 * (done + step)], total))
                done, left, self.room = done + step, left - step, self.room - step
                if not self.room:
                    self._close()
                    self.room = 1 << left.bit_length() - 1 if left else self.length

    def batch(self) -> pa.RecordBatch:
        """The pieces finished since the last call."""
        columns = zip(*self.rows) if self.rows else [[] for _ in PIECES]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of the tokenised rows of ``docs`` (doc_id, text), laid end to end in sequences of ``length`` ids.

    Documents are ordered along a space-filling curve, so a sequence holds
    similar ones.  Each partition of that order is packed by itself: its sequences are full but for the last
    ids, which go into sequences whose lengths are powers of two.  A missing text
    is empty and has only ``end_id``; repeated rows are packed one by one.  ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        encode_all, end = encoder(tokenizer).encode_all, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            doc_ids, texts, parts = (batch.column(i) for i in range(3))
            for doc_id, ids, part in zip(doc_ids, encode_all(t.as_py() for t in texts), parts):
                packer = packer or Packer(part.as_py(), length)
                packer.add(doc_id.as_py(), ids + end)
                if len(packer.rows) >= 2000:
                    yield packer.batch()
        if packer:
            packer.finish()
            yield packer.batch()

    return along_curve(docs).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_summary(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids; documents end with id 1."""
    return pack_documents(docs, tokenizer, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all landed documents into sequences of 2048 ids."""
    return packed_summary(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
