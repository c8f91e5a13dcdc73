"""Binary files of token ids with compressed document boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.llm.eliasfano import EliasFano, encode
from blightcast.llm.files import new_shared_folder, read_file, write_file
from blightcast.llm.positions import part_offsets
from blightcast.llm.tokens import default_tokenizer, encoder
from blightcast.session import cut_lineage

MAGIC = b"TOKENEF1"
IDS_PER_FILE = 1 << 23
WRITTEN = pa.schema([("part", pa.int64()), ("file", pa.string()), ("ids", pa.int64())])
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def to_bytes(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """One file: magic, bytes per id, number of documents, whether each has a doc_id, doc_ids, boundaries, ids.

    ``texts`` are ids as little-endian 32-bit numbers; they take 16 bits each in the file if all fit.
    """
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    ends = np.cumsum([len(t) // 4 for t in texts])
    return b"".join([MAGIC, np.array([width, len(texts)], dtype="<i8").tobytes(),
                     np.array([d is not None for d in doc_ids], dtype=np.uint8).tobytes(),
                     np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(), encode(ends), ids.astype(f"<u{width}").tobytes()])


class TokenFile:
    """Documents of one file by their place in it."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        width, count = np.frombuffer(data, dtype="<i8", count=2, offset=8).tolist()
        known = np.frombuffer(data, dtype=np.uint8, count=count, offset=24)
        numbers = np.frombuffer(data, dtype="<i8", count=count, offset=24 + count).tolist()
        self.doc_ids = [n if k else None for n, k in zip(numbers, known)]
        start = 24 + 9 * count
        self.ends = EliasFano(memoryview(data)[start:])
        self.ids = np.frombuffer(data, dtype=f"<u{width}", offset=start + self.ends.size)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def bounds(self, index: int) -> tuple[int, int]:
        """Where a document's ids begin and end."""
        return self.ends[index - 1] if index else 0, self.ends[index]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in ascending order of doc_id; a missing id comes first.

    Each document ends with ``end_id``, which is all that a missing or empty text
    has.  Returns the list of files: part (rising with doc_id), file and number
    of ids.  A file is closed once it has 8 million ids, so tasks hold little
    more than one at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = encoder(tokenizer).encode_all, np.array([end_id], dtype="<u4").tobytes()
        doc_ids, texts, size, part = [], [], 0, None

        def close() -> pa.RecordBatch:
            name = write_file(folder, to_bytes(doc_ids, texts))
            row = pa.RecordBatch.from_pylist([{"part": part, "file": name, "ids": size}], schema=WRITTEN)
            doc_ids.clear()
            texts.clear()
            return row

        for batch in batches:
            landed, values, numbers = (batch.column(i) for i in range(3))
            for doc_id, ids, number in zip(landed, encode_all(t.as_py() for t in values), numbers):
                part = number.as_py() if part is None else part
                doc_ids.append(doc_id.as_py())
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= IDS_PER_FILE:
                    yield close()
                    size, part = 0, part + 1
        if texts:
            yield close()

    order = ["doc_id", "tie"]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    part = F.shiftleft(F.spark_partition_id().cast("long"), 32).alias("part")
    return cut_lineage(ordered.select("doc_id", "text", part).mapInArrow(write, "part long, file string, ids long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before it), n_tokens and 32-bit ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held = TokenFile(read_file(folder, name))
                ends = held.ends.values()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                for first in range(0, len(held), 1000):
                    some = slice(first, first + 1000)
                    ids = [held.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[some], ends[some])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(held.doc_ids[some], pa.int64()), pa.array(starts[some] + offset),
                         pa.array(ends[some] - starts[some]), pa.array(ids, pa.binary())], schema=READ)

    placed = files.join(F.broadcast(part_offsets(files, "part", "ids")), "part")
    return placed.select("file", "offset").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all landed documents as token files in the shared folder, read them back and sum up each document."""
    target = new_shared_folder(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, default_tokenizer(), end_id=0)
    return read_token_files(files, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
