"""Byte-level BPE: token ids of texts from a rank file, and texts back from ids."""

from __future__ import annotations

import os
import unicodedata
from array import array
from base64 import b64decode
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_CACHED = 300_000
BLOCK = 1 << 20
SHORT_SLICE = 500

#: White space of Unicode outside the general category Z.
CONTROL_SPACE = "\t\n\v\f\r\x85"
#: Where the splitting automaton is after a character.  MARK: at an apostrophe that opens a token; WANT_E, WANT_L:
#: behind the first letter of 're, 've or 'll; DONE: at the end of a contraction.
LETTER, NUMBER, OTHER, MARK, BLANK, SPACE, WANT_E, WANT_L, DONE = range(9)
KIND = np.array([0, 1, 2, 2, 3, 3, 0, 0, 0], dtype=np.uint8)
#: Classes of characters: the five plain ones, then those that matter in contractions.
PLAIN = {"letter": 0, "number": 1, "other": 2, "blank": 3, "space": 4}
APOSTROPHE, SHORT, R_OR_V, E, L = range(5, 10)


def _transitions() -> np.ndarray:
    """For each class of character, the state that each state leads to."""
    table = np.empty((10, 9), dtype=np.uint8)
    table[:5] = np.array([LETTER, NUMBER, OTHER, BLANK, SPACE])[:, None]
    table[APOSTROPHE] = [MARK, MARK, OTHER, OTHER, OTHER, MARK, MARK, MARK, MARK]
    table[SHORT:] = LETTER
    table[SHORT, MARK] = DONE
    table[R_OR_V, MARK], table[E, WANT_E] = WANT_E, DONE
    table[L, MARK], table[L, WANT_L] = WANT_L, DONE
    return table


def _compositions(functions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that these (one a row) give when applied in turn, and the number of each pair's composition."""
    known = {f.tobytes(): f for f in functions}
    found = list(known.values())
    for f in found:
        for g in functions:
            joined = g[f]
            if known.setdefault(joined.tobytes(), joined) is joined:
                found.append(joined)
    number = {f.tobytes(): i for i, f in enumerate(found)}
    return np.stack(found), np.array([[number[g[f].tobytes()] for f in found] for g in found], dtype=np.uint8)


#: Functions of the classes first, in their order, then their compositions; AFTER[g, f] is the number of "f, then g".
FUNCTIONS, AFTER = _compositions(_transitions())


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    names = {"L": "letter", "N": "number", "Z": "space"}
    classes = np.array([PLAIN[names.get(unicodedata.category(chr(c))[0], "other")] for c in range(0x110000)], dtype=np.uint8)
    for chars, kind in ((CONTROL_SPACE, PLAIN["space"]), (" ", PLAIN["blank"]), ("'", APOSTROPHE), ("stmd", SHORT),
                        ("rv", R_OR_V), ("e", E), ("l", L)):
        classes[[ord(c) for c in chars]] = kind
    return classes


def slice_starts(text: str) -> np.ndarray:
    """Where the tokens' slices of ``text`` begin: words, numbers and signs with the blank before them, contractions, gaps.

    Each character is a function from states to states.  Composing functions is
    associative, so those of neighbours are composed for all characters at once,
    then those of neighbouring pairs.  Whatever came before, four characters lead
    to one state, so this gives the state after every character.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    symbols = np.concatenate([np.full(4, PLAIN["space"], dtype=np.uint8), character_classes()[codes]])
    for width in (1, 2):
        symbols[width:] = AFTER[symbols[width:], symbols[:-width]]
    states = FUNCTIONS[symbols[3:], SPACE]
    before, state = states[:-1], states[1:]
    kind, kind_before = KIND[state], KIND[before]
    gap = kind == 3
    starts = np.where(gap, kind_before != 3, ((kind != kind_before) & (before != BLANK)) | (before == DONE))
    starts[:-1] |= gap[:-1] & ~gap[1:]
    starts[:1] = True
    ends = np.flatnonzero(state == DONE)
    starts[ends - (before[ends] != MARK)] = False
    return np.flatnonzero(starts)


def text_blocks(text: str) -> list[str]:
    """``text`` in blocks of about a million characters, cut where a blank follows another character than white space."""
    blocks, start = [], 0
    while len(text) - start > 2 * BLOCK:
        cut = text.find(" ", start + BLOCK)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        blocks.append(text[start:cut])
        start = cut
    return [*blocks, text[start:]]


class BytePairs(dict):
    """Ids by slice of text, each merged at its first use; a full cache takes no more."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens])

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.merge(piece.encode("utf-8"))).tobytes()
        if len(self) < MOST_CACHED:
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join neighbours whose union has the lowest rank, leftmost first, until no union is a token."""
        if data in self.ranks:
            return [self.ranks[data]]
        return self._merge_short(data) if len(data) <= SHORT_SLICE else self._merge_long(data)

    def _merge_short(self, data: bytes) -> list[int]:
        """Looks for the lowest rank among all neighbours each time."""
        find, never = self.ranks.get, len(self.tokens)
        bounds = list(range(len(data) + 1))
        unions = [find(data[i:i + 2], never) for i in range(len(data) - 1)]
        while unions and (lowest := min(unions)) < never:
            i = unions.index(lowest)
            del bounds[i + 1], unions[i]
            if i < len(unions):
                unions[i] = find(data[bounds[i]:bounds[i + 2]], never)
            if i:
                unions[i - 1] = find(data[bounds[i - 1]:bounds[i + 1]], never)
        return [self.ranks[data[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, data: bytes) -> list[int]:
        """Keeps the unions in a queue, so that slices without any break stay cheap."""
        ranks, size = self.ranks, len(data)
        after = list(range(1, size + 1)) + [size + 1]  # where the part that begins here ends; 0 once it is joined to another
        before = list(range(-1, size))
        queue = [(ranks[data[i:i + 2]], i, i + 2) for i in range(size - 1) if data[i:i + 2] in ranks]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = after[start]
            if not middle or middle >= size or after[middle] != end:
                continue
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                joined = data[start:after[end]]
                if joined in ranks:
                    heappush(queue, (ranks[joined], start, after[end]))
            if start:
                joined = data[before[start]:end]
                if joined in ranks:
                    heappush(queue, (ranks[joined], before[start], end))
        out, start = [], 0
        while start < size:
            out.append(ranks[data[start:after[start]]])
            start = after[start]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a missing text has none."""
        found = []
        for block in text_blocks(text) if text else ():
            bounds = slice_starts(block).tolist()
            found.append(b"".join([self[block[start:end]] for start, end in zip(bounds, [*bounds[1:], len(block)])]))
        return np.frombuffer(b"".join(found), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def byte_pairs(path: str) -> BytePairs:
    """One table per worker process and file."""
    return BytePairs(path)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(text: Column, path: str) -> Column:
    """The ids of each text as little-endian unsigned 32-bit numbers."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        table = byte_pairs(path)
        return pd.Series([table.encode(t).astype("<u4").tobytes() for t in texts], dtype=object)

    return encode(text)


def token_ends(ids: Column, path: str) -> Column:
    """The byte of the text where each id ends, for cutting a text between tokens and decoding parts of it."""

    @F.pandas_udf("array<long>")
    def ends(codes: pd.Series) -> pd.Series:
        table = byte_pairs(path)
        return pd.Series([np.cumsum(table.sizes[np.frombuffer(c, dtype="<u4")]) for c in codes])

    return ends(ids)


def decode_ids(ids: Column, path: str) -> Column:
    """The UTF-8 bytes that each row's ids stand for."""

    @F.pandas_udf("binary")
    def decode(codes: pd.Series) -> pd.Series:
        table = byte_pairs(path)
        return pd.Series([table.decode(np.frombuffer(c, dtype="<u4")) for c in codes], dtype=object)

    return decode(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode each row of ``docs`` (doc_id, text), decode the ids, and sum up both; a missing text is empty."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summary(codes: pd.Series) -> pd.DataFrame:
        table, rows = byte_pairs(path), []
        for ids in (np.frombuffer(c, dtype="<u4") for c in codes):
            rows.append((len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                         sha256(table.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = docs.select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
    return encoded.select("doc_id", summary("ids").alias("s")).select("doc_id", "s.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all landed documents."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), default_ranks())
