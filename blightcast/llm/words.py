"""Words of a text (runs of bytes other than the six ASCII white-space characters), and choosing among like texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
GAP = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 22


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes of ``text`` with A-Z in lower case; a missing text is empty."""
    return (text or "").encode("utf-8").lower()


def word_blocks(data: bytes, word: re.Pattern = WORD, gap: re.Pattern = GAP) -> Iterator[list[bytes]]:
    """The words of ``data`` in order, in lists that stay small for very long texts.

    ``gap`` matches any byte that no ``word`` holds.
    """
    start = 0
    while start < len(data):
        end = min(len(data), start + BLOCK_BYTES)
        if end < len(data):
            cut = gap.search(data, end)
            end = cut.start() if cut else len(data)
        yield word.findall(data, start, end)
        start = end


def id_key(doc_id: str) -> tuple[Column, Column]:
    """Two columns without nulls that are equal where doc_ids are, missing ones included."""
    return F.coalesce(doc_id, F.lit(0)).alias("id"), F.col(doc_id).isNull().alias("no_id")


def chosen_rows(rows: DataFrame, winners: DataFrame, mark: str) -> DataFrame:
    """The documents in struct column ``doc`` of ``rows`` that ``winners`` (``mark``, id, no_id) names, each once.

    The id is part of the key, so a large group of like texts is spread over all tasks.
    """
    keys = [mark, "id", "no_id"]
    return rows.select("doc", mark, *id_key("doc.doc_id")).join(winners, keys).dropDuplicates(keys).select("doc.*")
