"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = r"[\s\S]"
FAN = 16


class SkipList:
    """Finds where the unit of a given rank begins, in code points, without walking all units.

    The bottom lane holds the width of each unit in code points.  A node of an
    express lane stands for ``FAN`` nodes of the lane below and carries how many
    units and how many code points they cover.
    """

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        units, chars = np.ones(len(widths), dtype=np.uint8), widths
        self.lanes = [(units, chars)]
        while len(units) > FAN:
            starts = np.arange(0, len(units), FAN)
            units, chars = (np.add.reduceat(w, starts, dtype=np.int64) for w in (units, chars))
            self.lanes.append((units, chars))

    def offset(self, rank: int) -> int:
        """Code points before the unit of this rank; all of them for the rank behind the last unit."""
        node = passed = offset = 0
        for units, chars in reversed(self.lanes):
            node *= FAN
            while node < len(units) and passed + int(units[node]) <= rank:
                passed, offset, node = passed + int(units[node]), offset + int(chars[node]), node + 1
        return offset


def unit_widths(text: str, unit: str = CODE_POINT) -> np.ndarray:
    """Code points from each match of ``unit`` to the next one; what precedes the first match belongs to it."""
    if unit == CODE_POINT:
        return np.ones(len(text), dtype=np.uint8)
    starts = [m.start() for m in re.finditer(unit, text)]
    return np.diff([0, *starts[1:], len(text)]) if starts else np.zeros(0, dtype=np.int64)


def rearrange(text: str, draws: tuple[int, ...], unit: str, used: int, suffix_first: int) -> tuple:
    """(units, form, code points of prefix and middle, output) for one text and its four draws."""
    units = SkipList(unit_widths(text, unit))
    if not text or draws[2] % 100 >= used or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units.size, "plain", None, None, text
    start, end = (units.offset(rank) for rank in sorted(d % (units.size + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return units.size, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.size, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on nothing but the seed and the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, used: int = 90, suffix_first: int = 20,
                   unit: str = CODE_POINT) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of ``docs`` (doc_id, text).

    ``used`` percent of the texts are cut at two of the ``n`` places between
    units, which are matches of the pattern ``unit``; their output has the
    middle last, and in ``suffix_first`` percent of them the suffix first.  The
    others stay plain, as do empty texts and those that hold one of the marks.
    A missing text is empty.  The cuts depend on seed, doc_id and text alone, so
    repeated rows get equal outputs; rows without doc_id draw alike.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [rearrange(text or "", drawn, unit, used, suffix_first) for text, *drawn in zip(texts, a, b, c, d)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select("doc_id", cut("text", *draws("doc_id", seed)).alias("cut")).select("doc_id", "cut.*")


def rebuilt(output: str, form: str) -> str:
    """The text that an output was made from."""
    if form == "plain":
        return output
    first, rest = output[len(PREFIX):].split(SUFFIX if form == "psm" else PREFIX)
    second, middle = rest.split(MIDDLE)
    return first + middle + second if form == "psm" else second + middle + first


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that each output was made from."""

    @F.pandas_udf("string")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series(map(rebuilt, outputs, forms), dtype=object)

    return restore(output, form)


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every landed document, and digest the outputs and the texts rebuilt from them."""
    cut = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
