"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_text(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); case is kept."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def pest_column_name(pest: str) -> str:
    """Column name of a pest: spaces become underscores."""
    return pest.strip().replace(" ", "_")
