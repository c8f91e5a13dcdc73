"""Survey documents: keep the latest delivery and flatten the nested visits.

A document is one field in one season.  It can land several times (an early
partial copy, exact repeats); the copy with the greatest ``fetched_at`` is the
complete one.  Flattening gives one row per grading, keyed by the document and
the 0-based positions of the visit and the grading, which also serve as the
input order of later "first value" rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blightcast.functions.dates import parse_survey_date
from blightcast.functions.text import strip_text

FIELD_ATTRIBUTES = ("crop", "variety", "county", "subregion", "northing", "easting",
                    "organic", "ploughed", "seedling_treatment", "previous_crop",
                    "second_previous_crop", "soil", "sowing_date", "trap_date",
                    "harvest_year")


def latest_copies(docs: DataFrame, key: str = "doc_id", version: str = "fetched_at",
                  tasks: int | None = None) -> DataFrame:
    """One row per ``key``: the copy with the greatest ``version``.

    Copies alike in key and version are identical, so any one of them is the
    answer.  ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, so repeated deliveries are thinned map-side.  With
    ``tasks`` the documents are dealt over so many tasks, and later steps by
    document stay in them.
    """
    if tasks:
        docs = docs.repartition(tasks, key)
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (docs.withColumn("_copy_rank", F.row_number().over(w))
            .where(F.col("_copy_rank") == 1).drop("_copy_rank"))


def flatten_gradings(docs: DataFrame, attributes: Sequence[str] = FIELD_ATTRIBUTES,
                     key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """One row per grading with field and visit attributes.

    ``visit_pos`` and ``grading_pos`` are 0-based array positions.  Documents
    without visits and visits without gradings give no rows.  ``obs_date`` and
    ``sowing_date`` are parsed from their text; ``pest`` is trimmed.
    """
    carried = [key, *keep, *attributes]
    visits = docs.select(*carried, F.posexplode("visits").alias("visit_pos", "visit"))
    gradings = visits.select(
        *carried, "visit_pos",
        F.col("visit.obs_date").alias("obs_date_text"),
        F.col("visit.visit_type").alias("visit_type"),
        F.col("visit.stage").alias("stage"),
        F.posexplode("visit.gradings").alias("grading_pos", "grading"),
    )
    out = gradings.select(
        *[F.col(c) for c in (key, *keep)],
        F.col("visit_pos").cast("int").alias("visit_pos"),
        F.col("grading_pos").cast("int").alias("grading_pos"),
        parse_survey_date(F.col("obs_date_text")).alias("obs_date"),
        F.col("obs_date_text"),
        "visit_type", "stage",
        strip_text(F.col("grading.pest")).alias("pest"),
        F.col("grading.method").alias("method"),
        F.col("grading.severity").alias("severity"),
        *[parse_survey_date(F.col(c)).alias(c) if c == "sowing_date" else F.col(c)
          for c in attributes],
    )
    return out


def latest_gradings(docs: DataFrame, attributes: Sequence[str] = FIELD_ATTRIBUTES,
                    tasks: int | None = None) -> DataFrame:
    """Flatten only each document's latest delivery."""
    cols = ["doc_id", "fetched_at", "visits", *attributes]
    return flatten_gradings(latest_copies(docs.select(*cols), tasks=tasks), attributes)
