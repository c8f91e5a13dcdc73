"""What the sources offer and what has landed from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.plans.sql_parts import LATEST_GRADINGS_CTE
from blightcast.sources import surveys, tables


def _entries(df: DataFrame, names: dict[str, Column], listed: bool, updated: Column | None = None) -> DataFrame:
    """One row per kind and row of ``df``; ``updated`` says when the named data landed, if it did."""
    found = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))
                                for kind, name in names.items())))
    update = F.lit(None).cast("timestamp_ntz") if updated is None else updated
    return df.select(found.alias("e"), F.lit(listed).alias("listed"), F.lit(updated is not None).alias("linked"),
                     update.alias("last_update")).select("e.*", "listed", "linked", "last_update")


def source_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Crops, pests and weather parameters: whether catalogues list them, data has landed, and when it last did.

    Survey data counts by the latest delivery of each document.  Every source
    is reduced to its few names before anything is shuffled.
    """
    docs = tables.survey_docs(spark, root)
    landed = surveys.flatten_gradings(
        surveys.latest_copies(docs.select("doc_id", "fetched_at", "crop", "visits")), ("crop",), keep=("fetched_at",))
    crop, pest, param = F.col("crop"), F.col("pest"), F.col("param_id")
    entries = (_entries(tables.pest_catalog(spark, root), {"crop": crop, "pest": pest}, True)
               .unionAll(_entries(docs, {"crop": crop}, False))
               .unionAll(_entries(landed, {"crop": crop, "pest": pest}, False, F.col("fetched_at")))
               .unionAll(_entries(tables.station_catalog(spark, root), {"parameter": param}, True))
               .unionAll(_entries(tables.station_readings(spark, root), {"parameter": param}, False, F.col("loaded_at"))))
    return entries.where("name is not null").groupBy("kind", "name").agg(
        F.max("listed").alias("listed"), F.max("linked").alias("linked"), F.max("last_update").alias("last_update"))


SOURCE_CATALOG_SQL = f"""WITH {LATEST_GRADINGS_CTE},
landed AS (SELECT g.crop, g.pest, d.fetched_at FROM latest_gradings g JOIN latest_docs d USING (doc_id)),
names AS (SELECT 'crop' AS kind, crop AS name FROM pest_catalog UNION SELECT 'crop', crop FROM survey_docs
          UNION SELECT 'pest', pest FROM pest_catalog UNION SELECT 'pest', pest FROM landed
          UNION SELECT 'parameter', CAST(param_id AS VARCHAR) FROM station_catalog
          UNION SELECT 'parameter', CAST(param_id AS VARCHAR) FROM station_readings),
listed AS (SELECT 'crop' AS kind, crop AS name FROM pest_catalog UNION SELECT 'pest', pest FROM pest_catalog
           UNION SELECT 'parameter', CAST(param_id AS VARCHAR) FROM station_catalog),
linked AS (SELECT 'crop' AS kind, crop AS name, max(fetched_at) AS last_update FROM landed GROUP BY crop
           UNION ALL SELECT 'pest', pest, max(fetched_at) FROM landed GROUP BY pest
           UNION ALL SELECT 'parameter', CAST(param_id AS VARCHAR), max(loaded_at) FROM station_readings GROUP BY param_id)
SELECT n.kind, n.name, i.name IS NOT NULL AS listed, k.name IS NOT NULL AS linked, k.last_update
FROM names n LEFT JOIN listed i ON i.kind = n.kind AND i.name = n.name
             LEFT JOIN linked k ON k.kind = n.kind AND k.name = n.name
WHERE n.name IS NOT NULL"""
