"""Streaming jobs: incremental survey landing, the live pest panel and live
station-day weather.

Sources are read with Structured Streaming (file source with an explicit
schema); each micro-batch is merged into a versioned snapshot table through
``foreachBatch``, rewriting only the key buckets a batch touches.  Progress
lives in the stream's checkpoint folder, so a restart resumes at the first
uncommitted batch, and a replayed batch rebuilds the same buckets.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.operators import panel as panel_ops
from blightcast.operators import weather as wx
from blightcast.plans import params as P
from blightcast.session import checkpoint_dir, cut_lineage
from blightcast.sources import surveys, tables
from blightcast.streaming import snapshots

#: Every batch rewrites the buckets it touches, so a job that catches up takes many files in one.
FILES_AT_ONCE = 1000
INGEST_COLUMNS = ("doc_id", "fetched_at", "visit_pos", "grading_pos", "obs_date", "visit_type",
                  "stage", "pest", "method", "severity", "crop", "variety", "northing",
                  "easting", "harvest_year")


def work_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for a job under ``base`` or the cluster's shared checkpoint folder."""
    root = base or checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or pass a base folder")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landed files of one table, single files and folders of part files alike."""
    return (spark.readStream.schema(tables.SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{root}/{name}*.parquet"))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# --- survey documents -----------------------------------------------------------------

def ingest_batch(batch: DataFrame, epoch: int, table_base: str, quarantine_base: str) -> None:
    """Merge one batch of landed documents into the flat grading table by doc_id."""
    spark = batch.sparkSession
    latest = surveys.latest_copies(batch)
    flat = surveys.flatten_gradings(latest, keep=("fetched_at",))
    bad = flat.where(F.col("obs_date").isNull() & F.col("obs_date_text").isNotNull())
    bad.select("doc_id", "fetched_at", "visit_pos", "obs_date_text").distinct().write.mode(
        "overwrite").parquet(os.path.join(quarantine_base, f"epoch={epoch}"))
    rows = flat.select(*INGEST_COLUMNS)
    # A newer delivery without gradings still replaces the older rows: it is
    # kept as one marker row (null positions) that readers skip.
    marker = latest.select("doc_id", "fetched_at").join(
        rows.select("doc_id").distinct(), "doc_id", "left_anti")
    marker = marker.select(*[F.col(c) if c in ("doc_id", "fetched_at") else
                             F.lit(None).cast(rows.schema[c].dataType).alias(c)
                             for c in INGEST_COLUMNS])
    table = snapshots.BucketedTable(spark, table_base, "doc_id")
    table.merge(epoch, rows.unionByName(marker),
                lambda old, new: snapshots.replace_groups(old, new, "doc_id", "fetched_at"))


def ingest_survey_docs_to(spark: SparkSession, root: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Land survey documents incrementally into ``work``; returns the final table."""
    table_base = os.path.join(work, "gradings")
    quarantine = os.path.join(work, "quarantine")
    stream = table_stream(spark, root, "survey_docs", files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: ingest_batch(df, epoch, table_base, quarantine))
    _run(writer, os.path.join(work, "_checkpoint"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                       _ingest_schema(spark).fields)
    table = snapshots.BucketedTable(spark, table_base, "doc_id")
    return table.read(schema).where(F.col("visit_pos").isNotNull())


def _ingest_schema(spark: SparkSession):
    empty = spark.createDataFrame([], tables.SURVEY_DOC_SCHEMA)
    return surveys.flatten_gradings(empty, keep=("fetched_at",)).select(*INGEST_COLUMNS).schema


def ingest_survey_docs(spark: SparkSession, root: str) -> DataFrame:
    """Incrementally landed flat gradings of each document's latest delivery."""
    return ingest_survey_docs_to(spark, root, work_folder(spark, "ingest_survey_docs"), FILES_AT_ONCE)


def panel_batch(batch: DataFrame, epoch: int, table_base: str, quarantine_base: str) -> None:
    """Rebuild the panel rows of the documents in this batch and merge them by doc_id."""
    spark = batch.sparkSession
    latest = surveys.latest_copies(batch)
    flat = surveys.flatten_gradings(latest, keep=("fetched_at",))
    flat.where(F.col("obs_date").isNull() & F.col("obs_date_text").isNotNull()).select(
        "doc_id", "fetched_at").distinct().write.mode("overwrite").parquet(
        os.path.join(quarantine_base, f"epoch={epoch}"))
    obs = panel_ops.filter_observations(flat, P.PANEL_METHODS, P.OBSERVATION_PESTS).where(
        F.col("obs_date").isNotNull())
    wide = panel_ops.pivot_pests(obs, P.OBSERVATION_PESTS, first_cols=("fetched_at",))
    pest_cols = [p.replace(" ", "_") for p in P.OBSERVATION_PESTS]
    rows = wide.select("doc_id", "fetched_at", "obs_date", "stage", *pest_cols)
    # A delivery whose gradings yield no panel row still replaces older rows.
    docs = latest.select("doc_id", "fetched_at")
    marker = docs.join(rows.select("doc_id").distinct(), "doc_id", "left_anti").select(
        "doc_id", "fetched_at", F.lit(None).cast("date").alias("obs_date"),
        F.lit(None).cast("double").alias("stage"),
        *[F.lit(None).cast("double").alias(c) for c in pest_cols])
    table = snapshots.BucketedTable(spark, table_base, "doc_id")
    table.merge(epoch, rows.unionByName(marker),
                lambda old, new: snapshots.replace_groups(old, new, "doc_id", "fetched_at"))


def stream_survey_panel_to(spark: SparkSession, root: str, work: str, files_per_batch: int = 1) -> DataFrame:
    table_base = os.path.join(work, "panel")
    stream = table_stream(spark, root, "survey_docs", files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: panel_batch(df, epoch, table_base, os.path.join(work, "quarantine")))
    _run(writer, os.path.join(work, "_checkpoint"))
    pest_cols = [p.replace(" ", "_") for p in P.OBSERVATION_PESTS]
    schema = "doc_id bigint, fetched_at timestamp_ntz, obs_date date, stage double, " + ", ".join(
        f"{c} double" for c in pest_cols)
    snap = snapshots.BucketedTable(spark, table_base, "doc_id").read(schema)
    return snap.where(F.col("obs_date").isNotNull()).select("doc_id", "obs_date", "stage",
                                                             *pest_cols)


def stream_survey_panel(spark: SparkSession, root: str) -> DataFrame:
    """The observation panel kept current as survey deliveries land."""
    return stream_survey_panel_to(spark, root, work_folder(spark, "stream_survey_panel"), FILES_AT_ONCE)


# --- station readings -----------------------------------------------------------------

DAY_OUTPUT = ("station_key long, param_id int, day date, min_value double, max_value double, "
              "sum_value double, mean_value double, n_values long")
VERSIONS = "station_key long, param_id int, day date, ts timestamp_ntz, value double, quality string, loaded_at timestamp_ntz"


def daily_batch(batch: DataFrame, epoch: int, versions_base: str, table_base: str) -> None:
    """Keep the latest version of every reading, and work out anew the days that this batch touches."""
    spark, keys = batch.sparkSession, ["station_key", "param_id", "day"]
    versions = snapshots.BucketedTable(spark, versions_base, "station_key")
    versions.merge(epoch, batch, lambda old, new: wx.latest_versions(new if old is None else old.unionByName(new)))
    touched = versions.read(VERSIONS).join(batch.select(*keys).distinct(), keys, "left_semi")
    days = cut_lineage(wx.station_daily(touched))
    snapshots.BucketedTable(spark, table_base, "station_key").merge(epoch, days, lambda old, new: snapshots.upsert(old, new, keys))


def stream_station_daily_to(spark: SparkSession, root: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Station-day aggregates kept current under late readings and corrections."""
    versions_base, table_base = os.path.join(work, "versions"), os.path.join(work, "daily")
    stream = table_stream(spark, root, "station_readings", files_per_batch)
    timed = wx.bound_period(wx.with_reading_time(stream), P.PERIOD_START, P.PERIOD_END).selectExpr(
        *[c.split()[0] for c in VERSIONS.split(", ")])
    writer = timed.writeStream.foreachBatch(lambda df, epoch: daily_batch(df, epoch, versions_base, table_base))
    _run(writer, os.path.join(work, "_checkpoint"))
    return snapshots.BucketedTable(spark, table_base, "station_key").read(DAY_OUTPUT)


def stream_station_daily(spark: SparkSession, root: str) -> DataFrame:
    """Station-day weather aggregates maintained from the reading stream."""
    return stream_station_daily_to(spark, root, work_folder(spark, "stream_station_daily"), FILES_AT_ONCE)
