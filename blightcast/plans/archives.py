"""Station archive jobs: parse raw archive text, merge it into the readings, and
plan which archives still need fetching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.operators import weather as wx
from blightcast.plans import params as P
from blightcast.plans import weather
from blightcast.sinks import write_table
from blightcast.sources import tables

FILE_NAME = r"^([0-9]+)-([0-9]+)\.csv$"
DATA_LINE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_archive_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) from raw archive lines of many files.

    Each file's header is its first line containing ``Kvalitet``; data lines
    are later lines starting with a date.  Fields are located by header name:
    ``Datum`` + ``Tid (UTC)`` (instant files) or ``Från Datum Tid (UTC)``
    (interval files) give the time; the measure is the column before
    ``Kvalitet``.  Headers are one row per file, joined back by file name.
    """
    headers = (lines.where(F.col("line").contains("Kvalitet"))
               .groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("_h"))
               .select("file_name", F.col("_h.line_no").alias("_hno"),
                       F.split(F.col("_h.line"), ";").alias("_hdr")))
    data = (lines.join(headers, "file_name")
            .where((F.col("line_no") > F.col("_hno")) & F.col("line").rlike(DATA_LINE))
            .withColumn("_f", F.split("line", ";")))
    pos_q = F.array_position("_hdr", "Kvalitet").cast("int")
    pos_d = F.array_position("_hdr", "Datum").cast("int")
    pos_t = F.array_position("_hdr", "Tid (UTC)").cast("int")
    pos_from = F.array_position("_hdr", "Från Datum Tid (UTC)").cast("int")

    def field(pos):
        return F.when(pos > 0, F.get(F.col("_f"), pos - 1))

    instant = F.concat_ws(" ", field(pos_d), field(pos_t))
    ts_text = F.when(pos_from > 0, field(pos_from)).otherwise(instant)
    ts = F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    raw_value = F.trim(field(pos_q - 1))
    value = F.when(raw_value == "", F.lit(None).cast("double")).otherwise(
        F.when(raw_value.rlike(r"^[+-]?[0-9]*[.]?[0-9]+$"), raw_value.cast("double")))
    parsed = data.select(
        "file_name", "line_no", "line",
        F.regexp_extract("file_name", FILE_NAME, 2).cast("long").alias("station_key"),
        F.regexp_extract("file_name", FILE_NAME, 1).cast("int").alias("param_id"),
        ts.alias("ts"), raw_value.alias("_raw"), value.alias("value"),
        field(pos_q).alias("quality"))
    ok = (F.col("ts").isNotNull() & F.col("station_key").isNotNull()
          & (F.col("_raw").isNull() | (F.col("_raw") == "") | F.col("value").isNotNull()))
    readings = parsed.where(ok).select("station_key", "param_id", "ts", "value", "quality",
                                       "line_no")
    rejects = parsed.where(~ok).select("file_name", "line_no", "line")
    return readings, rejects


def merged_readings(spark: SparkSession, root: str) -> DataFrame:
    """Union of parsed archive rows and landed readings, one row per (station, param, ts).

    An archive row wins over a landed one; among landed rows the latest
    ``loaded_at`` wins.
    """
    arch, _ = parse_archive_lines(tables.archive_lines(spark, root))
    arch = arch.select("station_key", "param_id", "ts", "value", "quality",
                       F.lit(1).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                       F.col("line_no").alias("_line"))
    landed = wx.with_reading_time(tables.station_readings(spark, root)).select(
        "station_key", "param_id", "ts", "value", "quality", F.lit(0).alias("_src"),
        "loaded_at", F.lit(None).cast("int").alias("_line"))
    both = arch.unionByName(landed)
    w = Window.partitionBy("station_key", "param_id", "ts").orderBy(
        F.col("_src").desc(), F.col("loaded_at").desc_nulls_last(), F.col("_line").desc(),
        F.col("value").desc_nulls_last())
    best = both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("station_key", "param_id", "ts", "value", "quality",
                       F.when(F.col("_src") == 1, "archive").otherwise("landed").alias("source"))


def ingest_station_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive text parsed and merged into the landed readings, archives winning."""
    return merged_readings(spark, root)


def write_merged_readings(spark: SparkSession, root: str, out_path: str,
                          quarantine_path: str) -> DataFrame:
    """Write the merged readings by (param, station) and the rejected lines beside them.

    Both writes overwrite, so rerunning the same files gives the same tables.
    """
    _, rejects = parse_archive_lines(tables.archive_lines(spark, root))
    write_table(rejects, quarantine_path)
    write_table(merged_readings(spark, root), out_path, partition_by=["param_id"])
    return spark.read.parquet(out_path)


def plan_archive_fetches(spark: SparkSession, root: str) -> DataFrame:
    """(param, station) archives needed by the 3-nearest weather but not yet landed."""
    nb = weather.location_neighbours(spark, root, P.NEAREST_K).select(
        "param_id", "station_key").distinct()
    landed = tables.station_readings(spark, root).select("param_id", "station_key").distinct()
    files = tables.archive_lines(spark, root).select(
        F.regexp_extract("file_name", FILE_NAME, 1).cast("int").alias("param_id"),
        F.regexp_extract("file_name", FILE_NAME, 2).cast("long").alias("station_key"),
        F.col("file_name")).where(F.col("file_name").rlike(FILE_NAME)).drop("file_name").distinct()
    return (nb.join(landed, ["param_id", "station_key"], "left_anti")
            .join(files, ["param_id", "station_key"], "left_anti"))


PLAN_ARCHIVE_FETCHES_SQL = f"""WITH nb AS ({weather.NEAREST_STATIONS_SQL})
SELECT DISTINCT param_id, station_key FROM nb
WHERE NOT EXISTS (SELECT 1 FROM station_readings r
                  WHERE r.param_id = nb.param_id AND r.station_key = nb.station_key)
  AND NOT EXISTS (SELECT 1 FROM archive_lines a
                  WHERE a.file_name = CAST(nb.param_id AS VARCHAR) || '-' || CAST(nb.station_key AS VARCHAR) || '.csv')"""
