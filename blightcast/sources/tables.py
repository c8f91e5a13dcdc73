"""Landed tables: explicit schemas and readers.

Every reader takes the folder that holds the landed Parquet tables, one
``<name>.parquet`` per table, and reads it with an explicit schema so that a
drifting file fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRADING = T.StructType([
    T.StructField("pest", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("severity", T.DoubleType()),
])

VISIT = T.StructType([
    T.StructField("obs_date", T.StringType()),
    T.StructField("visit_type", T.StringType()),
    T.StructField("stage", T.DoubleType()),
    T.StructField("gradings", T.ArrayType(GRADING)),
])

SURVEY_DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("crop", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("northing", T.StringType()),
    T.StructField("easting", T.StringType()),
    T.StructField("organic", T.StringType()),
    T.StructField("ploughed", T.StringType()),
    T.StructField("seedling_treatment", T.StringType()),
    T.StructField("previous_crop", T.StringType()),
    T.StructField("second_previous_crop", T.StringType()),
    T.StructField("soil", T.StringType()),
    T.StructField("sowing_date", T.StringType()),
    T.StructField("trap_date", T.StringType()),
    T.StructField("harvest_year", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("visits", T.ArrayType(VISIT)),
])

STATION_READING_SCHEMA = T.StructType([
    T.StructField("station_key", T.LongType()),
    T.StructField("param_id", T.IntegerType()),
    T.StructField("obs_day", T.DateType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("period_from", T.TimestampNTZType()),
    T.StructField("period_to", T.TimestampNTZType()),
    T.StructField("rep_day", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STATION_CATALOG_SCHEMA = T.StructType([
    T.StructField("station_key", T.LongType()),
    T.StructField("param_id", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("valid_from_ms", T.LongType()),
    T.StructField("valid_to_ms", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("owner_category", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("summary", T.StringType()),
])

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

GRID_WEATHER_SCHEMA = T.StructType([
    T.StructField("cell_lat", T.DoubleType()),
    T.StructField("cell_lon", T.DoubleType()),
    T.StructField("day", T.DateType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
])

SUSCEPTIBILITY_SCHEMA = T.StructType([
    T.StructField("variety", T.StringType()),
    T.StructField("brown_rust", T.DoubleType()),
    T.StructField("yellow_rust", T.DoubleType()),
    T.StructField("septoria_leaf_blotch", T.DoubleType()),
    T.StructField("powdery_mildew", T.DoubleType()),
    T.StructField("tan_spot", T.DoubleType()),
])

PEST_CATALOG_SCHEMA = T.StructType([
    T.StructField("pest_id", T.IntegerType()),
    T.StructField("pest", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("graded_since", T.IntegerType()),
])

SCHEMAS = {
    "survey_docs": SURVEY_DOC_SCHEMA,
    "station_readings": STATION_READING_SCHEMA,
    "station_backfill": STATION_READING_SCHEMA,
    "station_catalog": STATION_CATALOG_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "grid_weather": GRID_WEATHER_SCHEMA,
    "susceptibility": SUSCEPTIBILITY_SCHEMA,
    "pest_catalog": PEST_CATALOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def survey_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_docs")


def station_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_readings")


def all_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of both deliveries: the running one and the later backfill of daily values."""
    return station_readings(spark, root).unionByName(read_table(spark, root, "station_backfill"))


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_catalog")


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_lines")


def grid_weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_weather")


def susceptibility(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "susceptibility")


def pest_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pest_catalog")
