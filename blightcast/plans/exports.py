"""Modelling datasets of each crop as CSV with point geometry, for use outside the cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.functions.geo import point_wkt, wkt_x, wkt_y
from blightcast.ledger import shared_folder
from blightcast.operators.panel import melt_columns
from blightcast.plans import params as P
from blightcast.plans.panels import pest_panel_sql, pest_weather_panel
from blightcast.sinks import read_csv, write_csv

ATTRIBUTES = "doc_id long, obs_date date, variety string, county string, stage double, position string"
IDS = ("crop", "doc_id", "obs_date", "variety", "county", "stage", "longitude", "latitude")


def feature_names(pests) -> list[str]:
    """Columns of a crop's dataset behind its attributes."""
    return [*(p.replace(" ", "_") for p in pests), *P.PANEL_WEATHER_COLUMNS.values()]


def write_crop_dataset(spark: SparkSession, root: str, folder: str, crop: str, pests) -> None:
    """One row per field visit: attributes, position as text, severities and last week's weather."""
    panel = pest_weather_panel(spark, root, crop=crop, pests=pests)
    position = point_wkt(F.col("longitude"), F.col("latitude"), decimals=15).alias("position")
    write_csv(panel.select("doc_id", "obs_date", "variety", "county", "stage", position, *feature_names(pests)),
              folder, crop.replace(" ", "_"))


def read_crop_dataset(spark: SparkSession, folder: str, crop: str, pests) -> DataFrame:
    """A crop's dataset in long form, one row per visit and feature."""
    names = feature_names(pests)
    rows = read_csv(spark, folder, crop.replace(" ", "_"), f"{ATTRIBUTES}, {', '.join(f'{n} double' for n in names)}")
    placed = rows.select("*", F.lit(crop).alias("crop"), wkt_x(F.col("position")).alias("longitude"), wkt_y(F.col("position")).alias("latitude"))
    return melt_columns(placed.select(*IDS, *names), IDS, names, "feature", "value")


def export_crop_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Write the dataset of each crop and return what the files hold.

    They lie in ``crop_datasets`` in the shared folder; a rerun replaces a crop's
    files once its new ones are complete.
    """
    folder = f"{shared_folder(spark)}/crop_datasets"
    for crop, pests in P.CROP_PESTS.items():
        write_crop_dataset(spark, root, folder, crop, pests)
    return reduce(DataFrame.unionByName, [read_crop_dataset(spark, folder, *item) for item in P.CROP_PESTS.items()])


EXPORT_CROP_DATASETS_SQL = "\nUNION ALL\n".join(f"""SELECT '{crop}' AS crop, doc_id, obs_date, variety, county, stage, longitude, latitude, feature, value
FROM ({pest_panel_sql(crop, pests)}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(feature_names(pests))}))"""
                                              for crop, pests in P.CROP_PESTS.items())
